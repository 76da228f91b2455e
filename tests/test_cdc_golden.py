"""Hand-built change sequences with known results."""

from pyspark.sql import functions as F

from helpers import change, log_df
from tributary.functions.text import null_sentinel
from tributary.operators import cdc, state

# One partition, one window; key seq_no; index fields seq_no,is_hit,is_hit2.
SEQUENCE = [
    (0, "I", {"seq_no": "1", "is_hit": "N", "is_hit2": "Y", "note": "a"}),
    (1, "U", {"seq_no": "1", "is_hit": "Y"}),
    (2, "I", {"seq_no": "2", "is_hit": " "}),
    (3, "D", {"seq_no": "1", "is_hit": "Y"}),
    (4, "U", {"seq_no": "2", "is_hit2": "N"}),
    (5, "I", {"seq_no": "1", "is_hit": "N"}),
    (6, "U", {"seq_no": "3", "is_hit": "Y"}),
    (7, "U", {"seq_no": "2", "is_hit2": None}),
    (8, "D", {"seq_no": "2"}),
]


def _changes(spark, rows):
    return cdc.valid_changes(cdc.decode(log_df(spark, rows)))


def test_wide_rows_and_documents(spark):
    changes = _changes(spark, [change(o, op, img) for o, op, img in SEQUENCE])
    wide = {(r.row_key, r.col): r.val for r in state.wide_state(changes).collect()}
    assert wide == {
        ("1", "seq_no"): "1", ("1", "is_hit"): "N", ("1", "is_hit2"): "Y", ("1", "note"): "a",
        ("1", "DELETE_FLAG"): "true",
        ("2", "seq_no"): "2", ("2", "is_hit"): "\\N", ("2", "is_hit2"): "\\N", ("2", "DELETE_FLAG"): "true",
        ("3", "seq_no"): "3", ("3", "is_hit"): "Y",
    }
    actions = cdc.doc_actions(changes)
    docs = {(r.doc_id, r.field): r.value for r in state.doc_state(actions).collect()}
    assert docs == {
        ("1", "seq_no"): "1", ("1", "is_hit"): "N", ("1", "is_hit2"): "\\N",
        ("2", "seq_no"): "2", ("2", "is_hit"): "\\N", ("2", "is_hit2"): "\\N", ("2", "DELETE_FLAG"): "true",
    }
    missing = [(r.offset, r.doc_id, r.reason) for r in state.document_missing(actions).collect()]
    assert missing == [(6, "3", "document_missing")]


def test_carry_reuses_the_window_object(spark):
    changes = _changes(spark, [change(o, op, img, seconds=0) for o, op, img in SEQUENCE])
    got = {r.field: r.value for r in state.flatten_carry(changes).where("offset = 4").collect()}
    lineage = {"op_topic", "op_key", "op_offset", "op_partition"}
    assert {k: v for k, v in got.items() if k not in lineage} == {
        "seq_no": "2", "is_hit": "Y", "is_hit2": "N", "note": "a", "DELETE_FLAG": "true"}
    flat = {r.field: r.value for r in cdc.flatten(changes).where("offset = 4")
            .select(F.explode("object").alias("field", "value")).collect()}
    assert {k: v for k, v in flat.items() if k not in lineage | {"op_time"}} == {"seq_no": "2", "is_hit2": "N"}


def test_reject_reasons(spark):
    # deliberately corrupted records, made up for the test
    rows = [
        change(0, "I", None, raw=None, key="k"),
        change(1, "I", None, raw=b"{bad", key="k"),
        change(2, "T", {"seq_no": "1"}),
        change(3, "u", {"seq_no": "1"}),
        change(4, "U", None, raw=b'{"op_type":"U","data":{"seq_no":"1"}}'),
        change(5, "I", {"is_hit": "Y"}),
        change(6, "I", {"seq_no": ""}),
        change(7, "I", {"seq_no": " "}),
        change(8, "U", None, raw=b'{"op_type":"U","after":{"seq_no":"1","seq_no":"2"}}'),
        change(9, "U", None, raw=b'[1,2]'),
        change(10, "U", None, raw=b'{"op_type":"U","after":{"seq_no":"1"}} trailing'),
        change(11, "D", None, raw=b'{"op_type":"D","after":{"seq_no":"1"}}'),
        change(12, "U", None, raw=b'{"op_type":"U","after":"text"}'),
        change(13, "I", None, raw=b'{"op_type":"I","after":{"seq_no":"1"}'),
        change(14, "I", None, raw=b'{"op_type":"I","after":{"seq_no":"\xff"}}'),
    ]
    rows[0] = (b"k", None, "test", 0, 0, rows[0][5])
    got = {r.offset: r.reason for r in cdc.decode(log_df(spark, rows)).collect()}
    assert got == {0: "tombstone", 1: "malformed", 2: "unknown_op", 3: "unknown_op", 4: "missing_image",
                   5: "missing_key", 6: "missing_key", 7: None, 8: "malformed", 9: "malformed",
                   10: "malformed", 11: "missing_image", 12: "missing_image", 13: "malformed",
                   14: "malformed"}


def test_bare_numbers_keep_their_text(spark):
    # a made-up record with unquoted numbers of several shapes
    raw = (b'{"op_type":"U","after":{"seq_no":"7","a":1.50,"b":1e3,'
           b'"c":12345678901234567890.123456789,"d":-0.5,"e":12,"f":"x: 1, y","g":null}}')
    row = cdc.decode(log_df(spark, [change(0, "U", None, raw=raw, key="7")])).collect()[0]
    assert row.after == {"seq_no": "7", "a": "1.50", "b": "1e3", "c": "12345678901234567890.123456789",
                         "d": "-0.5", "e": "12", "f": "x: 1, y", "g": None}


def test_blank_values_become_the_sentinel(spark):
    values = [None, "", " ", "\t", "　", " ", " x ", "\n\r", " ", "a"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(null_sentinel(F.col("v"))).collect()]
    assert got == ["\\N"] * 5 + [" ", " x ", "\\N", " ", "a"]


def test_composite_row_key(spark):
    rows = [change(0, "I", {"seq_no": "c", "branch_code": "a_b"}),
            change(1, "I", {"seq_no": "b_c", "branch_code": "a"}),
            change(2, "I", {"seq_no": "x", "branch_code": None}),
            change(3, "I", {"seq_no": " ", "branch_code": " "}),
            change(4, "I", {"branch_code": "z"})]
    keyed = cdc.keyed_records(cdc.decode(log_df(spark, rows)), "branch_code,seq_no")
    got = {r.offset: r.row_key for r in keyed.collect()}
    assert got == {0: "a_b_c", 1: "a_b_c", 2: None, 3: " _ ", 4: None}


def test_empty_index_field_list_is_refused(spark):
    import pytest
    with pytest.raises(ValueError):
        cdc.doc_body(F.col("image"), F.col("op_type"), "")
