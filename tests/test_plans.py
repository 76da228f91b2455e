"""Physical-plan properties the jobs rely on at scale."""

import os


def _plan(df):
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def _optimized(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_range_scan_pushes_filters(spark, sf001):
    from tributary.plans import store
    plan = _plan(store.keyed_range_scan(spark, sf001))
    assert "PushedFilters" in plan
    for f in ["EqualTo(family,info)", "GreaterThanOrEqual(row_key,100)", "LessThan(row_key,107)"]:
        assert f in plan


def test_log_scan_prunes_and_pushes_topic(spark, sf001):
    from tributary.operators import state
    from tributary.plans import cdc
    plan = _plan(state.wide_state(cdc.valid(spark, sf001)))
    assert "EqualTo(topic,test)" in plan
    # the fold needs neither the log key nor the log time
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>\n" in plan


def test_orc_scan_reads_only_chosen_columns(spark, sf001):
    from tributary.plans import store
    plan = _plan(store.orc_scan(spark, sf001))
    schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "short1" not in schema and "float1" not in schema and "row_id" in schema


def test_folds_combine_before_the_shuffle(spark, sf001):
    from tributary.operators import state
    from tributary.plans import cdc
    plan = _plan(state.wide_state(cdc.valid(spark, sf001)))
    # a partial aggregate sits below the exchange on (row_key, col)
    tree = plan.split("\n\n")[0]
    assert "partial_max_by" in plan
    # in the plan tree the exchange on (row_key, col) sits above the partial aggregate
    lines = tree.split("\n")
    exchange = next(i for i, l in enumerate(lines) if "Exchange" in l and "RoundRobin" not in l)
    partial = max(i for i, l in enumerate(lines) if "Aggregate" in l)
    assert exchange < partial


def test_each_record_is_parsed_once(spark, sf001):
    from tributary.plans import cdc
    plan = _optimized(cdc.valid(spark, sf001))
    assert plan.count("parseJson") == 1
    assert plan.count("from_json") == 1


def test_core_jobs_stay_in_the_jvm(spark, sf001):
    from tributary.plans import cdc, metrics
    for df in [cdc.cdc_lookup_enrich(spark, sf001), cdc.cdc_flatten_carry(spark, sf001),
               cdc.cdc_doc_state(spark, sf001), metrics.metric_late_records(spark, sf001)]:
        plan = _plan(df)
        assert "EvalPython" not in plan and "MapInPandas" not in plan and "FlatMapGroupsInPandas" not in plan


def test_carried_object_leaves_lineage_out_of_the_scan(spark, sf001):
    from tributary.plans import cdc
    plan = _optimized(cdc.cdc_flatten_carry(spark, sf001))
    # Lineage is built once, beside the fields that are carried from change to change.
    assert plan.count("map(op_topic") == 1
    assert "before#" not in plan and "after#" not in plan
