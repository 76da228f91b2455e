"""A small sequential model of the change-capture rules, for comparison in tests.

It processes records one by one in plain Python, the way a single consumer
would, and is deliberately independent of the Spark implementation.
"""

from __future__ import annotations

import json
import unicodedata

SENTINEL = "\\N"
OPS = ("I", "U", "D")
LINEAGE = ("op_topic", "op_key", "op_offset", "op_partition")


class _Dup(ValueError):
    pass


def _pairs(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise _Dup("repeated field")
    return dict(pairs)


class _Num(str):
    """A number kept as its literal text."""


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return str(v)


def is_blank(v) -> bool:
    if v is None:
        return True
    for ch in v:
        if ch in "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f":
            continue
        if unicodedata.category(ch) in ("Zs", "Zl", "Zp") and ch not in "\u00a0\u2007\u202f":
            continue
        return False
    return True


def sentinel(v):
    return SENTINEL if is_blank(v) else v


def decode(value: bytes | None):
    """(envelope dict or None, reason or None) for one record value."""
    if value is None:
        return None, "tombstone"
    try:
        text = value.decode("utf-8")
        obj = json.loads(text, object_pairs_hook=_pairs, parse_float=_Num, parse_int=_Num)
    except (UnicodeDecodeError, ValueError):
        return None, "malformed"
    if not isinstance(obj, dict):
        return None, "malformed"
    env = {k: _text(obj.get(k)) for k in ("table", "op_type", "op_ts", "current_ts", "pos")}
    for img in ("before", "after"):
        m = obj.get(img)
        env[img] = {k: _text(v) for k, v in m.items()} if isinstance(m, dict) else None
    op = env["op_type"]
    if op not in OPS:
        return env, "unknown_op"
    image = env["before"] if op == "D" else env["after"]
    if image is None:
        return env, "missing_image"
    key = image.get("seq_no")
    if key is None or key == "":
        return env, "missing_key"
    return env, None


def records(rows, topic="test"):
    """Distinct positions of one topic, as dicts with decoded fields."""
    seen = {}
    for r in rows:
        if r["topic"] != topic:
            continue
        seen.setdefault((r["partition"], r["offset"]), r)
    out = []
    for (p, o), r in seen.items():
        env, reason = decode(r["value"])
        key = r["key"].decode("utf-8", "replace") if r["key"] is not None else None
        rec = dict(partition=p, offset=o, timestamp=r["timestamp"], key=key, reason=reason, env=env,
                   topic=r["topic"])
        if reason is None:
            rec["op"] = env["op_type"]
            rec["image"] = env["before"] if rec["op"] == "D" else env["after"]
            rec["row_key"] = rec["image"]["seq_no"]
        out.append(rec)
    return out


def valid(recs):
    return sorted((r for r in recs if r["reason"] is None), key=lambda r: (r["offset"], r["partition"]))


def written(rec):
    cells = {k: sentinel(v) for k, v in rec["image"].items()}
    if rec["op"] == "D":
        cells["DELETE_FLAG"] = "true"
    return cells


def wide_state(changes):
    rows: dict[str, dict[str, str]] = {}
    for c in changes:
        rows.setdefault(c["row_key"], {}).update(written(c))
    return {(k, col): v for k, cells in rows.items() for col, v in cells.items()}


def lineage(c):
    return {"op_topic": c["topic"], "op_key": c["key"], "op_offset": str(c["offset"]),
            "op_partition": str(c["partition"])}


def flat(c):
    obj = {k: v for k, v in written(c).items() if k not in LINEAGE and k != "op_time"}
    obj.update(lineage(c))
    return obj


def body(c, fields=("seq_no", "is_hit", "is_hit2")):
    img = c["image"]
    if c["op"] == "I":
        return {f: sentinel(img.get(f)) for f in fields}
    if c["op"] == "U":
        return {f: sentinel(img[f]) for f in fields if f in img}
    return {"DELETE_FLAG": "true"}


def doc_state(changes, fields=("seq_no", "is_hit", "is_hit2")):
    docs: dict[str, dict[str, str]] = {}
    missing = []
    for c in changes:
        b = body(c, fields)
        if c["op"] == "I":
            docs[c["row_key"]] = dict(b)
        elif c["row_key"] in docs:
            docs[c["row_key"]].update(b)
        else:
            missing.append((c["partition"], c["offset"], c["row_key"], c["op"]))
    state = {(d, f): v for d, fields_ in docs.items() for f, v in fields_.items()}
    return state, missing


def enrich(changes):
    rows: dict[str, dict[str, str]] = {}
    out = {}
    for c in changes:
        row = rows.setdefault(c["row_key"], {})
        row.update({k: v for k, v in written(c).items() if k not in LINEAGE and k != "op_time"})
        obj = dict(row)
        obj.update(lineage(c))
        for f, v in obj.items():
            out[(c["partition"], c["offset"], f)] = v
    return out


def carry(changes, seconds=20):
    import datetime as dt
    groups: dict = {}
    for c in sorted(changes, key=lambda c: (c["partition"], c["offset"])):
        ts = c["timestamp"]
        epoch = ts.replace(tzinfo=dt.timezone.utc).timestamp() if ts.tzinfo is None else ts.timestamp()
        w = int(epoch // seconds)
        groups.setdefault((c["partition"], w), []).append(c)
    out = {}
    for _, cs in groups.items():
        obj: dict = {}
        for c in cs:
            obj.update(flat(c))
            for f, v in obj.items():
                out[(c["partition"], c["offset"], f)] = v
    return out
