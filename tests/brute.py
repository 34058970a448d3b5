"""Plain-Python recomputations used by the tests."""

from __future__ import annotations

import json

FIELDS = ("name", "gender", "email", "job_title")


def _no_constants(name):
    raise ValueError(f"not JSON: {name}")


def parse_object(value: bytes | None):
    """('empty'|'malformed'|'ok', dict or None) for a payload, by Python's strict json."""
    if value is None or len(value) == 0:
        return "empty", None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "malformed", None
    try:
        obj = json.loads(text, parse_constant=_no_constants)
    except ValueError:
        return "malformed", None
    if not isinstance(obj, dict):
        return "malformed", None
    return "ok", obj


def classify(value: bytes | None, fields=FIELDS):
    status, obj = parse_object(value)
    if status != "ok":
        return status, tuple(None for _ in fields)
    for f in fields:
        if f in obj and obj[f] is not None and not isinstance(obj[f], str):
            return "malformed", tuple(None for _ in fields)
    return "ok", tuple(obj.get(f) for f in fields)


def load_messages(path: str) -> list[dict]:
    """Envelope rows of a Parquet table, with timestamps as epoch microseconds."""
    import pyarrow as pa
    import pyarrow.parquet as pq

    t = pq.read_table(path)
    t = t.set_column(t.schema.get_field_index("timestamp"), "timestamp", t.column("timestamp").cast(pa.int64()))
    return t.to_pylist()


def distinct_by_id(rows: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in rows:
        k = (r["topic"], r["partition"], r["offset"])
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def ok_profiles(rows: list[dict]) -> list[dict]:
    """Distinct messages that decode as profiles, with their four fields."""
    out = []
    for r in distinct_by_id(rows):
        status, vals = classify(r["value"])
        if status == "ok":
            out.append({**r, **dict(zip(FIELDS, vals))})
    return out


def strip_space(s):
    import regex

    return None if s is None else regex.sub(r"^\p{White_Space}+|\p{White_Space}+$", "", s)


def squeeze_space(s):
    import regex

    return None if s is None else strip_space(regex.sub(r"\p{White_Space}+", " ", s))


def email_key(s):
    k = None if s is None else strip_space(s).lower()
    return k or None


def title_norm(s):
    k = None if s is None else squeeze_space(s).lower()
    return k or None
