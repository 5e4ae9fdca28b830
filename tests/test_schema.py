import json

import pytest
from pyspark.sql import functions as F

from termlake.functions import nulls, parsing
from termlake.operators import schema as sch


def schema_json(props):
    return json.dumps({"properties": {"value": {"properties": props}}})


def test_null_tokens(spark):
    df = spark.createDataFrame([("\\N",), ("NA",), ("",), ("None",), ("none",), (" NA",), ("x",)], "c string")
    out = [r[0] for r in nulls.normalize_nulls(df).collect()]
    assert out == [None, None, None, None, "none", " NA", "x"]


def test_booleans_and_bad_cells(spark):
    df = spark.createDataFrame([("Yes",), ("FALSE",), ("1",), ("0.0",), ("t",), ("\\N",)], "b string")
    out = parsing.parse_booleans(df, ["b"], on_error="null", flag="bad").collect()
    assert [(r["b"], r["bad"]) for r in out] == [
        (True, False), (False, False), (True, False), (False, False), (None, True), (None, False)
    ]
    with pytest.raises(Exception):
        parsing.parse_booleans(df, ["b"]).collect()


def test_timestamps_in_both_styles(spark):
    df = spark.createDataFrame(
        [("2024-01-02T03:04:05.678Z",), ("2024-01-02 03:04:05.678000+00:00",), ("2024-13-02",)], "t string"
    )
    out = parsing.parse_timestamps(df, ["t"], on_error="null").select(F.unix_micros("t")).collect()
    assert out[0][0] == out[1][0] == 1704164645678000
    assert out[2][0] is None


def test_apply_schema_types_by_name(spark):
    props = {
        "id": {"type": "integer"},
        "when": {"type": "string", "format": "date-time"},
        "ok": {"type": "boolean"},
        "score": {"type": "number"},
        "prefs": {"type": "object"},
        "uuid": {"type": "string", "format": "uuid"},
        "untyped": {},
        "absent": {"type": "integer"},
    }
    columns = sch.columns_of(schema_json(props))
    types = {c.name: c.spark_type for c in columns}
    assert types["value_id"] == "bigint" and types["value_when"] == "timestamp"
    assert types["value_score"] == "double" and types["value_untyped"] == "string"
    raw = spark.createDataFrame(
        [(7, "12 345", "2024-01-02T03:04:05.678Z", "Yes", "NaN", '{"a": 1}', "u-1", "x", "\\N")],
        "key_id bigint, value_id string, value_when string, value_ok string, value_score string, "
        "value_prefs string, value_uuid string, value_untyped string, meta_ts string",
    )
    typed = sch.apply_schema(raw, columns).first()
    assert typed["value_id"] is None  # not an integer
    assert typed["value_ok"] is True and typed["value_prefs"] == '{"a": 1}'
    assert typed["value_absent"] is None and typed["meta_ts"] is None
    with pytest.raises(Exception):
        sch.apply_schema(raw, columns, on_error="raise").collect()
