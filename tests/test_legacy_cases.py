"""Legacy JSON lines: typed fields only from the expected JSON types."""

from pyspark.sql import functions as F

from pageflow.plans.legacy import json_kind, parse_lines


def _parse(spark, values):
    rows = [("legacy", 0, i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset bigint, value string")
    return [tuple(r[c] for c in ("parse_ok", "user_id", "postcode", "webpage", "timestamp")) for r in parse_lines(df).orderBy("offset").collect()]


def test_object_lines(spark):
    # Lines made up for the test, with unknown fields and wrong types.
    got = _parse(
        spark,
        [
            '{"user_id": 1, "postcode": "N1", "webpage": "/a", "timestamp": 1700000000, "extra": {"x": [1]}}',
            '  {"timestamp": 5, "postcode": " N1 ", "user_id": 2}\r',
            '{"user_id": "12", "postcode": 7, "webpage": null, "timestamp": 1.5}',
            '{"user_id": 1.0, "postcode": "\\u00e9", "timestamp": 1e3}',
        ],
    )
    assert got == [
        (True, 1, "N1", "/a", 1700000000),
        (True, 2, " N1 ", None, 5),
        (True, None, None, None, None),
        (True, None, "é", None, None),
    ]


def test_text_that_is_not_an_object(spark):
    # Malformed lines made up for the test.
    got = _parse(spark, ["{oops", "", None, '"str"', "[1, 2]", "www.example.com/a.html"])
    assert got == [(False, None, None, None, None)] * 6


def test_one_object_and_nothing_else(spark):
    # Lines made up for the test.
    got = _parse(spark, ['{"user_id": 1} trailing', '{"user_id": 1},{"user_id": 2}', '{"user_id": 1}}', '{"user_id": 1, "user_id": 2}'])
    assert [row[:2] for row in got] == [(False, None), (False, None), (False, None), (True, 2)]


def test_whole_number_with_a_point_is_a_fraction(spark):
    # Values made up for the test.
    values = spark.createDataFrame([("5",), ("5.0",), ("5.5",), ("123456789012345678901",)], "v string")
    kinds = [r[0] for r in values.select(json_kind(F.parse_json("v"))).collect()]
    assert kinds == ["integer", "fraction", "fraction", "integer"]
