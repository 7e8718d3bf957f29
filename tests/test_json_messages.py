"""Which payloads count as JSON objects, on messages written by hand for the test."""

from pyspark.sql import functions as F

from ripplerank.functions import jsonfields as J

VALID = ['{"a": "x"}', '{"b": 1, "b": 2, "a": "x"}', '{"a": "x", "b": {"c": 1, "c": 2}}', '{"a": "x", "b": NaN}', '{"a": "x", "b": [NaN, -Infinity]}',
         '{"a": "x", "b": "}] ,{"}', ' {"a":\n"x"}\t']
INVALID = ["", "{", '{"a": "x"', '{"a": "x"} tail', '{"a": "x"}{"a": "y"}', '{"a": "x"}, {"a": "y"}', "{'a': 'x'}", '[{"a": "x"}]', '"x"', "5", "null", None,
           '{"a": "x",}', '{"a": "x"}],[{"a": "y"}', "{a: 1}"]


def test_one_complete_object_and_nothing_else(spark):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(VALID + INVALID)], "i int, value string")
    parsed = rows.select("i", "value", J.parse_object(F.col("value"), ["a"]).alias("j"))
    got = {r.i: r.a for r in parsed.where(J.is_object(F.col("j"))).select("i", J.as_string(F.col("j.a")).alias("a")).collect()}
    assert {(VALID + INVALID)[i]: a for i, a in got.items()} == {v: "x" for v in VALID}
