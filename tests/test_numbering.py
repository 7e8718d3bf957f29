"""Global numbering of text: dense, in byte order, and spread over tasks whatever the texts have in common."""

from pyspark.sql import functions as F

from ripplerank.functions.numbering import number_sorted


def test_texts_with_a_long_common_prefix(spark):
    ids = spark.range(20_000).select(F.concat(F.lit("catalogue/item/"), F.col("id").cast("string")).alias("name"), F.col("id").alias("position_before"))
    numbered = number_sorted(ids.repartition(5), ["name"])
    assert numbered.columns == ["name", "position_before", "position"]
    got = {r.name: r.position for r in numbered.collect()}
    assert got == {name: i for i, name in enumerate(sorted(f"catalogue/item/{i}" for i in range(20_000)))}


def test_repeated_missing_and_no_texts(spark):
    rows = spark.createDataFrame([("b",), (None,), ("a",), ("b",), ("é",)], "name string")
    got = sorted((r.position, r.name) for r in number_sorted(rows, ["name"]).collect())
    assert got == [(0, None), (1, "a"), (2, "b"), (3, "b"), (4, "é")]
    assert number_sorted(rows.limit(0), ["name"]).count() == 0
