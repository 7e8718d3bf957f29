"""Dense 0-based numbering of rows in a global order, without a single-task window.

An unpartitioned ``row_number`` runs in one task. Instead rows are dealt to
ordered buckets, each bucket is numbered locally, and the bucket's offset is the
running total of the counts of all earlier buckets. Only the per-bucket count table
(one row per bucket) is ordered globally. Buckets are ranges of a number
(``number_rows``) or ranges that Spark finds by sampling (``number_sorted``), which suit any text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ripplerank import config as C
from ripplerank.functions.lineage import materialize


def number_rows(df: DataFrame, order: list[Column], bucket: Column, out: str = "position",
                total: str | None = None) -> DataFrame:
    """Add ``out``: the 0-based place of each row in ``order``.

    ``bucket`` must be monotone in ``order`` (a smaller bucket never holds a
    later row), e.g. ``msg_offset div 1e6``.
    With ``total``, also add the overall row count under that name.
    """
    b = "_bucket"
    with_b = df.withColumn(b, bucket)
    local = F.row_number().over(Window.partitionBy(b).orderBy(*order)) - 1
    return (
        with_b.join(_offsets(with_b, b, total), b)
        .withColumn(out, (F.col("_offset") + local).cast("bigint"))
        .drop(b, "_offset")
    )


def _offsets(rows: DataFrame, bucket: str, total: str | None = None) -> DataFrame:
    """How many rows lie in earlier buckets, for each bucket."""
    counts = rows.groupBy(bucket).agg(F.count(F.lit(1)).alias("_n"))
    extra = [F.sum("_n").over(Window.partitionBy()).alias(total)] if total else []
    running = F.sum("_n").over(Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, 0))
    return counts.select(bucket, (running - F.col("_n")).alias("_offset"), *extra)


def number_sorted(df: DataFrame, order: list[str], out: str = "position") -> DataFrame:
    """Add ``out``: the 0-based place of each row when sorted by the columns ``order``.

    Spark samples the rows for ranges of about equal size, however their values are
    spread. Another run could choose other ranges, so the sorted ranges are written to the
    session's shared folder before they are counted.
    """
    place_in_range = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    ranges = df.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("_range"), place_in_range.alias("_place"))
    written = materialize(ranges, C.work_dir(df.sparkSession))
    return written.join(_offsets(written, "_range"), "_range").withColumn(out, F.col("_offset") + F.col("_place")).select(*df.columns, out)


def numeric_bucket(col: Column, width: int = 1_000_000) -> Column:
    return F.floor(col / F.lit(width)).cast("bigint")
