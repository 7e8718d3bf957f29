"""Reading the input tables of a dataset folder with their declared schemas."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ripplerank.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with its declared schema (no inference)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_if_written(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The table at ``path``, or None if there is none yet. Any other failure to read is raised."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
