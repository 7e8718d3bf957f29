"""Intermediate tables in the cluster's shared folder, and what Python workers remember between tasks."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ripplerank.config import work_dir


def shared_folder(spark: SparkSession) -> str:
    """A new folder that all executors reach."""
    return work_dir(spark)


def settle(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared folder and return it read back.

    What follows reads a plain table: nothing upstream runs twice, and a lost
    executor costs only the tasks that were running on it.
    """
    path = shared_folder(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_row_numbers(docs: DataFrame, name: str) -> DataFrame:
    """The rows of ``docs``, each with a number of its own, for jobs that must tell apart rows with the same or no identifier."""
    return settle(docs.withColumn(name, F.monotonically_increasing_id()))


ENTRY_BYTES = 150


class Remembered(dict):
    """What ``work_out`` gives for each word, kept until all entries take about ``room`` bytes; then it starts anew."""

    def __init__(self, work_out: Callable[[Any], Any], room: int):
        super().__init__()
        self.work_out, self.room, self.taken = work_out, room, 0

    def __missing__(self, word):
        self.taken += len(word) + ENTRY_BYTES
        if self.taken > self.room:
            self.clear()
            self.taken = len(word) + ENTRY_BYTES
        found = self[word] = self.work_out(word)
        return found


_kept: dict[str, Any] = {}


def kept_by_worker(name: str, make: Callable[[], Any]) -> Any:
    """An object that this Python worker keeps for its next tasks.

    It keeps one at a time, so what a stage remembered is freed when another stage begins.
    """
    if name not in _kept:
        _kept.clear()
        _kept[name] = make()
    return _kept[name]
