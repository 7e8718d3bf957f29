"""Small documents made up for the tests, with the odd rows that every corpus job must take."""

import os

import pyarrow.dataset as ds

from tests.conftest import data_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, rank int"


def numbered(n, start=0):
    return " ".join(f"word{i}" for i in range(start, start + n))


# Made up: copies, near copies, texts without words, a very long text, clashing extra columns.
TEXTS = [
    None, "", " \t\n ", "one", "one two\nthree", "one  two three", "One two three", numbered(200), numbered(200) + " end",
    numbered(190) + " changed", numbered(60, 500), "start " + numbered(60, 500) + " finish", numbered(49, 900), "x " + numbered(49, 900),
    numbered(30_000, 10_000), "a " * 300, "Ünïcödé ß 漢字 🙂 don't <|endoftext|>", "trailing \n", "one  two three",
]


def odd_documents(spark):
    rows = [(i * 3 + 1, t, "en", ["a", "b", None][i % 3], None, 5, 7) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


def corpora(spark):
    """The made-up documents, the small table and the table with odd rows."""
    yield odd_documents(spark)
    yield spark.read.parquet(data_dir("sf0.01") + "/documents.parquet")
    if os.path.exists(odd := data_dir("odd") + "/documents.parquet"):
        yield spark.read.parquet(odd).dropDuplicates(["doc_id"])


def rows_of(df):
    return [r.asDict(recursive=True) for r in df.toLocalIterator()]


def texts_of(docs):
    return {r["doc_id"]: r["text"] for r in docs.select("doc_id", "text").collect()}
