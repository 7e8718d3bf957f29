"""Vector arithmetic on ``array<float|double>`` columns with built-in higher-order functions.

These stay in the JVM: ``zip_with`` and ``aggregate`` are Catalyst
expressions, so similarity and normalisation need no Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(a: Column, b: Column) -> Column:
    prods = F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double"))
    return F.aggregate(prods, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def norm(a: Column) -> Column:
    return F.sqrt(F.aggregate(a, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def normalize(a: Column) -> Column:
    """Unit-length copy in double; an all-zero vector stays all zero."""
    n = norm(a)
    return F.transform(a, lambda x: F.when(n > 0, x.cast("double") / n).otherwise(F.lit(0.0)))


def cosine(a: Column, b: Column) -> Column:
    """Cosine similarity in double, 0 when either norm is 0."""
    na, nb = norm(a), norm(b)
    return F.when((na > 0) & (nb > 0), dot(a, b) / (na * nb)).otherwise(F.lit(0.0))


def has_width(a: Column, width: int) -> Column:
    return a.isNotNull() & (F.size(a) == width)


def is_zero(a: Column) -> Column:
    return F.forall(a, lambda x: x == 0)
