"""Every job with reference SQL returns the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from ripplerank.plans import batch, reference_sql, streams
from tests.compare import assert_same, duckdb_result
from tests.conftest import data_dir

NAMES = reference_sql.names()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference(spark, name, sf):
    if sf == "odd":
        import os
        root = os.path.join(os.path.dirname(data_dir("sf0.01")), "odd")
    else:
        root = data_dir(sf)
    expected = duckdb_result(root, reference_sql.load(name))
    job = getattr(streams, name, None) or getattr(batch, name)
    got = job(spark, root)
    n = assert_same(got, expected)
    assert n > 0
