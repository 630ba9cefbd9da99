"""Each job equals its reference SQL (run by DuckDB over the same Parquet tables)."""

import os

import pytest

import oracle
import registry

CASES = sorted(registry.with_sql())


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_matches_reference_sql(spark, data_root, folder, name):
    job, sql = registry.with_sql()[name]
    source = os.path.join(data_root, folder)
    problem = oracle.diff(job(spark, source), source, sql)
    assert problem is None, problem


def test_every_sql_case_finds_rows(data_root):
    """Two empty results prove nothing: each reference statement returns rows on some tables."""
    folders = [os.path.join(data_root, f) for f in ("sf0.001", "sf0.01", "odd")]
    empty = [
        n for n in CASES
        if not any(oracle.duckdb_rows(f, registry.with_sql()[n][1])[1] for f in folders)
    ]
    assert empty == []
