"""Every batch job against its reference SQL, run in DuckDB over the same tables."""

import os

import pytest

from compare import compare
from nightjar.plans import lines_jobs, observation_jobs, sql, usage_jobs

JOBS = {
    "exact_sum": usage_jobs.exact_sum_mem_used,
    "sum_of_squares_column": usage_jobs.sum_of_squares_mem_used,
}
STREAMS = {"usage_stream", "usage_stream_snapshot", "usage_board_stream"}


def job(name):
    if name in JOBS:
        return JOBS[name]
    for module in (observation_jobs, usage_jobs, lines_jobs):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


BATCH = [n for n in sql.names() if n not in STREAMS]


@pytest.mark.parametrize("name", BATCH)
def test_matches_reference_sql(spark, sf01, workdir, name):
    result = compare(job(name)(spark, sf01), sql.load(name), sf01, workdir)
    assert result["columns_match"], result
    assert result["ok"], result


# The odd tables repeat rows and keys and hold NULLs; the two 33-million-row
# snapshots are left to the sf0.01 comparison above.
ODD = [n for n in BATCH if n not in ("usage_snapshot", "usage_report_snapshot")]


@pytest.mark.parametrize("name", ODD)
def test_odd_tables_match_reference_sql(spark, data_root, workdir, name):
    odd = os.path.join(data_root, "odd")
    result = compare(job(name)(spark, odd), sql.load(name), odd, workdir)
    assert result["ok"], result
