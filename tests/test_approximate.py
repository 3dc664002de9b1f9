"""Approximate summaries against exact answers computed in DuckDB."""

import math

from compare import connect
from nightjar.plans import observation_jobs, usage_jobs


def _rank_ok(values, q, got, slack=0.01):
    """``got`` is one of ``values`` (sorted) whose 1-based rank lies within
    slack*n of the whole rank ceil(q*n) that holds the q-quantile."""
    n = len(values)
    target = max(1, math.ceil(q * n))
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(abs(r - target) <= slack * n for r in ranks)


def test_distinct_objects_estimate_within_five_percent(spark, sf01):
    exact = {r[0]: r[1] for r in connect(sf01).execute(
        'SELECT category, count(DISTINCT "object") FROM observations GROUP BY category').fetchall()}
    got = {r.category: r.objects_estimate
           for r in observation_jobs.observation_distinct_objects_approx(spark, sf01).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_seeing_quantiles_are_data_values_near_rank(spark, sf01):
    con = connect(sf01)
    rows = con.execute("""
        SELECT upper(regexp_replace(instrument, '^\\s+|\\s+$', '', 'g')) AS k,
               list(CAST(TRY_CAST(seeing AS FLOAT) AS DOUBLE) ORDER BY TRY_CAST(seeing AS FLOAT))
        FROM observations
        WHERE isfinite(TRY_CAST(seeing AS FLOAT)) AND TRY_CAST(seeing AS FLOAT) > 0
        GROUP BY 1""").fetchall()
    values = {k: v for k, v in rows}
    out = observation_jobs.observation_seeing_quantiles_approx(spark, sf01).collect()
    assert {r.instrument for r in out} == set(values)
    for r in out:
        vals = values[r.instrument]
        assert r["values"] == len(vals)
        assert _rank_ok(vals, 0.5, r.seeing_p50) and _rank_ok(vals, 0.9, r.seeing_p90)


def test_cpu_quantiles_are_data_values_near_rank(spark, sf01):
    con = connect(sf01)
    rows = con.execute("""
        SELECT host, list(c ORDER BY c) FROM (
          SELECT DISTINCT sample_id, host, CAST(round_even(100 - cpu_idle_pct, 0) AS INTEGER) AS c
          FROM usage_samples) WHERE c IS NOT NULL GROUP BY host""").fetchall()
    values = {k: v for k, v in rows}
    out = usage_jobs.usage_cpu_quantiles_approx(spark, sf01).collect()
    assert {r.host for r in out} == set(values)
    for r in out:
        vals = values[r.host]
        assert r.samples == len(vals)
        assert _rank_ok(vals, 0.5, r.cpu_p50) and _rank_ok(vals, 0.95, r.cpu_p95)
    assert not math.isnan(sum(r.cpu_p50 for r in out))
