"""Multiset comparison of a Spark result with reference SQL run in DuckDB.

The Spark result is written to Parquet and both sides are compared inside
DuckDB with EXCEPT ALL in both directions, so large results never pass through
Python.  Floating-point values are compared to 9 significant digits, since the
order of a distributed sum is not fixed.
"""

import os
import tempfile

import duckdb

TABLES = [
    "observations", "observation_lines", "observation_files", "usage_samples",
    "usage_reports", "host_roster",
]


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _normalised(con, relation: str) -> str:
    cols = con.execute(f"DESCRIBE SELECT * FROM {relation}").fetchall()
    exprs = []
    for name, dtype, *_ in cols:
        q = f'"{name}"'
        if dtype in ("DOUBLE", "FLOAT"):
            exprs.append(
                f"CASE WHEN {q} IS NULL OR isnan({q}) OR NOT isfinite({q}) OR {q} = 0 THEN CAST({q} AS DOUBLE) "
                f"ELSE round(CAST({q} AS DOUBLE), 8 - CAST(floor(log10(abs({q}))) AS INTEGER)) END AS {q}"
            )
        elif dtype.startswith("DECIMAL") or dtype in ("INTEGER", "BIGINT", "HUGEINT", "SMALLINT"):
            exprs.append(f"CAST({q} AS HUGEINT) AS {q}")
        else:
            exprs.append(q)
    return f"SELECT {', '.join(exprs)} FROM {relation}"


def compare(df, sql: str, tables_dir: str, scratch: str | None = None) -> dict:
    """Compare Spark DataFrame ``df`` with ``sql``; return counts of differences."""
    scratch = scratch or tempfile.mkdtemp(prefix="compare-", dir="/tmp")
    out = os.path.join(scratch, "actual")
    df.write.mode("overwrite").parquet(out)
    con = connect(tables_dir)
    con.execute(f"CREATE TABLE expected AS {sql}")
    con.execute(f"CREATE VIEW actual AS SELECT * FROM read_parquet('{out}/*.parquet')")
    exp_cols = [c[0] for c in con.execute("DESCRIBE expected").fetchall()]
    act_cols = [c[0] for c in con.execute("DESCRIBE actual").fetchall()]
    result = {"columns_match": exp_cols == act_cols, "expected_columns": exp_cols,
              "actual_columns": act_cols}
    if exp_cols != act_cols:
        return result
    e, a = _normalised(con, "expected"), _normalised(con, "actual")
    result["expected_rows"] = con.execute("SELECT count(*) FROM expected").fetchone()[0]
    result["actual_rows"] = con.execute("SELECT count(*) FROM actual").fetchone()[0]
    result["missing"] = con.execute(f"SELECT count(*) FROM ({e} EXCEPT ALL {a})").fetchone()[0]
    result["extra"] = con.execute(f"SELECT count(*) FROM ({a} EXCEPT ALL {e})").fetchone()[0]
    result["missing_sample"] = con.execute(f"{e} EXCEPT ALL {a} LIMIT 3").fetchall()
    result["extra_sample"] = con.execute(f"{a} EXCEPT ALL {e} LIMIT 3").fetchall()
    result["ok"] = result["missing"] == 0 and result["extra"] == 0
    return result
