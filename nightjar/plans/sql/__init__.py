"""Reference SQL, one file per query, stating in plain SQL what the query
returns over the input tables registered as views under their names.  The
test suite runs each file in DuckDB and compares the result with the Spark job.
"""

from importlib import resources


def names() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(
        p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )


def load(name: str) -> str:
    """The reference SQL text for query ``name``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
