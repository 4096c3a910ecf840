"""Reference SQL for the queries, in DuckDB's dialect, used to test the Spark plans.

Each ``<query>.sql`` holds the final SELECT of one query; ``parsed_log.sql`` holds the common
table expressions they build on (the parsed log, valid events, per-key counts, the stored raw
table with integer ids). The SQL runs over the tables registered as views under their names.
"""

from __future__ import annotations

from importlib import resources

COMMON = "parsed_log"


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    names = [p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n != COMMON)


def reference_sql(name: str) -> str:
    """The complete statement for one query: the common expressions, then its SELECT."""
    return f"WITH\n{_text(COMMON).strip()}\n{_text(name).strip()}\n"
