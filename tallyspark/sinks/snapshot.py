"""Replacing a stored per-key count snapshot with a fresh one."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallyspark.sinks.target import Target


def replace_snapshot(snapshot: DataFrame, destination: str | Target) -> None:
    """Truncates and rewrites the snapshot: a Parquet table at a path, or a serving store's table.

    No earlier row survives. Safe to repeat with the same snapshot. Readers can briefly see an empty
    table, as with a truncate-and-insert in the serving store.
    """
    if isinstance(destination, Target):
        destination.write(snapshot, overwrite=True)
    else:
        snapshot.write.mode("overwrite").parquet(destination)
