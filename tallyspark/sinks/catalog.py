"""Creating the serving tables in the session catalog.

A namespace with three tables: the raw event table (partitioned by UTC event date) and the
per-user and per-item count snapshots. Creation is idempotent: existing tables and their rows
are left as they are.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

DEFAULT_NAMESPACE = "interaction_data"
RAW_TABLE = "interaction_data"
USER_SNAPSHOT = "user_aggregates"
ITEM_SNAPSHOT = "item_aggregates"


def _location(base: str | None, name: str) -> str:
    return f" LOCATION '{base.rstrip('/')}/{name}'" if base else ""


def _options(options: dict[str, str] | None) -> str:
    quoted = lambda text: "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f" OPTIONS ({', '.join(f'{quoted(k)} {quoted(v)}' for k, v in options.items())})" if options else ""


def create_serving_tables(
    spark: SparkSession,
    namespace: str = DEFAULT_NAMESPACE,
    location: str | None = None,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
) -> None:
    """Creates the namespace and its three tables if they are missing.

    ``fmt`` and ``options`` name the store's data source and its connection options.

    With ``location`` the tables live under that folder (shared storage on a cluster); without
    it, under the session's warehouse.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {namespace}.{RAW_TABLE} (
              user_id BIGINT, interaction_type STRING, item_id BIGINT, timestamp TIMESTAMP, event_date DATE)
            USING {fmt}{_options(options)} PARTITIONED BY (event_date){_location(location, RAW_TABLE)}"""
    )
    for table, key in ((USER_SNAPSHOT, "user_id"), (ITEM_SNAPSHOT, "item_id")):
        spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {namespace}.{table} (
                  {key} STRING, total_interactions INT, average_interactions DOUBLE, timestamp TIMESTAMP)
                USING {fmt}{_options(options)}{_location(location, table)}"""
        )


def table_location(spark: SparkSession, qualified_name: str) -> str:
    """The storage folder of a catalog table, for the path-based writers."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified_name}").collect()
    for row in rows:
        if row.col_name == "Location":
            return row.data_type
    raise ValueError(f"{qualified_name} has no location")
