"""Moving the serving tables and the event archive from one store to another, through both stores' connectors."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallyspark.session import new_work_dir, use_utc
from tallyspark.sinks.archive import purge_archive
from tallyspark.sinks.target import Target, store_table
from tallyspark.sources import tables as T

SERVING_TABLES = (T.RAW, T.USER_SNAPSHOT, T.ITEM_SNAPSHOT)


def _stored(spark: SparkSession, target: Target, name: str) -> DataFrame:
    """The rows of a table that may not have been written yet."""
    try:
        return target.read(spark, T.SCHEMAS[name]).select(*T.SCHEMAS[name].names)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], T.SCHEMAS[name])


def copy_table(spark: SparkSession, name: str, source: Target, target: Target) -> tuple[int, int]:
    """Adds a table's rows to the target and compares both; returns how many rows each has.

    Only rows that the target doesn't have yet are added, repeated ones as often as they are missing, so a
    run after a failure completes the copy. Fails if the target then differs in any row.
    """
    rows = source.read(spark, T.SCHEMAS[name]).select(*T.SCHEMAS[name].names)
    target.write(rows.exceptAll(_stored(spark, target, name)))
    copied = _stored(spark, target, name)
    read, stored = rows.count(), copied.count()
    if read != stored or not rows.exceptAll(copied).isEmpty():
        raise RuntimeError(f"the copy of {name} differs from its source: {read} rows read, {stored} stored")
    return read, stored


def transfer_store(spark: SparkSession, source: tuple[str, dict[str, str]], target: tuple[str, dict[str, str]]) -> DataFrame:
    """Copies a store's tables and archive, and then empties the old archive.

    ``source`` and ``target`` are a connector's format and its options, in which ``{table}`` stands for
    a table's name. The target's tables must have no other rows. Nothing is purged unless every table's copy
    equals its source. Returns ``table_name``, ``rows_read``, ``rows_stored`` and ``rows_left`` in the source.
    """
    names = (*SERVING_TABLES, T.ARCHIVE_TABLE)
    copied = {name: copy_table(spark, name, store_table(*source, name), store_table(*target, name)) for name in names}
    purge_archive(spark, store_table(*source, T.ARCHIVE_TABLE))
    left = {name: store_table(*source, name).read(spark, T.SCHEMAS[name]).count() for name in names}
    return spark.createDataFrame(
        [(name, *copied[name], left[name]) for name in names],
        "table_name STRING, rows_read BIGINT, rows_stored BIGINT, rows_left BIGINT",
    )


def store_transfer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves a copy of the stored tables from one store to another, both of them folders of files."""
    use_utc(spark)
    work = new_work_dir(spark, "store_transfer")
    source, target = (("parquet", {"path": f"{work}/old/{{table}}"}), ("orc", {"path": f"{work}/new/{{table}}"}))
    for name in (*SERVING_TABLES, T.ARCHIVE_TABLE):
        store_table(*source, name).write(T.read_table(spark, data_dir, name))
    return transfer_store(spark, source, target)
