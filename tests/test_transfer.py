"""Reading, appending, purging and moving tables through connectors, with made-up rows."""

from __future__ import annotations

import datetime as dt

import pytest

from tallyspark.plans import transfer
from tallyspark.schemas import ARCHIVE, STORED_RAW, snapshot_schema
from tallyspark.sinks.archive import append_documents, purge_archive
from tallyspark.sinks.target import Target, store_table
from tallyspark.sources import tables as T
from tests.helpers import bag

AT = dt.datetime(2026, 3, 1)
DOC = ("a", "view", AT, 1.0, 2.0, AT)


@pytest.fixture(params=["orc", "catalog"])
def archive(request, spark, work_dir):
    if request.param == "orc":
        yield Target(fmt="orc", options={"path": f"{work_dir}/docs"})
        return
    spark.createDataFrame([], ARCHIVE).write.option("path", f"{work_dir}/table").saveAsTable("connector_archive")
    yield Target(table="connector_archive")
    spark.sql("DROP TABLE connector_archive")


def test_archive_behind_a_connector(spark, archive):
    docs = spark.createDataFrame([DOC, ("b", *DOC[1:])], ARCHIVE)
    for expected in (2, 4):
        append_documents(docs, archive)
        assert archive.read(spark, ARCHIVE).count() == expected
    purge_archive(spark, archive)
    assert archive.read(spark, ARCHIVE).count() == 0
    append_documents(docs, archive)
    assert bag(T.scan_event_archive(spark, archive).selectExpr("_id", "user_id").collect()) == [("a", 1.0), ("b", 1.0)]


def test_snapshot_behind_a_connector(spark, work_dir):
    target = Target(fmt="orc", options={"path": f"{work_dir}/users"})
    rows = spark.createDataFrame([("7.0", 3, 3.0, None), (None, None, None, AT)], snapshot_schema("user_id"))
    target.write(rows)
    assert bag(T.scan_snapshot(spark, target, "user_id").collect()) == bag(rows.collect())


@pytest.fixture
def stores(spark, work_dir):
    source, target = ("parquet", {"path": f"{work_dir}/old/{{table}}"}), ("orc", {"path": f"{work_dir}/new/{{table}}"})
    tables = {
        T.RAW: spark.createDataFrame([(1.0, "view", 2.0, AT)] * 2 + [(None, None, None, None)], STORED_RAW),
        T.USER_SNAPSHOT: spark.createDataFrame([("7.0", 3, 3.0, None), ("7", 3, None, AT)], snapshot_schema("user_id")),
        T.ITEM_SNAPSHOT: spark.createDataFrame([], snapshot_schema("item_id")),
        T.ARCHIVE_TABLE: spark.createDataFrame([DOC, DOC, ("b", None, None, None, None, AT)], ARCHIVE),
    }
    for name, rows in tables.items():
        store_table(*source, name).write(rows)
    return source, target, tables


def test_a_repeated_transfer_completes_the_copy(spark, stores):
    source, target, tables = stores
    # An earlier run was cut off: one table is whole, and of another only some of its equal rows arrived.
    store_table(*target, T.USER_SNAPSHOT).write(tables[T.USER_SNAPSHOT])
    store_table(*target, T.ARCHIVE_TABLE).write(tables[T.ARCHIVE_TABLE].limit(1))
    report = {r.table_name: tuple(r)[1:] for r in transfer.transfer_store(spark, source, target).collect()}
    assert report == {T.RAW: (3, 3, 3), T.USER_SNAPSHOT: (2, 2, 2), T.ITEM_SNAPSHOT: (0, 0, 0), T.ARCHIVE_TABLE: (3, 3, 0)}
    for name, rows in tables.items():
        assert bag(store_table(*target, name).read(spark, T.SCHEMAS[name]).collect()) == bag(rows.collect())


def test_nothing_is_purged_if_the_copy_differs(spark, stores):
    source, target, tables = stores
    store_table(*target, T.RAW).write(spark.createDataFrame([(9.0, "view", 9.0, AT)], STORED_RAW))
    with pytest.raises(RuntimeError, match="differs"):
        transfer.transfer_store(spark, source, target)
    assert store_table(*source, T.ARCHIVE_TABLE).read(spark).count() == 3
