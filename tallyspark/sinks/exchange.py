"""Rewriting part of a table so that an interrupted rewrite loses nothing.

Spark's overwrite deletes old files before the new ones are in place. The new rows are therefore written
to a copy first, and a journal beside the table says which copies are complete and which have
been exchanged. Whoever rewrites the table next reads the rows of unfinished copies along with the table's.
A finished copy is deleted; one that an interrupted run left stays until its owner deletes it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_JOURNAL = "copy STRING, finished BOOLEAN"
_NOTHING_THERE = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def _beside(path: str, name: str) -> str:
    return f"{path.rstrip('/')}.{name}"


def unfinished_copies(spark: SparkSession, path: str) -> list[str]:
    """Complete copies of rewritten rows that may not all be back in the table."""
    try:
        journal = spark.read.schema(_JOURNAL).parquet(_beside(path, "exchanges"))
    except AnalysisException as error:
        if error.getCondition() not in _NOTHING_THERE:
            raise
        return []
    left = journal.groupBy("copy").agg(F.bool_or("finished").alias("finished")).where("NOT finished")
    return sorted(row["copy"] for row in left.collect())


def rows_with_copies(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """The table's rows and those of unfinished copies; a row may come from both.

    Without ``schema`` the columns are those of the table or, if it has no file left, of a copy.
    """
    parts = []
    for location in (path, *unfinished_copies(spark, path)):
        try:
            parts.append((spark.read.schema(schema) if schema else spark.read).parquet(location))
        except AnalysisException as error:
            if error.getCondition() not in _NOTHING_THERE:
                raise
    if not parts:
        raise FileNotFoundError(path)
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows


def exchange(spark: SparkSession, path: str, write_copy: Callable[[str], None], put_in_place: Callable[[DataFrame], None]) -> None:
    """Replaces rows of the table at ``path``.

    ``write_copy`` writes the new rows as Parquet to the folder it is given, and ``put_in_place`` overwrites the
    table's old rows with them. The new rows must include those of ``rows_with_copies`` that stay.
    """
    before = unfinished_copies(spark, path)
    copy = _beside(path, f"copy-{uuid.uuid4().hex[:12]}")
    write_copy(copy)
    note = lambda copies, finished: (
        spark.createDataFrame([(name, finished) for name in copies], _JOURNAL).coalesce(1).write.mode("append").parquet(_beside(path, "exchanges"))
    )
    note([copy], False)
    put_in_place(spark.read.parquet(copy))
    note([copy, *before], True)
    _remove(spark, copy)


def _remove(spark: SparkSession, copy: str) -> None:
    """Deletes a copy that this run has written and exchanged."""
    if getattr(spark, "_jvm", None) is not None:
        folder = spark._jvm.org.apache.hadoop.fs.Path(copy)
        folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)
