"""Reading a data folder's tables and keeping intermediate results on shared storage."""

from __future__ import annotations

import gc
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.session import new_work_dir
from tallyspark.sources.tables import table_path


#: Bytes that go to a Python worker at once, at most; a longer text goes alone.
BATCH_BYTES = 4 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def small_batches(spark: SparkSession) -> None:
    """Hands texts to Python in small batches from now on.

    Spark holds a batch several times over, outside its heap, and batches of thousands of long texts
    take the memory that the sorts and joins of the same executor need.
    """
    spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the folder, whether one file or a folder of files."""
    small_batches(spark)
    return spark.read.parquet(table_path(data_dir, name))


def kept(df: DataFrame, name: str) -> DataFrame:
    """The rows of ``df`` written once under the shared working folder and read back.

    Cuts the lineage: later steps don't compute ``df`` again, and a lost executor loses nothing.
    """
    free_shuffles(df.sparkSession)
    small_batches(df.sparkSession)
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_shuffles(spark: SparkSession) -> None:
    """Lets Spark delete the shuffle files of finished steps now.

    Spark deletes them when its driver happens to collect the objects that name them, which may be
    long after several times the input has piled up on the executors' disks.
    """
    jvm = getattr(spark, "_jvm", None)
    if jvm is None:
        return
    for _ in range(2):  # Python's side of an object lets go of it first, Spark's side after that
        gc.collect()
        jvm.System.gc()
        time.sleep(0.1)


def held_out(key: str, folds: int, fold: int):
    """Whether a row belongs to the part that no model learns from; null keys count as empty."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit(""))) % folds == fold
