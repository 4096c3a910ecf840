"""Session settings the jobs rely on, and the shared folder they write working tables to."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> SparkSession:
    """Reads and shows zoneless times as UTC, as the event producer means them."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


@contextmanager
def setting(spark: SparkSession, name: str, value) -> Iterator[None]:
    """Sets a session setting for a while. A streaming query keeps the settings that it is started with."""
    usual = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if usual is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, usual)


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) only have the configuration.
        return None


def _is_local(spark: SparkSession) -> bool:
    master = spark.conf.get("spark.master", "") or ""
    return master.startswith("local")


# Local folders chosen for local-mode sessions that name no shared folder, by session.
_LOCAL_ROOTS: dict[int, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and working tables: ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach. Only a local-mode
    session without the setting gets a fresh local folder, which becomes its checkpoint folder.
    """
    root = (
        spark.conf.get(CHECKPOINT_DIR_CONF, None)
        or _LOCAL_ROOTS.get(id(spark))
        or _context_checkpoint_dir(spark)
    )
    if not root:
        if not _is_local(spark):
            raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tallyspark-")
        _LOCAL_ROOTS[id(spark)] = root
        try:
            spark.sparkContext.setCheckpointDir(root)
        except Exception:
            # Without a local SparkContext (Spark Connect) the folder is only remembered here.
            pass
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the shared work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """The rows, computed once and read back from the shared work root."""
    path = new_work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
