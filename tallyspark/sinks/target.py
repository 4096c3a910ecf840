"""Tables of stores that Spark reaches through its catalog or a connector: read, written and emptied by the jobs."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Target:
    """A table of the session's catalog (``table``), or whatever a data source writes to.

    ``fmt`` names the source, such as a database connector; ``options`` hold its connection, the
    table and what else it asks for.
    """

    table: str | None = None
    fmt: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def __post_init__(self):
        if (self.table is None) == (self.fmt is None):
            raise ValueError("a target is either a catalog table or a format with its options")

    def write(self, rows: DataFrame, overwrite: bool = False) -> None:
        """Appends the rows, or puts them in place of all others; columns go by name."""
        if self.table:
            columns = rows.sparkSession.table(self.table).columns
            rows.select(*columns).write.insertInto(self.table, overwrite=overwrite)
        else:
            mode = "overwrite" if overwrite else "append"
            rows.write.format(self.fmt).options(**self.options).mode(mode).save()

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        """All rows as stored. ``schema`` is for sources that don't know their own, such as folders of files."""
        if self.table:
            return spark.table(self.table)
        reader = spark.read.format(self.fmt).options(**self.options)
        return (reader.schema(schema) if schema else reader).load()

    def purge(self, spark: SparkSession, schema: StructType | None = None) -> None:
        """Removes every row and keeps the table, with its columns, in place."""
        self.write(spark.createDataFrame([], schema or self.read(spark).schema), overwrite=True)


def store_table(fmt: str, options: dict[str, str], name: str) -> Target:
    """One table of a store: ``{table}`` in the connection options stands for its name."""
    return Target(fmt=fmt, options={key: value.replace("{table}", name) for key, value in options.items()})
