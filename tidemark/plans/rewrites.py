"""Taking rows out of stored tables so that a stop at any point loses none.

Files can't be changed in place, and replacing a folder that a job still reads, or
being stopped while replacing it, would lose rows. So the rows that stay are first
written to a work folder in the lake, for those days only that lose any; then the days
are replaced from there; then the copy is emptied. Markers tell a later run with the
same work folder which steps are complete.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources import layers, markers

DAY = layers.DAY


@dataclass(frozen=True)
class StoredTable:
    """A table of the lake, in day folders unless ``by_day`` is false."""

    name: str
    path: str
    by_day: bool = True
    log_of: str | None = None  #: the entity, if this is its rejection log

    def read(self, spark: SparkSession) -> DataFrame:
        """All rows with all columns, also undeclared ones."""
        if self.log_of:
            return layers.read_rejection_log(spark, self.path).where(F.col("entidade") == self.log_of)
        return spark.read.option("mergeSchema", True).parquet(self.path)

    def replace(self, rows: DataFrame, days: list) -> None:
        """Put ``rows`` in place of the given days, or of everything."""
        if self.log_of:
            layers.write_rejection_log(rows, self.path)
        elif self.by_day:
            layers.replace_day_partitions(rows, self.path)
        else:
            return layers.write_table(rows, self.path)
        left = {r[0] for r in rows.select(DAY).distinct().collect()}
        folders = [f"{DAY}={d.isoformat()}" for d in days if d not in left]
        base = layers.layer_path(self.path, f"entidade={self.log_of}") if self.log_of else self.path
        layers.empty_day_partitions(rows.sparkSession, base, folders, rows.drop(DAY, *(["entidade"] if self.log_of else [])).schema, "json" if self.log_of else "parquet")


COUNTS = "tabela string, dia date, removidas bigint, restantes bigint"


def take_out(spark: SparkSession, work: str, table: StoredTable, kept: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Leave only the rows that ``kept`` returns in ``table``; (tabela, dia, removidas,
    restantes) for each of its days, dia null for a table without day folders. With the
    ``work`` folder of a stopped run it goes on where that run stopped."""
    counts_path, copy = f"{work}/counts/{table.name}", f"{work}/rows/{table.name}"
    done = markers.marked_names(spark, work)
    if not markers.exists(spark, table.path):
        return spark.createDataFrame([], COUNTS)
    day = F.col(DAY) if table.by_day else F.lit(None).cast("date")
    if f"{table.name}-copied" not in done:
        rows = table.read(spark)
        before, after = (df.groupBy(day.alias("dia")).agg(F.count("*").alias("n")) for df in (rows, kept(rows)))
        left = F.coalesce(after["n"], F.lit(0))
        counts = before.join(after, before["dia"].eqNullSafe(after["dia"]), "left")
        layers.write_table(counts.select(F.lit(table.name).alias("tabela"), before["dia"], (before["n"] - left).alias("removidas"), left.alias("restantes")), counts_path)
    counts = spark.read.schema(COUNTS).parquet(counts_path)
    days = [r.dia for r in counts.where("removidas > 0").collect()]  # one row for each day
    if days and f"{table.name}-copied" not in done:
        layers.write_table(kept(rows.where(F.col(DAY).isin(days)) if table.by_day else rows), copy)
    markers.mark_name(spark, work, f"{table.name}-copied")
    if days and f"{table.name}-replaced" not in done:
        rows = layers.read_table(spark, copy)
        table.replace(rows, days)
        markers.mark_name(spark, work, f"{table.name}-replaced")
    if days and f"{table.name}-cleared" not in done:
        layers.write_table(spark.createDataFrame([], layers.read_table(spark, copy).schema), copy)
        markers.mark_name(spark, work, f"{table.name}-cleared")
    return counts
