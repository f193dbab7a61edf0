"""Latest version per key (type 1 slowly changing dimension).

The winner per key has the greatest event time; ties go to the later
processing day, then the greater file name, then the greater row number, so
the result is deterministic and does not depend on how history is split into
days or files. Late events compete on event time, so an old event delivered
last never replaces a newer one.

``row_number() == 1`` over a key window plans as a window group limit that
runs before and after the shuffle: each map task keeps only its best row per
key, so a key holding a large share of all rows does not land whole in one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VERSION_ORDER = ("data_evento", "data_processamento", "arquivo", "linha_arquivo")


def latest_per_key(df: DataFrame, key: str | Sequence[str], order: Sequence[str] = VERSION_ORDER) -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def snapshot(df: DataFrame, key: str, updated_at: Column | None = None, order: Sequence[str] = VERSION_ORDER) -> DataFrame:
    """Latest version per key plus ``data_atualizacao``, the same on every row."""
    stamp = F.current_timestamp() if updated_at is None else updated_at.cast("timestamp")
    return latest_per_key(df, key, order).withColumn("data_atualizacao", stamp)
