"""Generic rule-based validation.

``annotate`` evaluates a list of checks in one projection and attaches the
ordered list of failures to every row. Everything else is derived from that
annotated frame without another pass over the input:

* ``failure_records``: one row per failed check (the rejection log);
* ``passing``: the rows with no failure, projected to their typed form;
* ``failing_rows``: each failing row once, with its failed fields and reasons.

No step shuffles, so validation scales with the number of input partitions.
Users extend a preset by appending any boolean ``Column`` as a new ``Check``.

The failure list is a ``concat`` of one-element arrays, one per failed check,
rather than a filter over an array: higher-order functions (lambdas) fall
out of whole-stage code generation and would drag every rule inside them
into interpreted evaluation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FAILURES = "_failures"
FAILURE_TYPE = T.StructType([
    T.StructField("campo", T.StringType()),
    T.StructField("valor", T.StringType()),
    T.StructField("motivo", T.StringType()),
])


def no_failures() -> Column:
    return F.array().cast(T.ArrayType(FAILURE_TYPE))


@dataclass(frozen=True)
class Check:
    """A rule on one field: ``fails`` is true (never null) when the row breaks it."""

    field: str
    fails: Column
    reason: str
    value: Column | None = None

    def failure(self) -> Column:
        """A one-element array holding this failure, or an empty array."""
        value = F.col(self.field) if self.value is None else self.value
        record = F.struct(
            F.lit(self.field).alias("campo"),
            value.cast("string").alias("valor"),
            F.lit(self.reason).alias("motivo"),
        )
        return F.when(self.fails, F.array(record)).otherwise(no_failures())


def annotate(df: DataFrame, checks: Sequence[Check], typed: Mapping[str, Column] | None = None) -> DataFrame:
    """Attach the typed form of each column in ``typed`` as ``_typed_<name>`` and
    ``_failures`` (array of campo/valor/motivo, in check order). Checks may read the
    typed columns (``typed_form``), so that no value is parsed once more to be judged."""
    out = df.withColumns({f"_typed_{k}": v for k, v in typed.items()}) if typed else df
    return out.withColumn(FAILURES, F.concat(*[c.failure() for c in checks]))


def typed_form(column: str) -> Column:
    """The typed form of a column, for checks on frames that ``annotate`` gives one."""
    return F.col(f"_typed_{column}")


def failure_records(
    annotated: DataFrame,
    entity: str,
    row_number: Column | None = None,
    keep: Sequence[str] = ("arquivo",),
    trailing: Sequence[str] = ("data_processamento",),
) -> DataFrame:
    """One row per failed check: keep..., linha, entidade, campo, valor, motivo, trailing..."""
    linha = F.col("linha_arquivo") if row_number is None else row_number
    # Rows without failures explode to nothing, so no filter is needed.
    exploded = annotated.select(*keep, linha.alias("linha"), *trailing, F.explode(FAILURES).alias("_f"))
    return exploded.select(
        *keep,
        "linha",
        F.lit(entity).alias("entidade"),
        F.col("_f.campo").alias("campo"),
        F.col("_f.valor").alias("valor"),
        F.col("_f.motivo").alias("motivo"),
        *trailing,
    )


def passing(annotated: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with no failure, each column in its typed form when one exists."""
    typed = {c[len("_typed_"):] for c in annotated.columns if c.startswith("_typed_")}
    return annotated.where(F.size(FAILURES) == 0).select(
        *[F.col(f"_typed_{c}").alias(c) if c in typed else F.col(c) for c in columns]
    )


def failing_rows(annotated: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each failing row once, with its original cells plus ``campos`` and
    ``erros`` in check order (duplicates kept)."""
    return annotated.where(F.size(FAILURES) > 0).select(
        *columns,
        F.col(f"{FAILURES}.campo").alias("campos"),
        F.col(f"{FAILURES}.motivo").alias("erros"),
    )
