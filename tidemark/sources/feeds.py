"""Reading the change feeds with declared all-text schemas.

Every cell lands as text exactly as delivered, so the rules can report the
offending value and postal codes keep their leading zeros. Columns a delivery
lacks read as null; columns beyond the declared ones are ignored by the
readers here but pass through the validators when present in a frame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CLIENTES_COLUMNS = [
    "arquivo", "linha_arquivo", "id_cliente", "nome", "email", "cpf",
    "data_nascimento", "status", "data_evento", "canal", "data_processamento",
]
ENDERECOS_COLUMNS = [
    "arquivo", "linha_arquivo", "id_endereco", "id_cliente", "cep", "logradouro",
    "numero", "bairro", "cidade", "estado", "data_evento", "complemento", "data_processamento",
]


def _text_schema(columns: list[str]) -> T.StructType:
    fields = []
    for c in columns:
        if c == "linha_arquivo":
            fields.append(T.StructField(c, T.LongType()))
        elif c == "data_processamento":
            fields.append(T.StructField(c, T.DateType()))
        else:
            fields.append(T.StructField(c, T.StringType()))
    return T.StructType(fields)


CLIENTES_SCHEMA = _text_schema(CLIENTES_COLUMNS)
ENDERECOS_SCHEMA = _text_schema(ENDERECOS_COLUMNS)
SCHEMAS = {"clientes": CLIENTES_SCHEMA, "enderecos": ENDERECOS_SCHEMA}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_feed(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """Read one feed (``clientes`` or ``enderecos``) with its all-text schema."""
    return spark.read.schema(SCHEMAS[entity]).parquet(path)


def source_rows(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Customer and address source rows with their declared columns, repeats included."""
    return [read_feed(spark, table_path(data_dir, entity), entity) for entity in SCHEMAS]


def distinct_source_rows(df: DataFrame) -> DataFrame:
    """Drop exact repeats of a source row.

    Rows equal in (arquivo, linha_arquivo) are whole copies (a file delivered
    twice), so a distinct over all columns keeps one of each. It plans as a
    hash aggregate with partial aggregation on every map task, so even a
    source row copied a huge number of times collapses before the shuffle.
    """
    return df.distinct()


def extra_columns(rows: DataFrame, entity: str) -> list[str]:
    """Columns of ``rows`` that the feed's schema doesn't declare."""
    return [c for c in rows.columns if c not in SCHEMAS[entity].names]


#: Holds the undeclared columns of a row as a JSON object, so that tables which gather
#: files of different layouts have one schema. ``unpacked`` makes columns of them again.
OTHERS = "outras_colunas"


def packed(rows: DataFrame, entity: str) -> DataFrame:
    """``rows`` with their undeclared columns in ``OTHERS``, null where none has a value."""
    others = [c for c in extra_columns(rows, entity) if c != OTHERS]
    if not others:
        return rows.withColumn(OTHERS, F.lit(None).cast("string"))
    values = F.map_filter(F.create_map(*(x for c in others for x in (F.lit(c), F.col(f"`{c}`").cast("string")))), lambda _, v: v.isNotNull())
    return rows.select(*(c for c in rows.columns if c in SCHEMAS[entity].names), F.when(F.size(values) > 0, F.to_json(values)).alias(OTHERS))


def unpacked(rows: DataFrame, entity: str) -> DataFrame:
    """``rows`` with a column for each name in ``OTHERS``. Names that differ only in case
    share one column; one that equals a declared name but for case gets ``_extra``."""
    values = F.from_json(OTHERS, "map<string,string>")
    names: dict[str, list[str]] = {}
    for (name,) in rows.where(F.col(OTHERS).isNotNull()).select(F.explode(F.map_keys(values)).alias("name")).distinct().orderBy("name").collect():  # column names
        names.setdefault(name.lower(), []).append(name)
    columns = {
        spelled[0] + ("_extra" if lower in SCHEMAS[entity].names else ""): F.coalesce(*(F.element_at(values, F.lit(n)) for n in spelled)) for lower, spelled in names.items()
    }
    return (rows.withColumns(columns) if columns else rows).drop(OTHERS)


def delivered(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    """Source rows of a feed, repeats included, with every column it came with: declared
    ones typed and null where absent, unknown ones as text after them."""
    found = spark.read.option("mergeSchema", True).parquet(table_path(data_dir, entity))
    declared = [
        (F.col(f.name) if f.name in found.columns else F.lit(None)).cast(f.dataType).alias(f.name) for f in SCHEMAS[entity]
    ]
    return found.select(*declared, *(F.col(f"`{c}`").cast("string") for c in extra_columns(found, entity)))


def clientes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct customer source rows of ``<data_dir>/clientes.parquet``."""
    return distinct_source_rows(read_feed(spark, table_path(data_dir, "clientes"), "clientes"))


def enderecos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct address source rows of ``<data_dir>/enderecos.parquet``."""
    return distinct_source_rows(read_feed(spark, table_path(data_dir, "enderecos"), "enderecos"))


def with_columns_of(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add any of ``columns`` the frame lacks as null text."""
    missing = [c for c in columns if c not in df.columns]
    if not missing:
        return df
    return df.withColumns({c: F.lit(None).cast("string") for c in missing})
