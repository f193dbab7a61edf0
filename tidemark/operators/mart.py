"""The customer mart: active customers with each of their current addresses.

The status filter applies to the snapshot, after the latest version is
chosen, so a customer whose latest version is inactive is absent. Address
columns whose names clash with customer columns get the suffix ``_endereco``.

The join is planned skew-safe: addresses are joined *to* the active
customers (one row per key) as an inner join, so a customer owning a large
share of the addresses sits on the splittable side, and customers without an
address come from an anti join against the distinct owner keys.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CUSTOMER_COLUMNS = [
    "id_cliente", "arquivo", "linha_arquivo", "nome", "email", "cpf", "data_nascimento", "status",
    "data_evento", "canal", "data_processamento", "data_atualizacao",
]
ADDRESS_COLUMNS = [
    "id_endereco", "arquivo_endereco", "linha_arquivo_endereco", "cep", "logradouro", "numero", "bairro",
    "cidade", "estado", "data_evento_endereco", "complemento", "data_processamento_endereco",
    "data_atualizacao_endereco",
]
MART_COLUMNS = CUSTOMER_COLUMNS + ADDRESS_COLUMNS + ["idade"]
CLASHING = ["arquivo", "linha_arquivo", "data_evento", "data_processamento", "data_atualizacao"]
STATE_MART_COLUMNS = [
    "id_cliente", "id_endereco", "nome", "email", "cpf", "data_nascimento", "status", "cep", "logradouro",
    "numero", "bairro", "cidade", "estado", "idade",
]


def as_date(value: dt.date | str | Column) -> Column:
    if isinstance(value, Column):
        return value.cast("date")
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(value))


def calendar_age(birth: Column, as_of: Column) -> Column:
    """Year of ``as_of`` minus year of birth, ignoring whether the birthday passed."""
    return (F.year(as_of) - F.year(birth)).cast("int")


def completed_years(birth: Column, as_of: Column) -> Column:
    """Whole years from birth to ``as_of``; a 29 February birthday falls on
    1 March in years without that day."""
    year = F.year(as_of)
    leap = ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)
    feb29 = (F.month(birth) == 2) & (F.dayofmonth(birth) == 29)
    birthday = F.when(feb29 & ~leap, F.lit(301)).otherwise(F.month(birth) * 100 + F.dayofmonth(birth))
    today = F.month(as_of) * 100 + F.dayofmonth(as_of)
    return (year - F.year(birth) - F.when(today < birthday, 1).otherwise(0)).cast("int")


def active_customers(customers_snapshot: DataFrame) -> DataFrame:
    return customers_snapshot.where(F.col("status") == F.lit("ativo"))


def build_mart(customers_snapshot: DataFrame, addresses_snapshot: DataFrame, as_of: dt.date | str | Column) -> DataFrame:
    active = active_customers(customers_snapshot).select(*CUSTOMER_COLUMNS)
    addresses = addresses_snapshot.select(
        "id_cliente", *[F.col(c).alias(f"{c}_endereco") if c in CLASHING else F.col(c) for c in
                        ["id_endereco", "arquivo", "linha_arquivo", "cep", "logradouro", "numero", "bairro",
                         "cidade", "estado", "data_evento", "complemento", "data_processamento",
                         "data_atualizacao"]]
    )
    with_address = addresses.join(active, "id_cliente", "inner")
    owners = addresses.select("id_cliente").distinct()
    without_address = active.join(owners, "id_cliente", "left_anti").select(
        *CUSTOMER_COLUMNS, *[F.lit(None).cast(addresses.schema[c].dataType).alias(c) for c in ADDRESS_COLUMNS]
    )
    mart = with_address.select(*CUSTOMER_COLUMNS, *ADDRESS_COLUMNS).unionByName(without_address)
    return mart.withColumn("idade", calendar_age(F.col("data_nascimento"), as_date(as_of)))
