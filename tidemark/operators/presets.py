"""Rule presets for the customer and address feeds.

Reason texts are output data that downstream reports and people match on, so
they are kept exactly. The standard profile strips and normalises; the basic
profile matches exact text; the compact address profile reports one combined
required-field reason and checks owners against every customer key text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.parse import (
    VALID_STATUSES,
    normalize_cep,
    normalize_status,
    normalize_uf,
    parse_date_prefix,
    parse_datetime,
    parse_key,
)
from tidemark.functions import rules
from tidemark.functions.text import blank, full_match
from tidemark.operators.validate import Check, annotate, typed_form
from tidemark.sources.feeds import CLIENTES_COLUMNS, ENDERECOS_COLUMNS, with_columns_of

# Reason texts of the standard profile, as written to the rejection logs.
REQUIRED = "campo obrigatório ausente/vazio"
CPF_INVALID = "CPF inválido (formato XXX.XXX.XXX-XX)"
EMAIL_INVALID = "e-mail inválido"
BIRTH_DATE_INVALID = "data inválida (YYYY-MM-DD)"
STATUS_INVALID = "status inválido (ativo|inativo|suspenso)"
EVENT_TIME_INVALID = "data_evento inválido (YYYY-MM-DD HH:MM:SS)"
CEP_INVALID = "CEP inválido (XXXXX-XXX ou XXXXXXXX)"
UF_INVALID = "UF inválida (2 letras)"
OWNER_UNKNOWN = "integridade referencial: id_cliente inexistente em clientes"
KEY_INVALID = "chave inválida (inteiro)"

# Reason texts of the basic profile.
BASIC_CPF_INVALID = "CPF inválido"
BASIC_EMAIL_INVALID = "E-mail inválido"
BASIC_STATUS_INVALID = "Status inválido"
BASIC_BIRTH_DATE_INVALID = "Data nascimento inválida"
BASIC_CEP_INVALID = "CEP inválido"

# Reason texts of the compact address profile.
COMPACT_REQUIRED = "Campos obrigatórios faltando"
COMPACT_CEP_INVALID = "CEP inválido"
COMPACT_OWNER_UNKNOWN = "id_cliente não encontrado em clientes"

CLIENTES_REQUIRED = ["id_cliente", "nome", "email", "cpf", "data_nascimento", "status", "data_evento"]
ENDERECOS_REQUIRED = [
    "id_endereco", "id_cliente", "cep", "logradouro", "numero", "bairro", "cidade", "estado", "data_evento",
]
COMPACT_REQUIRED_FIELDS = ["id_endereco", "id_cliente", "cep", "logradouro", "bairro", "cidade", "estado"]

# Column names of the temporary owner-lookup columns.
OWNER_KEY = "_owner_key"
OWNER_KNOWN = "_owner_known"


def _required(fields: list[str]) -> list[Check]:
    return [Check(f, blank(f), REQUIRED) for f in fields]


def clientes_standard_checks() -> list[Check]:
    """Required fields, then CPF, e-mail, birth date, status, event time, key.
    They read the typed columns of ``clientes_typed``."""
    return _required(CLIENTES_REQUIRED) + [
        Check("cpf", ~rules.cpf_ok("cpf"), CPF_INVALID),
        Check("email", ~rules.email_ok("email"), EMAIL_INVALID),
        Check("data_nascimento", typed_form("data_nascimento").isNull(), BIRTH_DATE_INVALID),
        Check("status", ~F.coalesce(typed_form("status").isin(*VALID_STATUSES), F.lit(False)), STATUS_INVALID),
        Check("data_evento", typed_form("data_evento").isNull(), EVENT_TIME_INVALID),
        Check("id_cliente", ~blank("id_cliente") & typed_form("id_cliente").isNull(), KEY_INVALID),
    ]


def clientes_typed() -> dict[str, Column]:
    """Typed, normalised form of a valid customer row; other columns pass as given."""
    return {
        "id_cliente": parse_key("id_cliente"),
        "data_nascimento": parse_date_prefix("data_nascimento"),
        "status": normalize_status("status"),
        "data_evento": parse_datetime("data_evento"),
    }


def judge_clientes(df: DataFrame) -> DataFrame:
    """Annotate customer rows with their standard failures and typed values."""
    df = with_columns_of(df, CLIENTES_COLUMNS)
    return annotate(df, clientes_standard_checks(), clientes_typed())


def enderecos_standard_checks() -> list[Check]:
    """Required fields, then CEP, state, owner, event time, key.

    The owner check reads ``_owner_known``, set by ``judge_enderecos`` from a
    join with the batch's valid customer keys; others read the typed columns of
    ``enderecos_typed``.
    """
    return _required(ENDERECOS_REQUIRED) + [
        Check("cep", typed_form("cep").isNull(), CEP_INVALID),
        Check("estado", ~full_match(typed_form("estado"), rules.UF_PATTERN), UF_INVALID),
        Check("id_cliente", F.col(OWNER_KNOWN).isNull(), OWNER_UNKNOWN),
        Check("data_evento", typed_form("data_evento").isNull(), EVENT_TIME_INVALID),
        Check("id_endereco", ~blank("id_endereco") & typed_form("id_endereco").isNull(), KEY_INVALID),
    ]


def enderecos_typed() -> dict[str, Column]:
    return {
        "id_endereco": parse_key("id_endereco"),
        "id_cliente": F.col(OWNER_KEY),
        "cep": normalize_cep("cep"),
        "estado": normalize_uf("estado"),
        "data_evento": parse_datetime("data_evento"),
    }


def with_owner_lookup(addresses: DataFrame, parent_keys: DataFrame, batch_cols: list[str]) -> DataFrame:
    """Left-join each address to the set of known parent keys of its batch.

    ``parent_keys`` has ``batch_cols`` plus ``id_cliente`` (bigint) and must be
    distinct on them, so the join never multiplies addresses. The planner picks
    broadcast or sort-merge from its runtime size, and a hot owner on the
    address side is split by skew-join handling.
    """
    keys = parent_keys.select(*batch_cols, F.col("id_cliente").alias(OWNER_KEY)).withColumn(OWNER_KNOWN, F.lit(True))
    return addresses.withColumn(OWNER_KEY, parse_key("id_cliente")).join(keys, [*batch_cols, OWNER_KEY], "left")


def judge_enderecos(df: DataFrame, parent_keys: DataFrame, batch_cols: list[str] | None = None) -> DataFrame:
    """Annotate address rows with their standard failures and typed values.

    ``parent_keys``: distinct (``batch_cols``..., id_cliente bigint) of the
    valid customers an owner may refer to; by default the batch is the
    processing day.
    """
    batch_cols = ["data_processamento"] if batch_cols is None else batch_cols
    df = with_columns_of(df, ENDERECOS_COLUMNS)
    return annotate(with_owner_lookup(df, parent_keys, batch_cols), enderecos_standard_checks(), enderecos_typed())


def clientes_basic_checks() -> list[Check]:
    """Exact-text CPF, e-mail, status and birth-date rules; nothing is required."""
    return [
        Check("cpf", ~rules.cpf_ok("cpf"), BASIC_CPF_INVALID),
        Check("email", ~rules.email_basic_ok("email"), BASIC_EMAIL_INVALID),
        Check("status", ~rules.status_basic_ok("status"), BASIC_STATUS_INVALID),
        Check("data_nascimento", ~rules.date_basic_ok("data_nascimento"), BASIC_BIRTH_DATE_INVALID),
    ]


def enderecos_basic_checks() -> list[Check]:
    """Exact-text postal code with a hyphen; no other rule."""
    return [Check("cep", ~rules.cep_basic_ok("cep"), BASIC_CEP_INVALID)]


def compact_reasons(parent_known: Column) -> Column:
    """Ordered reasons of the compact address rules (``parent_known`` is true
    when the owner text is a known customer key text)."""
    any_blank = F.lit(False)
    for f in COMPACT_REQUIRED_FIELDS:
        any_blank = any_blank | blank(f)
    none = F.array().cast("array<string>")

    def reason(fails: Column, text: str) -> Column:
        return F.when(fails, F.array(F.lit(text))).otherwise(none)

    return F.concat(
        reason(any_blank, COMPACT_REQUIRED),
        reason(~rules.cep_basic_ok("cep"), COMPACT_CEP_INVALID),
        reason(F.col("id_cliente").isNull() | parent_known.isNull(), COMPACT_OWNER_UNKNOWN),
    )
