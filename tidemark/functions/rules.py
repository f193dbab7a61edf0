"""Rule predicates: boolean columns that are true when a value passes.

Two profiles exist. The *standard* profile strips and normalises before it
judges; the *basic* profile matches the text exactly as delivered. Every
predicate returns false, never null, for a null value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.parse import (
    VALID_STATUSES,
    normalize_cep,
    normalize_status,
    normalize_uf,
    parse_date_prefix,
    parse_date_whole,
    parse_datetime,
    parse_key,
)
from tidemark.functions.text import col_of, full_match, strip

CPF_PATTERN = r"[0-9]{3}\.[0-9]{3}\.[0-9]{3}-[0-9]{2}"
EMAIL_PATTERN = r"[^@]+@[^@]+\.[^@]+"
UF_PATTERN = "[A-Z]{2}"
CEP_BASIC_PATTERN = "[0-9]{5}-[0-9]{3}"


def _nn(c: Column) -> Column:
    return F.coalesce(c, F.lit(False))


def cpf_ok(c: Column | str) -> Column:
    """CPF mask ``NNN.NNN.NNN-NN``, unstripped; check digits are not verified."""
    return full_match(col_of(c), CPF_PATTERN)


def email_ok(c: Column | str) -> Column:
    """Standard e-mail: after stripping, one '@' with text before it and an
    inner dot after it. Inner spaces are allowed."""
    return full_match(strip(c), EMAIL_PATTERN)


def email_basic_ok(c: Column | str) -> Column:
    """Basic e-mail: contains '@' and a dot after its last '@' (``@.`` passes)."""
    c = col_of(c)
    return _nn(c.contains("@") & F.substring_index(c, "@", -1).contains("."))


def cep_ok(c: Column | str) -> Column:
    """Standard postal code: normalisable by ``normalize_cep``."""
    return normalize_cep(c).isNotNull()


def cep_basic_ok(c: Column | str) -> Column:
    """Basic postal code: exactly ``NNNNN-NNN``, unstripped."""
    return full_match(col_of(c), CEP_BASIC_PATTERN)


def status_ok(c: Column | str) -> Column:
    """Standard status: one of the three statuses, ignoring case and padding."""
    return _nn(normalize_status(c).isin(*VALID_STATUSES))


def status_basic_ok(c: Column | str) -> Column:
    """Basic status: exactly one of the three statuses."""
    return _nn(col_of(c).isin(*VALID_STATUSES))


def uf_ok(c: Column | str) -> Column:
    """State code: two letters A-Z once stripped and upper-cased (ZZ passes)."""
    return full_match(normalize_uf(c), UF_PATTERN)


def birth_date_ok(c: Column | str) -> Column:
    """Standard date: the first ten characters form a calendar date."""
    return parse_date_prefix(c).isNotNull()


def date_basic_ok(c: Column | str) -> Column:
    """Basic date: the whole text is a calendar date."""
    return parse_date_whole(c).isNotNull()


def event_time_ok(c: Column | str) -> Column:
    """Event time: ``Y-M-D H:M:S`` after stripping and collapsing spaces."""
    return parse_datetime(c).isNotNull()


def key_ok(c: Column | str) -> Column:
    """Integer key: a signed 64-bit integer once stripped."""
    return parse_key(c).isNotNull()
