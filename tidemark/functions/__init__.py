"""Column expressions: text clean-up, value parsers and rule predicates."""

from tidemark.functions.text import blank, collapse_space, full_match, strip
from tidemark.functions.parse import (
    normalize_cep,
    normalize_status,
    normalize_uf,
    parse_date_prefix,
    parse_date_whole,
    parse_datetime,
    parse_key,
)

__all__ = [
    "blank",
    "collapse_space",
    "full_match",
    "strip",
    "normalize_cep",
    "normalize_status",
    "normalize_uf",
    "parse_date_prefix",
    "parse_date_whole",
    "parse_datetime",
    "parse_key",
]
