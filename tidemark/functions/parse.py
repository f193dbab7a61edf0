"""Value parsers and normalisers.

Each returns null when the text cannot be read, and never raises, whatever
the session's ANSI setting: every cast is a ``try_cast`` behind a pattern
guard. Digits are ASCII only. None of the results depends on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.text import col_of, collapse_space, full_match, strip

DATE_PATTERN = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
TIME_PATTERN = "[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"
KEY_PATTERN = "[+-]?[0-9]+"
CEP_PATTERN = "[0-9]{5}-?[0-9]{3}"
VALID_STATUSES = ("ativo", "inativo", "suspenso")


def _date_of(s: Column) -> Column:
    # try_cast alone would accept a bare year ("2024") or a year and month,
    # so the pattern guard comes first. Year 0000 is not a calendar year.
    ok = full_match(s, DATE_PATTERN) & (F.substring(s, 1, 4) != F.lit("0000"))
    return F.when(ok, s.try_cast("date"))


def parse_date_prefix(c: Column | str) -> Column:
    """Date read from the first ten characters, unstripped (birth dates).

    ``2024-1-5`` and ``2024-01-05 10:00:00`` give 2024-01-05; ``01/01/1990``,
    ``2024``, ``1990-02-30`` and `` 1990-01-01`` give null.
    """
    return _date_of(F.substring(col_of(c), 1, 10))


def parse_date_whole(c: Column | str) -> Column:
    """Date when the whole text, unstripped, is a calendar date."""
    return _date_of(col_of(c))


def parse_datetime(c: Column | str) -> Column:
    """Zoneless timestamp of ``Y-M-D H:M:S`` text (event times).

    Outer white space is removed and inner runs read as one space. Bare dates,
    a ``T`` separator, fractions of a second and trailing text give null.
    """
    c = col_of(c)

    def of_year(s: Column) -> Column:
        return F.when(F.substring(s, 1, 4) != F.lit("0000"), s.try_cast("timestamp_ntz"))

    # Only texts that are written otherwise have their white space looked at, which takes far longer.
    pattern = DATE_PATTERN + " " + TIME_PATTERN
    s = collapse_space(c)
    return F.when(full_match(c, pattern), of_year(c)).when(full_match(s, pattern), of_year(s))


def parse_key(c: Column | str) -> Column:
    """Signed 64-bit integer of stripped text (``' 0012 '`` gives 12).

    ``7.0``, ``x``, ``1e3``, blanks and values beyond 64 bits give null.
    """
    s = strip(c)
    return F.when(full_match(s, KEY_PATTERN), s.try_cast("long"))


def normalize_cep(c: Column | str) -> Column:
    """Postal code as ``NNNNN-NNN`` from stripped ``NNNNN-NNN`` or ``NNNNNNNN``.

    Anything else, including codes that lost a leading zero, gives null.
    """
    s = strip(c)
    return F.when(
        full_match(s, CEP_PATTERN),
        F.concat(F.substring(s, 1, 5), F.lit("-"), F.substring(s, -3, 3)),
    )


def normalize_status(c: Column | str) -> Column:
    """Stripped, lower-cased status text (null for null)."""
    return F.lower(strip(c))


def normalize_uf(c: Column | str) -> Column:
    """Stripped, upper-cased state code (null for null)."""
    return F.upper(strip(c))
