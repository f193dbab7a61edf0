"""Text primitives shared by every rule.

Spark's ``trim`` without arguments removes only the space character, while the
feeds pad values with tabs, no-break spaces and other Unicode white space. All
rules therefore strip with an explicit character set.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters that count as white space when stripping or collapsing text:
# the ASCII controls tab, line feed, vertical tab, form feed, carriage return,
# the file/group/record/unit separators, space, next line, no-break space,
# ogham space mark, the en quad to hair space range, line separator, paragraph
# separator, narrow no-break space, medium mathematical space and ideographic
# space.
WHITESPACE_CODEPOINTS = (
    [0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0, 0x1680]
    + list(range(0x2000, 0x200B))
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
)
WHITESPACE = "".join(chr(c) for c in WHITESPACE_CODEPOINTS)

# The same set as a Java regular-expression character class.
WHITESPACE_CLASS = "[" + "".join(f"\\x{{{c:04X}}}" for c in WHITESPACE_CODEPOINTS) + "]"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove outer white space (see ``WHITESPACE``); null stays null."""
    return F.trim(col_of(c), F.lit(WHITESPACE))


def collapse_space(c: Column | str) -> Column:
    """Strip, then turn each inner run of white space into one space."""
    return F.regexp_replace(strip(c), WHITESPACE_CLASS + "+", " ")


def blank(c: Column | str) -> Column:
    """True for null, empty or white-space-only text. Never null."""
    c = col_of(c)
    # Nearly all texts begin with a visible ASCII character, which is told without stripping them.
    visible = (c >= F.lit("!")) & (c < F.lit("\x7f"))
    return c.isNull() | (~visible & (strip(c) == F.lit("")))


def full_match(c: Column | str, pattern: str) -> Column:
    """True when the whole text matches ``pattern``; false for null.

    ``\\A`` and ``\\z`` anchor at the true ends of the text, so a trailing
    newline does not slip through as it would with ``$``.
    """
    return F.coalesce(col_of(c).rlike(r"\A(?:" + pattern + r")\z"), F.lit(False))
