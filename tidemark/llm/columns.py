"""Column helpers for text: words, bound values and regular-expression spans.

White space is ASCII white space (space, tab, line feed, vertical tab, form
feed, carriage return); a word is a longest run of anything else.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often and within
    whatever lambdas ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def words(text: Column) -> Column:
    """The words of a text; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def matches(text: Column, pattern: str | Column) -> Column:
    """Array of (start, end, value) of the leftmost non-overlapping matches of a
    pattern that never matches nothing. Places count code points from 0, end
    exclusive."""

    def place(values: Column, gaps: Column) -> Column:
        # Between n matches lie n + 1 gaps, so lengths add up to places.
        first = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("out"))

        def step(state: Column, i: Column) -> Column:
            start = state["at"] + F.length(gaps[i])
            end = start + F.length(values[i])
            found = F.struct(start.alias("start"), end.alias("end"), values[i].alias("value"))
            return F.struct(end.alias("at"), F.array_append(state["out"], found).alias("out"))

        return F.aggregate(F.sequence(F.lit(0), F.size(values) - 1), first, step, lambda state: state["out"])

    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda values: F.when(F.size(values) > 0, let(F.split(text, pattern, -1), lambda gaps: place(values, gaps))).otherwise(none),
    )
