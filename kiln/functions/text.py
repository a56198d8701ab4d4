"""Text column helpers: tokens, counters, quality flags and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word separators of a whitespace word count: space, tab, line feed, carriage return, form feed.
WORD_SEPARATORS = " \t\n\r\f"
# Separators of a whitespace split: space, tab, line feed, vertical tab, form feed, carriage return.
WHITESPACE_SEPARATORS = " \t\n\u000b\f\r"
# Clean text: CJK ideographs U+4E00..U+9FA5 and printable ASCII except the backslash.
CLEAN_TEXT_PATTERN = r"\A[\x{4e00}-\x{9fa5}\x{20}-\x{5b}\x{5d}-\x{7e}]*\z"


def words(text: Column) -> Column:
    """Maximal runs of non-separator characters; never an empty word."""
    return F.regexp_extract_all(text, F.lit(r"[^ \t\n\r\f]+"), 0)


def word_count(text: Column) -> Column:
    return F.size(words(text))


def substring_count(text: Column, term: str) -> Column:
    """Non-overlapping, case-sensitive occurrences of ``term``; 0 for null or empty input."""
    if term == "":
        return F.lit(0)
    n = (F.length(text) - F.length(F.replace(text, F.lit(term), F.lit("")))) / len(term)
    return F.coalesce(n.cast("int"), F.lit(0))


def is_clean_text(text: Column) -> Column:
    """True when the text holds only CJK ideographs and printable ASCII without backslash."""
    return text.rlike(CLEAN_TEXT_PATTERN)


def text_lines(text: Column) -> Column:
    """Pieces between line feeds; a trailing empty piece is not a line.

    An empty text is one empty line.
    """
    trimmed = F.regexp_replace(text, r"\n\z", "")
    return F.split(trimmed, "\n", -1)


def percent_text(numerator: Column, denominator: Column) -> Column:
    """100 x num / den with two decimals, half-even, thousands commas and '%'.

    Rounding is done exactly in integer arithmetic (never on a binary double),
    and a zero denominator gives null.
    """
    num = numerator.cast("decimal(38,0)")
    den = denominator.cast("decimal(38,0)")
    scaled = F.abs(num) * 10000
    q0 = F.floor(scaled / den)
    rem = scaled - q0 * den
    half_up = (rem * 2 > den) | ((rem * 2 == den) & (F.pmod(q0, F.lit(2)) == 1))
    q = q0 + F.when(half_up, 1).otherwise(0)
    value = (q.cast("decimal(38,0)") / 100).cast("decimal(38,2)")
    sign = F.when(num < 0, F.lit("-")).otherwise(F.lit(""))
    return F.when(den == 0, F.lit(None).cast("string")).otherwise(
        F.concat(sign, F.format_number(value, 2), F.lit("%")))
