"""Column expressions shared by the jobs.

Every function returns a built-in Spark ``Column`` so that the work stays in
the JVM, inside whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, functions as F

# A price token that reads as a decimal number: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent.
DECIMAL_TOKEN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

MS_PER_DAY = 86_400_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_price(raw: str | Column) -> Column:
    """Raw price text to a positive double, else NULL.

    Every '$' and ',' is dropped, the rest trimmed and split on white space;
    the first token that reads as a decimal number decides.  That number is
    kept if above 0.  'from $9.99' gives 9.99, '$1,299.00' 1299.0, '-3 5' and
    '0' NULL, and text without a number NULL.
    """
    tokens = F.split(F.trim(F.regexp_replace(_col(raw).cast("string"), r"[$,]", "")), r"\s+")
    numbers = F.filter(tokens, lambda t: t.rlike(DECIMAL_TOKEN))
    first = F.try_element_at(numbers, F.lit(1)).cast("double")
    return F.when(first > 0, first)


def epoch_millis(ts: str | Column, micros_above: int = 10**13) -> Column:
    """Epoch milliseconds; values above ``micros_above`` are microseconds
    and are integer-divided by 1000 (remainder dropped)."""
    t = _col(ts).cast("bigint")
    return F.when(t > F.lit(micros_above), F.floor(t / F.lit(1000)).cast("bigint")).otherwise(t)


def epoch_to_date(ts: str | Column, micros_above: int = 10**13) -> Column:
    """UTC calendar date of an epoch value, independent of the session time
    zone; NULL stays NULL."""
    ms = epoch_millis(ts, micros_above)
    return F.date_from_unix_date(F.floor(ms / F.lit(MS_PER_DAY)).cast("int"))


def date_to_millis(day: str) -> int:
    """Epoch milliseconds of 00:00 UTC on an ISO date."""
    import datetime as _dt

    d = _dt.date.fromisoformat(day)
    return (d - _dt.date(1970, 1, 1)).days * MS_PER_DAY


def in_period_raw(ts: str | Column, start: str, end: str, micros_above: int = 10**13) -> Column:
    """Period test written on the raw epoch value, so that Parquet can prune
    row groups by the column statistics.

    A value is in the period when its normalised millisecond value falls in
    [start 00:00, end+1 00:00).  Millisecond values of any date this century
    lie below ``micros_above`` and microsecond values above it, so the test
    is the union of two plain ranges and equals the date rule exactly.
    """
    lo = date_to_millis(start)
    hi = date_to_millis(end) + MS_PER_DAY
    t = _col(ts)
    ms_range = (t >= F.lit(lo)) & (t < F.lit(hi)) & (t <= F.lit(micros_above))
    us_range = (t >= F.lit(lo * 1000)) & (t < F.lit(hi * 1000)) & (t > F.lit(micros_above))
    return ms_range | us_range


def bounded_text(c: str | Column, max_chars: int) -> Column:
    """NULL as '', then the first ``max_chars`` characters."""
    return F.substring(F.coalesce(_col(c), F.lit("")), 1, max_chars)


def category_path(categories: str | Column) -> Column:
    """Category array to 'A > B > C'; NULL or empty array gives ''."""
    return F.concat_ws(" > ", F.coalesce(_col(categories), F.array().cast("array<string>")))


def category_leaf(path: str | Column) -> Column:
    """Text after the last '>' of a path (whole path when none), trimmed;
    '' gives NULL."""
    leaf = F.trim(F.substring_index(_col(path), ">", -1))
    return F.when(leaf != "", leaf)


def strip_markup(text: str | Column) -> Column:
    """Each '<…>' tag replaced by one space; nothing else changed."""
    return F.regexp_replace(_col(text), r"<[^>]+>", " ")


def snippet(text: str | Column, max_chars: int) -> Column:
    """White-space runs as one space, trimmed, first ``max_chars`` characters."""
    collapsed = F.trim(F.regexp_replace(_col(text), r"\s+", " "))
    return F.substring(collapsed, 1, max_chars)


def any_contains(text: Column, needles: list[str]) -> Column:
    """True when ``text`` contains any of ``needles`` (plain substrings)."""
    if not needles:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [text.contains(F.lit(n)) for n in needles])


_REGEX_SPECIAL = set("\\^$.|?*+()[]{}")


def regex_literal(phrase: str) -> str:
    """A Java-regex pattern matching ``phrase`` literally."""
    return "".join("\\" + ch if ch in _REGEX_SPECIAL else ch for ch in phrase)


# A word character in the Unicode sense: letter, digit or underscore.
WORD_CHAR = r"[\p{L}\p{N}_]"


def whole_phrase_pattern(phrases: list[str]) -> str:
    """Java regex that finds any of ``phrases`` as whole words: neither the
    character before nor the one after is a Unicode letter, digit or
    underscore; text start and end count as boundaries."""
    alternatives = "|".join(regex_literal(p) for p in sorted(set(phrases), key=lambda s: (-len(s), s)))
    return f"(?<!{WORD_CHAR})(?:{alternatives})(?!{WORD_CHAR})"


def whole_phrase(phrase: str | Column) -> Column:
    """The same pattern for one phrase that comes as a column."""
    literal = F.regexp_replace(_col(phrase), r"([\\^$.|?*+()\[\]{}])", r"\\$1")
    return F.concat(F.lit(f"(?<!{WORD_CHAR})(?:"), literal, F.lit(f")(?!{WORD_CHAR})"))


def months_between_starts(later: str | Column, earlier: str | Column) -> Column:
    """Whole calendar months from month start ``earlier`` to ``later``."""
    a, b = _col(later), _col(earlier)
    return (F.year(a) * 12 + F.month(a)) - (F.year(b) * 12 + F.month(b))


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL (never an error or infinity)."""
    return F.try_divide(num.cast("double"), F.when(den != 0, den).cast("double"))
