"""Tolerant scan of the JSON-lines review feed.

A feed line is kept when, trimmed, it is a JSON object; blank lines, junk,
comments and truncated objects are skipped.  Each review field is read by
name from the parsed value and cast to its column type on its own, so a
missing field, a JSON null or a value of another type gives NULL for that
field only and never drops the line.  Numbers sent as JSON strings ("4.0")
are read as numbers; extra fields are ignored.

The line is parsed once into a ``VARIANT`` (``try_parse_json``, NULL when
the text is not valid JSON) and fields are taken with ``try_variant_get``;
both are built-in expressions, so the scan stays inside whole-stage code
generation and parallelises over the lines of all files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

# Review fields of a feed line and the column type each is read as.
REVIEW_FIELDS: list[tuple[str, str]] = [
    ("parent_asin", "string"),
    ("asin", "string"),
    ("timestamp", "bigint"),
    ("rating", "double"),
    ("verified_purchase", "boolean"),
    ("title", "string"),
    ("text", "string"),
    ("helpful_vote", "bigint"),
    ("user_id", "string"),
]

# The same for a product record.
PRODUCT_FIELDS: list[tuple[str, str]] = [
    ("parent_asin", "string"),
    ("title", "string"),
    ("main_category", "string"),
    ("categories", "array<string>"),
    ("price", "string"),
    ("average_rating", "double"),
    ("rating_number", "bigint"),
    ("store", "string"),
]

LINE_KEY = ["file_name", "line_no"]


def trimmed(value: str | Column = "value") -> Column:
    """The line without leading and trailing white space."""
    c = F.col(value) if isinstance(value, str) else value
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def is_blank(value: str | Column = "value") -> Column:
    """Empty after trimming (NULL counts as blank)."""
    return F.coalesce(trimmed(value) == "", F.lit(True))


def parsed_object(value: str | Column = "value") -> Column:
    """The line as a VARIANT when it is one JSON object and nothing else, else
    NULL.

    The parser stops at the end of the first value, so the line is read as the
    first element of an array: whatever follows the object breaks the array or
    shows up as a further element.
    """
    body = trimmed(value)
    whole = F.try_parse_json(F.concat(F.lit("["), body, F.lit(",1]")))
    alone = (F.try_variant_get(whole, "$[1]", "string") == "1") & F.try_variant_get(whole, "$[2]", "string").isNull()
    return F.when(body.startswith("{") & alone, F.try_variant_get(whole, "$[0]", "variant"))


def allow_repeated_keys(lines: DataFrame) -> None:
    """An object may name a key twice; the last value counts."""
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def field(v: Column, name: str, type_name: str) -> Column:
    """One field of a parsed object cast to ``type_name``; NULL when absent,
    JSON null or not readable as that type."""
    return F.try_variant_get(v, f"$.{name}", type_name)


def records(lines: DataFrame, fields: list[tuple[str, str]], keep: list[str]) -> DataFrame:
    """The typed ``fields`` of the parseable lines, after the columns ``keep``.

    Both the parsed line and its fields are unnested from arrays of one element.
    Spark doesn't merge later expressions with these, so a filter or projection
    on the fields reads finished columns; merged, every mention of a field would
    parse the line again.
    """
    allow_repeated_keys(lines)
    parsed = lines.select(*keep, F.explode(F.array(parsed_object("value"))).alias("_v")).where(F.col("_v").isNotNull())
    return parsed.select(*keep, F.inline(F.array(F.struct(*[field(F.col("_v"), n, t).alias(n) for n, t in fields]))))


def scan_feed(lines: DataFrame) -> DataFrame:
    """Typed review rows of the parseable lines, keyed by (file_name,
    line_no); a line sent twice gives a row per occurrence.  Any further
    columns of ``lines`` (such as ``arrived_at``) are carried along."""
    extra = [c for c in lines.columns if c not in ("value", *LINE_KEY)]
    names = [n for n, _ in REVIEW_FIELDS]
    return records(lines, REVIEW_FIELDS, [*LINE_KEY, *extra]).select(*LINE_KEY, *names, *extra)


def read_json_lines(spark: SparkSession, path: str, fields: list[tuple[str, str]] = REVIEW_FIELDS) -> DataFrame:
    """The records of the JSON-lines files at ``path``, with the rules above,
    as the raw table that the batch ingests take."""
    return records(spark.read.text(path), fields, [])


def line_count_columns() -> list[Column]:
    """Aggregates over feed lines: lines scanned, blank, malformed
    (non-blank, not a JSON object) and parsed."""
    blank = is_blank("value")
    parsed = parsed_object("value").isNotNull()
    return [
        F.count(F.lit(1)).alias("lines_scanned"),
        F.count(F.when(blank, 1)).alias("lines_blank"),
        F.count(F.when(~blank & ~parsed, 1)).alias("lines_malformed"),
        F.count(F.when(parsed, 1)).alias("rows_parsed"),
    ]


def line_counts(lines: DataFrame) -> DataFrame:
    """One row of ``line_count_columns`` over ``lines``, in one pass."""
    allow_repeated_keys(lines)
    return lines.agg(*line_count_columns())
