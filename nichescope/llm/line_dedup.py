"""Site boilerplate removal: drop lines that many pages of a site share.

A line's frequency is relative to its site: the pages of the site that hold the
line, divided by all pages of the site.  Menus, footers and notices stand on a
large share of a site's pages; a sentence that is merely common on the whole
web does not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nichescope.llm.stages import read_documents, settle, whole_row

#: A line on more than this share of a site's pages is boilerplate ...
MAX_SHARE = 0.05
#: ... if at least so many pages hold it: two pages may share a line by chance.
MIN_PAGES = 3
#: Boilerplate lines of all sites, in characters, up to which every executor gets them.
BROADCAST_CHARS = 16 << 20


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def _has_word(line: Column) -> Column:
    return F.length(F.translate(line, " \t\n\x0b\x0c\r", "")) > 0


def _with_cut(pages: DataFrame, lines: DataFrame, job: str) -> DataFrame:
    """``pages`` (with a column site) plus ``cut``, the array of its site's
    ``lines``; null if there are none.

    The lines of a site that exceed the share number at most its lines per page
    divided by the share, however many pages it has, so they travel as one
    array a site.
    """
    cut = settle(lines.groupBy("site").agg(F.collect_list("line").alias("cut")).withColumnRenamed("site", "of_site"), job)
    size = cut.agg(F.sum(F.length(F.array_join("cut", "\n")))).first()[0] or 0
    return pages.join(F.broadcast(cut) if size <= BROADCAST_CHARS else cut,
                      F.col("site").eqNullSafe(F.col("of_site")), "left").drop("of_site")


def _common_lines(pages: DataFrame, totals: DataFrame, max_share: float, min_pages: int) -> DataFrame:
    """site, line, pages and share of those lines in ``pages`` (site and
    ``lines``, an array) that exceed the share of ``totals`` (of_site and
    site_pages)."""
    held = (pages.select("site", F.explode(F.array_distinct("lines")).alias("line"))
            .groupBy("site", "line").agg(F.count(F.lit(1)).alias("pages")).where(F.col("pages") >= min_pages))
    return (held.join(totals, F.col("site").eqNullSafe(F.col("of_site")))
            .where(F.col("pages") > max_share * F.col("site_pages"))
            .select("site", "line", "pages", (F.col("pages") / F.col("site_pages")).alias("share")))


def boilerplate_lines(docs: DataFrame, text_col: str = "text", site_col: str = "source",
                      max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """site, line, pages and share of every line to drop.

    Pages with the same text count as one, and a page counts once for a line
    that it repeats.  Blank lines are never boilerplate.  Rows without a site
    form a site of their own.

    Near copies of a page share its content as other pages share a menu.  But a
    menu also stands on pages that are mostly text of their own, so a line must
    exceed the share among those pages too.
    """
    pages = docs.select(F.col(f"`{site_col}`").alias("site"), F.col(f"`{text_col}`").cast("string").alias("text"))
    key, lines = F.xxhash64("text").alias("key"), _lines(F.col("text"))
    totals = settle(pages.select("site", key).distinct().groupBy(F.col("site").alias("of_site"))
                    .agg(F.count(F.lit(1)).alias("site_pages")), "site_pages")
    size = lambda lines: F.length(F.array_join(lines, ""))
    in_cut = lambda lines: F.filter(lines, lambda x: F.array_contains(F.col("cut"), x))
    # With all copies counted no line is missing, and few enough are left to compare their pages.
    often = _common_lines(pages.select("site", F.filter(lines, _has_word).alias("lines")), totals, max_share, min_pages)
    marked = settle(_with_cut(pages, often, "frequent_lines").select("site", key, size(lines).alias("size"), in_cut(lines).alias("lines"))
                    .where(F.size("lines") > 0).distinct(), "marked_pages")
    shared = _common_lines(marked, totals, max_share, min_pages)
    marked = settle(_with_cut(marked, shared, "shared_lines").where("cut is not null")
                    .select("site", "size", in_cut(F.col("lines")).alias("lines")), "shared_pages")
    mostly_shared = 2 * size(F.col("lines")) > F.col("size")
    copies = marked.where(mostly_shared).groupBy(F.col("site").alias("s")).agg(F.count(F.lit(1)).alias("n"))
    own = totals.join(copies, F.col("of_site").eqNullSafe(F.col("s")), "left").select(
        "of_site", (F.col("site_pages") - F.coalesce("n", F.lit(0))).alias("site_pages"))
    return _common_lines(marked.where(~mostly_shared), own, max_share, min_pages)


def drop_boilerplate(docs: DataFrame, text_col: str = "text", site_col: str = "source",
                     max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """``row`` (all columns of a page), ``text`` without its site's boilerplate
    lines and ``n_dropped``, the number of lines cut, for every row of ``docs``.

    Pages left without text stay; a null text stays null.
    """
    pages = docs.select(whole_row(docs), F.col(f"`{text_col}`").cast("string").alias("text"),
                        F.col(f"`{site_col}`").alias("site"))
    joined = _with_cut(pages, boilerplate_lines(docs, text_col, site_col, max_share, min_pages), "boilerplate_lines")
    kept = F.filter(_lines(F.col("text")), lambda x: ~F.array_contains(F.col("cut"), x))
    touched = F.col("cut").isNotNull() & F.col("text").isNotNull()
    return joined.select(
        "row", F.when(touched, F.array_join(kept, "\n")).otherwise(F.col("text")).alias("text"),
        F.when(touched, F.size(_lines(F.col("text"))) - F.size(kept)).otherwise(0).cast("long").alias("n_dropped"))


def replace_text(docs: DataFrame, text_col: str = "text", site_col: str = "source") -> DataFrame:
    """``docs`` with boilerplate lines cut from the text, other columns unchanged."""
    return drop_boilerplate(docs, text_col, site_col).select(
        *[F.col("text").alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns])


def documents_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its text after the removal of its source's
    boilerplate lines, and the number of lines removed."""
    return drop_boilerplate(read_documents(spark, data_dir)).select("row.doc_id", "row.source", "text", "n_dropped")
