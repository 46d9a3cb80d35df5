"""Target universe: the seller's products, chosen by keyword rules.

A product row qualifies when its category path holds a category keyword
(case-sensitive), or its title holds a title keyword (any case) and no
exclusion phrase; path evidence overrides the exclusion.  One best-evidence
row is kept per product.  Rules come from a small table (rule_kind, keyword)
with kinds ``title``, ``category``, ``exclude`` and ``subtype``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, functions as F

from nichescope.functions.columns import any_contains

KINDS = ("title", "category", "exclude", "subtype")


@dataclass(frozen=True)
class KeywordRules:
    title: tuple[str, ...]
    category: tuple[str, ...]
    exclude: tuple[str, ...]
    subtype: tuple[str, ...]

    @classmethod
    def from_table(cls, rules: DataFrame) -> "KeywordRules":
        """The rules become expressions, so they are read first."""
        kinds: dict[str, list[str]] = {k: [] for k in KINDS}
        for r in rules.select("rule_kind", "keyword").distinct().collect():
            if r["rule_kind"] in kinds and r["keyword"] is not None:
                kinds[r["rule_kind"]].append(r["keyword"])
        return cls(*(tuple(sorted(kinds[k])) for k in KINDS))


def rule_flags(products: DataFrame, rules: KeywordRules) -> DataFrame:
    """Add matched_title, matched_category, excluded, qualifies and
    is_hexagon to product ingest rows (title '' for NULL, path string)."""
    lower_title = F.lower(F.coalesce(F.col("title"), F.lit("")))
    path = F.coalesce(F.col("categories"), F.lit(""))
    return (
        products
        .withColumn("matched_title", any_contains(lower_title, [k.lower() for k in rules.title]))
        .withColumn("matched_category", any_contains(path, list(rules.category)))
        .withColumn("excluded", any_contains(lower_title, [k.lower() for k in rules.exclude]))
        .withColumn("is_hexagon", any_contains(lower_title, [k.lower() for k in rules.subtype]))
        .withColumn("qualifies", F.col("matched_category") | (F.col("matched_title") & ~F.col("excluded")))
    )


def _product_evidence(products: DataFrame, rules: KeywordRules) -> DataFrame:
    """One row per product: its best qualifying row (if any) and whether a
    title-only match was removed by an exclusion phrase.

    A single hash aggregation with map-side partial aggregation, so a product
    listed many times never lands in one task as a whole.
    """
    flagged = rule_flags(products.where(F.col("parent_asin").isNotNull()), rules)
    best_key = F.struct(
        (~F.col("matched_category")).alias("k1"),
        (~F.col("is_hexagon")).alias("k2"),
        (-F.coalesce(F.col("rating_number"), F.lit(0))).alias("k3"),
        F.col("title").isNull().alias("k4"),
        F.col("title").alias("k5"),
    )
    best = F.struct("title", "matched_title", "matched_category", "is_hexagon")
    removed = F.col("matched_title") & ~F.col("matched_category") & F.col("excluded")
    return (
        flagged.groupBy("parent_asin")
        .agg(
            F.min_by(F.when(F.col("qualifies"), best), F.when(F.col("qualifies"), best_key)).alias("best"),
            F.max(F.col("qualifies")).alias("any_qualifies"),
            F.max(removed).alias("any_removed"),
        )
    )


def target_universe(products: DataFrame, rules: KeywordRules) -> DataFrame:
    """One row per target product: parent_asin, title, matched_title,
    matched_category, is_hexagon."""
    ev = _product_evidence(products, rules)
    return ev.where(F.col("any_qualifies")).select("parent_asin", "best.*")


def universe_stats(products: DataFrame, rules: KeywordRules) -> DataFrame:
    """One row of universe counts: size, sub-type products, title-only and
    path-only evidence, and products removed by an exclusion phrase."""
    ev = _product_evidence(products, rules)
    q = F.col("any_qualifies")
    return ev.agg(
        F.count(F.when(q, 1)).alias("n_products"),
        F.count(F.when(q & F.col("best.is_hexagon"), 1)).alias("n_hexagon"),
        F.count(F.when(q & F.col("best.matched_title") & ~F.col("best.matched_category"), 1)).alias("n_title_only"),
        F.count(F.when(q & F.col("best.matched_category") & ~F.col("best.matched_title"), 1)).alias("n_category_only"),
        F.count(F.when(~q & F.col("any_removed"), 1)).alias("n_excluded"),
    )


def _without_each_rule(products: DataFrame, rules: KeywordRules) -> DataFrame:
    """One row per product row with the evidence it gives (``came``), and one for
    each rule it matches with the evidence it gives without that rule.

    Evidence is 0 for a row that doesn't qualify, else 1 to 4, best first: by
    path or title only, and within these with the sub-type or not.
    """
    title, path = F.lower(F.coalesce("title", F.lit(""))), F.coalesce("categories", F.lit(""))

    def matched(kind: str) -> Column:
        own = [F.struct(F.lit(kind).alias("rule_kind"), F.lit(k).alias("keyword"), F.lit(k if kind == "category" else k.lower()).alias("part"))
               for k in getattr(rules, kind)]
        text = path if kind == "category" else title
        return F.filter(F.array(*own).cast("array<struct<rule_kind: string, keyword: string, part: string>>"),
                        lambda rule: F.contains(text, rule["part"]))

    hits = products.where(F.col("parent_asin").isNotNull()).select("parent_asin", *[matched(k).alias(f"by_{k}") for k in KINDS])

    def evidence(without: str | None = None) -> Column:
        # A rule counts for nothing where another one of its kind matches too.
        has = {k: F.size(f"by_{k}") > (1 if k == without else 0) for k in KINDS}
        best = F.when(has["category"], 1).when(has["title"] & ~has["exclude"], 3)
        return F.coalesce(best + F.when(has["subtype"], 0).otherwise(1), F.lit(0))

    def changes(kind: str) -> Column:
        return F.transform(f"by_{kind}", lambda rule: F.struct(rule["rule_kind"].alias("rule_kind"), rule["keyword"].alias("keyword"),
                                                       evidence().alias("gone"), evidence(kind).alias("came")))

    none = F.lit(None).cast("string")
    base = F.array(F.struct(none.alias("rule_kind"), none.alias("keyword"), F.lit(0).alias("gone"), evidence().alias("came")))
    return hits.select("parent_asin", F.inline(F.concat(base, *map(changes, KINDS))))


def rule_impact(products: DataFrame, rule_table: DataFrame) -> DataFrame:
    """Per rule, the products it matches (n_matched) and those that would enter
    or leave the target universe, or change their sub-type flag, without it
    (n_changed).

    The rows of a product are counted by the evidence they give, and a rule
    only shifts some of these counts.  So all rules are judged in one pass over
    the products, with sums alone.
    """
    counts = [F.sum((F.col("came") == i).cast("int") - (F.col("gone") == i).cast("int")).alias(f"n{i}") for i in range(1, 5)]
    shifts = (_without_each_rule(products, KeywordRules.from_table(rule_table))
              .groupBy("parent_asin", "rule_kind", "keyword").agg(*counts))
    # One row for each rule that matches the product, and one for the product itself.
    product = Window.partitionBy("parent_asin")
    base = [F.sum(F.when(F.col("rule_kind").isNull(), F.col(f"n{i}")).otherwise(0)).over(product).alias(f"b{i}") for i in range(1, 5)]

    def verdict(n: list[Column]) -> Column:
        """Is the best row of the sub-type?  NULL outside the universe."""
        return F.when(n[0] > 0, True).when(n[1] > 0, False).when(n[2] > 0, True).when(n[3] > 0, False)

    now = verdict([F.col(f"b{i}") for i in range(1, 5)])
    then = verdict([F.col(f"b{i}") + F.col(f"n{i}") for i in range(1, 5)])
    found = (shifts.select("*", *base).where(F.col("rule_kind").isNotNull()).groupBy("rule_kind", "keyword")
             .agg(F.count(F.lit(1)).alias("n_matched"), F.count(F.when(~now.eqNullSafe(then), 1)).alias("n_changed")))
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return (rule_table.select("rule_kind", "keyword").distinct().join(found, ["rule_kind", "keyword"], "left")
            .select("rule_kind", "keyword", zero("n_matched"), zero("n_changed")))
