"""Audits of rules, phrases and labels against plain recomputation, and the
entry decision against the tables it is made of."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from nichescope.plans import cohort, complaints, newcomer, opportunity, playbook, universe, warehouse
from nichescope.plans.profile import focus_reviews
from nichescope.plans.warehouse import shared_warehouse
from nichescope.sources.tables import ASPECT_PHRASES, TARGET_RULES, read_table

RULES = "rule_kind string, keyword string"


@pytest.fixture(params=["sf_mid", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def plain_universe(rows, rules):
    """Product to sub-type flag of its best row, from (product, title, path)."""
    best = {}
    for product, title, path in rows:
        hit = lambda kind, text, case=str.lower: any(case(k) in text for t, k in rules if t == kind)
        by_path = hit("category", path or "", str)
        lower = (title or "").lower()
        if product is not None and (by_path or (hit("title", lower) and not hit("exclude", lower))):
            best[product] = max(best.get(product, (False, False)), (by_path, hit("subtype", lower)))
    return {product: subtype for product, (_, subtype) in best.items()}


def test_rule_impact_equals_leaving_rules_out(spark, folder):
    products, table = shared_warehouse(spark, folder).products, read_table(spark, folder, TARGET_RULES)
    rules = sorted({tuple(r) for r in table.select("rule_kind", "keyword").collect()})
    rows = [tuple(r) for r in products.select("parent_asin", "title", "categories").collect()]
    base, want = plain_universe(rows, rules), {}
    for kind, keyword in rules:
        other = plain_universe(rows, [r for r in rules if r != (kind, keyword)])
        matched = {p for p, title, path in rows if p is not None and (
            keyword in (path or "") if kind == "category" else keyword.lower() in (title or "").lower())}
        want[kind, keyword] = (len(matched), sum(base.get(p) != other.get(p) for p in {*base, *other}))
    got = {(r["rule_kind"], r["keyword"]): (r["n_matched"], r["n_changed"]) for r in warehouse.rule_impact_table(spark, folder).collect()}
    assert got == want and any(changed for _, changed in want.values())


def test_rules_that_meet_in_one_product(spark):
    products = spark.createDataFrame(
        [("a", "red shelf", "Home"), ("a", "shelf book", "Home"), ("b", "SHELF rack", None), ("c", None, "Home > Shelves"), (None, "shelf", "")],
        "parent_asin string, title string, categories string")
    rules = [("title", "shelf"), ("title", "rack"), ("category", "Shelves"), ("exclude", "book"), ("subtype", "red"), ("title", "none")]
    got = universe.rule_impact(products, spark.createDataFrame([*rules, rules[0]], RULES)).collect()
    assert {tuple(r) for r in got} == {("title", "shelf", 2, 1), ("title", "rack", 1, 0), ("category", "Shelves", 1, 1),
                                       ("exclude", "book", 1, 0), ("subtype", "red", 1, 1), ("title", "none", 0, 0)}


def test_phrase_audit_equals_a_plain_count(spark, folder):
    reviews = [(r["rating"], f"{r['review_title'] or ''}. {r['clean_text'] or ''}".lower())
               for r in focus_reviews(shared_warehouse(spark, folder).fct).collect()]
    phrases = {tuple(r) for r in read_table(spark, folder, ASPECT_PHRASES).select("aspect", "phrase").collect()}
    holds = {p: [re.search(rf"(?<!\w){re.escape(p)}(?!\w)", text) is not None for _, text in reviews] for _, p in phrases}
    low, high = [r <= 2 for r, _ in reviews], [r >= 4 for r, _ in reviews]
    got = complaints.phrase_audit_table(spark, folder).collect()
    assert {(r["aspect"], r["phrase"]) for r in got} == phrases and len(got) == len(phrases)
    for r in got:
        own = holds[r["phrase"]]
        others = [holds[p] for a, p in phrases if a == r["aspect"] and p != r["phrase"]]
        n_low, n_high = (sum(x and y for x, y in zip(own, of)) for of in (low, high))
        only = sum(x and l and not any(o[i] for o in others) for i, (x, l) in enumerate(zip(own, low)))
        assert (r["n_low"], r["n_high"], r["n_only"]) == (n_low, n_high, only), r["phrase"]
        assert r["lift"] == (pytest.approx(n_low / sum(low) / (n_high / sum(high))) if n_high and sum(low) else None)


def test_phrases_with_marks_and_inside_others(spark):
    # Reviews made up for the test.
    rows = [("p", "u", "arrived broken (again)", 1.0, None), ("p", "v", "unbroken :( c++", 2.0, ""), ("p", None, "broken", 5.0, "arrived")]
    reviews = spark.createDataFrame(rows, "parent_asin string, user_id string, text string, rating double, review_title string")
    phrases = spark.createDataFrame([("x", "broken"), ("x", "arrived broken"), ("y", ":("), ("y", "c++"), ("y", "(again)")], "aspect string, phrase string")
    found = complaints.phrase_matches(reviews.withColumn("clean_text", F.col("text")), phrases).collect()
    assert sorted((r["review"]["user_id"] or "", r["phrase"]) for r in found) == [
        ("", "broken"), ("u", "(again)"), ("u", "arrived broken"), ("u", "broken"), ("v", ":("), ("v", "c++")]


def test_label_sensitivity_holds_its_laws(spark, sf_mid):
    wh = shared_warehouse(spark, sf_mid)
    rows = cohort.label_sensitivity_table(spark, sf_mid).collect()
    rates = {(r["early_days"], r["niche_percentile"], r["floor_reviews"], r["split"]): (r["n"], r["positive_rate"]) for r in rows}
    assert len(rows) == len(rates) == 12 * 3
    for r in cohort.split_summary(cohort.settled_label(wh.launch), check=False).collect():
        assert rates[90, 75, 3, r["split"]] == (r["n"], pytest.approx(r["positive_rate"]))
    for (days, percentile, floor, split), (_, rate) in rates.items():
        assert all(rate >= other for (d, p, f, s), (_, other) in rates.items() if (d, s) == (days, split) and p >= percentile and f >= floor)
    # One mix by hand.
    pdf = wh.daily.join(wh.launch.select("parent_asin", "first_review_date", "niche", "launch_year"), "parent_asin").toPandas()
    age = (pdf["review_date"].astype("datetime64[ns]") - pdf["first_review_date"].astype("datetime64[ns]")).dt.days
    pdf["early"], pdf["later"] = pdf["n"].where(age < 30, 0), pdf["n"].where((age >= 30) & (age < 365), 0)
    own = pdf.groupby(["parent_asin", "niche", "launch_year"], as_index=False)[["early", "later"]].sum()
    level = own[own["launch_year"] <= 2020].groupby("niche")["later"].quantile(0.5)
    own["settled"] = (own["later"] >= own["niche"].map(level).fillna(0).clip(lower=10)).astype(float)
    test = own[own["launch_year"] == 2022]
    row = next(r for r in rows if tuple(r)[:4] == (30, 50, 10, "test"))
    assert row["positive_rate"] == pytest.approx(test["settled"].mean())
    assert row["early_corr"] == pytest.approx(test["early"].corr(test["settled"]))


def test_playbook_keeps_every_scored_niche(spark, sf_mid):
    scored = {r["niche"]: r for r in opportunity.niche_score_table(spark, sf_mid).collect()}
    rows = playbook.run_entry_playbook(spark, sf_mid).collect()
    assert {r["niche"]: (r["rank"], r["opportunity_score"]) for r in rows} == {n: (r["rank"], r["opportunity_score"]) for n, r in scored.items()}
    wh = shared_warehouse(spark, sf_mid)
    thresholds = {r["niche"]: r["settle_thr"] for r in cohort.settled_label(wh.launch).collect()}
    archetypes = {r["niche"]: r["archetype"] for r in opportunity.niche_archetype_table(spark, sf_mid).collect()}
    rates = {r["niche"]: r["newcomer_win_rate"] for r in newcomer.newcomer_winrate_table(spark, sf_mid).collect()}
    for r in rows:
        assert r["settle_threshold"] == thresholds.get(r["niche"]) and r["newcomer_win_rate"] == rates.get(r["niche"])
        assert (r["archetype"], r["candidate"]) == (archetypes[r["niche"]], archetypes[r["niche"]] == "growing_open")
    prevalence = {(r["niche"], r["aspect"]): (r["prevalence"], r["n_reviews"])
                  for r in complaints.ComplaintCorpus(spark, sf_mid).prevalence().collect()}
    checked = 0
    for r in rows:
        own = {a: v for (n, a), v in prevalence.items() if n == r["niche"]}
        if own:
            best = min((-share, aspect) for aspect, (share, _) in own.items())
            assert r["n_low"] == next(iter(own.values()))[1]
            assert (r["main_complaint"], r["complaint_share"]) == ((best[1], pytest.approx(-best[0])) if best[0] else (None, None))
            checked += 1
    assert checked
