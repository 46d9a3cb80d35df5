"""Attribute gaps, complaint phrases, recovered niches and the back-test of the
score against plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from nichescope.plans import attributes, complaints, recovery, score_backtest
from nichescope.plans.complaints import AspectDictionary
from nichescope.plans.warehouse import shared_warehouse


def test_offered_values(spark):
    rows = [("a", '{"Color": " Oak Ä ", "Material": 5}'), ("a", '{"Color": "oak ä"}'), ("a", None), ("b", '{"Material": "", "Color": ["x"]}'),
            ("b", "no json"), ("c", '{"Material": "Steel", "Weight": {"g": 1}} junk'), (None, '{"Color": "red"}'), ("d", '{"Material": "Steel"}')]
    offered = attributes.offered_values(spark.createDataFrame(rows, "parent_asin string, details string"))
    assert sorted(map(tuple, offered.collect())) == [("a", "color", "oak ä"), ("d", "material", "steel")]


def test_attribute_gaps(spark):
    offered = spark.createDataFrame([("a", "color", "red"), ("a", "color", "blue"), ("b", "color", "red"), ("c", "color", "blue"), ("d", "color", "red")],
                                    "parent_asin string, attribute string, value string")
    dim = spark.createDataFrame([("a", "n", 10), ("b", "n", None), ("c", "n", 2), ("d", "OTHER_SMALL", 99), ("e", "n", 50)],
                                "parent_asin string, niche string, n_reviews_in_period bigint")
    launch = spark.createDataFrame([("a", 30, 5), ("c", 6, 5)], "parent_asin string, reviews_12m bigint, reviews_90d bigint")
    rows = {r["value"]: tuple(r)[3:] for r in attributes.attribute_gaps(offered, dim, launch).collect()}
    # Three products with 12 reviews offer a colour: 4 each.
    assert rows == {"red": (2, 10, pytest.approx(1.25), 1, 1.0), "blue": (2, 12, pytest.approx(1.5), 2, 0.5)}


def test_phrase_discovery(spark):
    # Reviews made up for the test; the dictionary knows "broken" only.
    texts = [("it wobbles a lot whenever somebody touches this", 1.0)] * 5 + [("it wobbles and is broken, nothing else to say here", 2.0)]
    texts += [("never mind the colour, a lovely shelf for any room", 5.0)] * 6 + [("it wobbles though I like it more than all the others", 4.0)]
    texts += [("one more low review that shares no word with them at all", 1.0)] * 7
    rows = [("n", t, r, None) for t, r in texts] + [("n", "wobbles", 1.0, None)] * 9
    fct = spark.createDataFrame(rows, "niche string, text string, rating double, review_title string")
    got = {r["term"]: tuple(r)[2:] for r in complaints.phrase_discovery(fct, AspectDictionary({"x": ("broken",)})).collect()}
    assert got["wobbles"] == (5, 6, 1, pytest.approx(6 / 13 * 7)) and got["it wobbles"] == got["wobbles"]
    assert got["wobbles lot"] == (5, 5, 0, None) and "broken" not in got and "shelf" not in got
    # On more than half of the low reviews.
    assert "one more" not in got


def test_niches_from_titles_follow_naive_bayes(spark, sf_mid):
    dim = shared_warehouse(spark, sf_mid).dim
    rows = dim.select("parent_asin", "title", "niche", "category_leaf", F.year("first_review_date").alias("year")).collect()
    words = lambda r: re.findall(r"[^\W_]{2,}", (r["title"] or "").lower())
    train = [r for r in rows if r["niche"] != "OTHER_SMALL" and (r["year"] or 0) < 2022 and r["category_leaf"] is not None]
    counts, sizes = defaultdict(Counter), Counter(r["niche"] for r in train)
    for r in train:
        counts[r["niche"]].update(words(r))
    vocabulary = set().union(*counts.values())

    def chances(r):
        known = [w for w in words(r) if w in vocabulary]
        logs = {n: math.log(sizes[n] / len(train)) + sum(math.log((counts[n][w] + 1) / (counts[n].total() + len(vocabulary))) for w in known) for n in sizes}
        top = max(logs.values())
        weight = {n: math.exp(x - top) for n, x in logs.items()}
        return {n: x / sum(weight.values()) for n, x in weight.items()}

    got = {r["parent_asin"]: r for r in recovery.run_niche_recovery(spark, sf_mid).collect()}
    asked = [r for r in rows if r["category_leaf"] is None or (r["niche"] != "OTHER_SMALL" and (r["year"] or 0) >= 2022)]
    assert len(got) == len(asked) > 100
    for r in asked:
        want, row = chances(r), got[r["parent_asin"]]
        assert row["confidence"] == pytest.approx(max(want.values())) == pytest.approx(want[row["predicted_niche"]])
        assert row["known_niche"] == (None if row["part"] == "missing" else r["niche"])


def test_an_empty_title_gets_the_largest_niche(spark):
    training = spark.createDataFrame([("a", "oak shelf", "x"), ("b", "shelf", "x"), ("c", "rack", "y")], "parent_asin string, title string, niche string")
    asked = spark.createDataFrame([("1", None), ("2", "RACK rack"), ("3", "unknown")], "parent_asin string, title string")
    got = {r["parent_asin"]: r["predicted_niche"] for r in recovery.predicted_niches(training, asked).collect()}
    assert got == {"1": "x", "2": "y", "3": "x"}


def test_scores_of_past_years_ignore_what_came_later(spark, sf_mid):
    wh = shared_warehouse(spark, sf_mid)
    years = range(2018, 2020)
    score = ["score_year", "niche", "rank", "opportunity_score"]
    rows = score_backtest.opportunity_backtest(wh.panel, wh.dim, wh.launch, years).collect()
    past = score_backtest.opportunity_backtest(wh.panel.where("review_month < '2020-01-01'"), wh.dim, wh.launch, years).select(score).collect()
    assert sorted(tuple(r)[:4] for r in rows) == sorted(map(tuple, past)) and {r["score_year"] for r in rows} == set(years)
    demand = defaultdict(int)
    for r in wh.panel.collect():
        demand[r["niche"], r["review_month"].year] += r["n_reviews"]
    entered = Counter((r["niche"], r["launch_year"]) for r in wh.launch.collect())
    for r in rows:
        now, later = (demand[r["niche"], r["score_year"] + k] for k in (0, 1))
        assert r["next_growth"] == (pytest.approx(later / now - 1) if now else None)
        assert r["next_launches"] == entered[r["niche"], r["score_year"] + 1]
