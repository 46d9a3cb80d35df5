"""Niche ranking, its stability and the seller's niche on a few scored niches
made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from nichescope.plans import evaluation, newcomer, opportunity
from nichescope.settings import DEFAULT, Settings

SCORED = ("niche string, rank int, opportunity_score double, demand_growth double, market_openness double, "
          "z_growth double, z_openness double, z_quality_gap double, z_uncrowded double, contains_target int, "
          "hexagon_products bigint")


def _scored(spark, hexagons=(0, 2, 2, 0), target=(1, 0, 0, 1)):
    z = [(1.5, 1.0, 0.5, 0.2), (0.4, -0.2, 0.3, 1.0), (-0.1, 0.9, -1.2, -0.5), (-1.8, -1.7, 0.4, -0.7)]
    growth, openness = (0.5, None, -0.1, 0.2), (0.9, 0.5, 0.7, 0.1)
    rows = [(n, i + 1, float(np.dot(DEFAULT.weights, z[i])), growth[i], openness[i], *z[i], target[i], hexagons[i])
            for i, n in enumerate("dcba")]
    return spark.createDataFrame(rows, SCORED)


def _ranks():
    """Rank of niches d, c, b and a (columns) under every weight draw."""
    z = np.array([(1.5, 1.0, 0.5, 0.2), (0.4, -0.2, 0.3, 1.0), (-0.1, 0.9, -1.2, -0.5), (-1.8, -1.7, 0.4, -0.7)])
    weights = np.array([w for _, w in opportunity.weight_draws()])
    return (-(weights @ z.T)).argsort(axis=1).argsort(axis=1) + 1


def test_rank_sensitivity_follows_the_draws(spark):
    got = {r["niche"]: r for r in opportunity.rank_sensitivity(_scored(spark), Settings(top_n=2)).collect()}
    for niche, ranks in zip("dcba", _ranks().T):
        assert got[niche]["rank_median"] == np.median(ranks)
        assert np.isclose(got[niche]["rank_p10"], np.quantile(ranks, 0.1))
        assert np.isclose(got[niche]["rank_p90"], np.quantile(ranks, 0.9))
        assert np.isclose(got[niche]["p_top5"], (ranks <= 2).mean())


def test_rank_correlation_is_the_mean_over_draws(spark):
    row = opportunity.rank_correlation(_scored(spark)).first()
    assert (row["n_draws"], row["n_niches"]) == (500, 4)
    assert np.isclose(row["mean_rank_corr"], np.mean([np.corrcoef(r, [1, 2, 3, 4])[0, 1] for r in _ranks()]))
    assert opportunity.rank_correlation(_scored(spark).limit(1)).first()["mean_rank_corr"] is None


@pytest.mark.parametrize("hexagons, target, niche", [
    ((0, 2, 2, 0), (1, 0, 0, 1), "b"),  # a tie on sub-type products goes to the smaller name
    ((0, 0, 0, 0), (0, 0, 1, 1), "b"),  # no sub-type product: best rank among target niches
    ((0, 0, 0, 0), (0, 0, 0, 0), None),
])
def test_focus_niche(spark, hexagons, target, niche):
    rows = opportunity.focus_niche(_scored(spark, hexagons, target)).collect()
    assert [r["niche"] for r in rows] == ([niche] if niche else [])


def test_score_decomposition_adds_up_and_keeps_the_focus(spark):
    scored = _scored(spark)
    rows = opportunity.score_decomposition(scored, top=1).collect()
    assert {(r["niche"], r["is_focus"]) for r in rows} == {("d", False), ("b", True)}
    for r in scored.where("niche in ('d', 'b')").collect():
        assert np.isclose(sum(x["contribution"] for x in rows if x["niche"] == r["niche"]), r["opportunity_score"])


def test_archetypes(spark):
    got = {r["niche"]: (r["archetype"], r["n_in_archetype"]) for r in opportunity.niche_archetype(_scored(spark)).collect()}
    # The median openness is 0.6; unknown growth counts as flat.
    assert got == {"d": ("growing_open", 1), "c": ("flat_concentrated", 1), "b": ("flat_open", 1),
                   "a": ("growing_concentrated", 1)}


def test_written_score_table_agrees_with_the_score(spark, data_root):
    data = f"{data_root}/sf0.1"
    table = {r["niche"]: r for r in opportunity.run_niche_score(spark, data).collect()}
    scored = opportunity.niche_score_table(spark, data).collect()
    assert len(table) == len(scored) > 0
    for r in scored:
        t = table[r["niche"]]
        assert (t["rank"], t["z_demand_growth"]) == (r["rank"], pytest.approx(r["z_growth"]))
        assert t["rank_p10"] <= t["median_rank"] <= t["rank_p90"]
    assert sum(t["prob_top_n"] for t in table.values()) == pytest.approx(min(5, len(table)))


def test_written_newcomer_table(spark, sf_mid):
    try:
        expected = newcomer.newcomer_winrate_table(spark, sf_mid).collect()
    except ValueError:
        with pytest.raises(ValueError):
            newcomer.run_newcomer_table(spark, sf_mid)
        return
    assert sorted(newcomer.run_newcomer_table(spark, sf_mid).collect()) == sorted(expected)


def test_bootstrap_interval_holds_the_value_and_repeats(spark):
    rows = [(f"p{i}", i % 3 == 0 and 1 or 0, (i % 10) / 10 + (0.4 if i % 3 == 0 else 0.0), i % 40) for i in range(300)]
    scored = spark.createDataFrame(rows, "parent_asin string, label int, score double, reviews_90d bigint")
    first, again = (evaluation.pr_auc_bootstrap(scored).first() for _ in range(2))
    assert first == again and first["n_used"] == 200
    assert first["ap_lo"] < first["ap"] < first["ap_hi"] and first["ap_hi"] - first["ap_lo"] < 0.3
    # The usual bootstrap, row by row, gives about the same interval.
    rng, label, score = np.random.default_rng(1), *(np.array([r[i] for r in rows], float) for i in (1, 2))
    values = []
    for _ in range(400):
        pick = rng.integers(0, 300, 300)
        hits = [(label[pick] * (score[pick] == s)).sum() * label[pick][score[pick] >= s].mean() for s in set(score[pick])]
        values.append(sum(hits) / label[pick].sum())
    assert [first["ap_lo"], first["ap_hi"]] == pytest.approx(np.quantile(values, [0.025, 0.975]), abs=0.04)
    assert evaluation.pr_auc_bootstrap(scored.limit(0)).first()["n_used"] == 0


def test_reliability_counts_every_row_in_both_breakdowns(spark):
    rows = [(i % 2, i / 100, i % 40) for i in range(100)]
    scored = spark.createDataFrame(rows, "label int, score double, reviews_90d bigint")
    got = evaluation.reliability(scored).collect()
    for part in ("score", "tier"):
        bins = sorted((r["bin"], r["n"], r["mean_pred"]) for r in got if r["breakdown"] == part)
        assert sum(n for _, n, _ in bins) == 100 and sum(n * m for _, n, m in bins) / 100 == pytest.approx(0.495)
    tiers = {r["bin"]: r["n"] for r in got if r["breakdown"] == "tier"}
    assert tiers == {1: 3, 2: 6, 3: 21, 4: 50, 5: 20}
