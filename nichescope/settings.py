"""Parameters of every job, gathered in one place.

Values are the defaults of the analysis: the study period, text bounds,
niche and cohort windows, scoring weights and model settings.  Jobs take a
``Settings`` instance, so a run can change any of them without code edits.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class Settings:
    # Analysis period, inclusive on both ends (UTC calendar dates).
    period_start: str = "2015-01-01"
    period_end: str = "2023-09-30"
    # Epoch values above this are microseconds, at or below milliseconds.
    micros_above: int = 10**13

    # Text bounds applied at ingest (characters).
    title_max_chars: int = 500
    review_title_max_chars: int = 300
    text_max_chars: int = 5000

    # Niche assignment: leaves with fewer products merge into one bucket.
    min_niche_products: int = 30
    other_niche: str = "OTHER_SMALL"

    # Launch cohort windows (days after the first review, strict bound).
    early_days: int = 90
    outcome_days: int = 365
    observable_days: int = 365

    # Low and high rating definitions (stars).
    low_rating_max: float = 2.0
    high_rating_min: float = 4.0

    # Niche opportunity scoring.
    recent_months: int = 12
    prior_months: int = 12
    min_months: int = 6
    min_active_products: float = 20.0
    # Weights of demand growth, market openness, quality gap, uncrowdedness.
    weights: tuple[float, float, float, float] = (0.35, 0.25, 0.25, 0.15)
    n_weight_draws: int = 500
    dirichlet_alpha: float = 8.0
    top_n: int = 5
    seed: int = 42

    # Newcomer win rate.
    win_floor: int = 10
    min_launches: int = 50
    small_niche_max_launches: int = 300
    n_small_winners: int = 6

    # Complaint mining.
    focus_niche: str = "Floating Shelves"
    min_text_chars: int = 40
    compare_niches: int = 6
    examples_per_aspect: int = 3
    example_prefix_chars: int = 80
    example_snippet_chars: int = 200
    audit_sample_size: int = 60
    audit_snippet_chars: int = 180
    trend_min_reviews: int = 50
    wilson_z: float = 1.96
    nmf_topics: int = 8
    nmf_min_df: int = 5
    nmf_max_df: float = 0.5
    # Updates of each factor per pass; passes go on until one lowers the loss
    # by less than this share of the first pass's loss.
    nmf_inner_updates: int = 40
    nmf_tolerance: float = 1e-3
    nmf_top_terms: int = 8

    # Settlement model.
    settle_quantile: float = 0.75
    settle_floor: float = 3.0
    train_max_year: int = 2020
    valid_year: int = 2021
    test_year: int = 2022
    min_split_rows: int = 10
    gbt_max_iter: int = 700
    # Rounds without better validation precision after which boosting stops, and
    # the rounds of the first fit.
    gbt_patience: int = 50
    gbt_first_rounds: int = 150
    gbt_step_size: float = 0.05
    gbt_max_depth: int = 5
    gbt_min_instances: int = 100
    # Split candidates per feature (histogram bins).
    gbt_max_bins: int = 255
    threshold_levels: tuple[float, float, int] = (0.5, 0.99, 50)
    bootstrap_resamples: int = 200
    calibration_bins: int = 10
    permutation_repeats: int = 5
    # Rows per random block inside which a feature is shuffled.
    permutation_block_rows: int = 10000
    # Hash partitions of the training rows (repeatable fits): at least this
    # many, about model_rows_per_partition rows each.  A fit runs hundreds of short
    # jobs, each with a task or two for every partition.
    model_partitions: int = 4
    model_rows_per_partition: int = 200_000
    whatif_max_reviews: int = 80
    # Test years of the walk-forward test that are fitted at the same time.
    backtest_parallelism: int = 8

    # Sample (smoke) run sizes.
    sample_products: int = 5000
    sample_reviews: int = 20000

    # Model features: raw inputs, the ones that get log1p, and the flag.
    model_features: tuple[str, ...] = field(
        default=(
            "price",
            "log_reviews_90d",
            "avg_rating_90d",
            "low_share_90d",
            "log_niche_products_before",
            "log_niche_reviews_before",
            "niche_avg_rating_before",
            "price_missing",
        )
    )


DEFAULT = Settings()
