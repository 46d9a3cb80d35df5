"""Complaint mining over low-rated review text.

Reviews are tagged with complaint aspects from a phrase dictionary (whole
words, Unicode-aware), then summarised: prevalence per compared niche, lift
of low over high ratings in the focus niche with a Wilson interval, yearly
trend, representative examples and a seeded audit sample.  A TF-IDF matrix
and a distributed non-negative factorisation find topics the dictionary
does not name.

Tagging is one ``rlike`` per aspect, evaluated in the JVM; per-aspect
summaries explode each review into (aspect, tagged) pairs, a fixed fan-out
of the dictionary size, and aggregate with partial aggregation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from nichescope.functions.columns import WORD_CHAR, safe_ratio, snippet, strip_markup, whole_phrase, whole_phrase_pattern
from nichescope.operators.curves import attach_totals
from nichescope.plans.profile import focus_reviews
from nichescope.plans.warehouse import shared_warehouse
from nichescope.session import run_folder
from nichescope.settings import DEFAULT, Settings
from nichescope.sources.tables import ASPECT_PHRASES, deal_out, read_table

REVIEW_KEY = ["parent_asin", "user_id", "text"]


@dataclass(frozen=True)
class AspectDictionary:
    """aspect -> phrases, from a small (aspect, phrase) table."""
    phrases: dict[str, tuple[str, ...]]

    @classmethod
    def from_table(cls, table: DataFrame) -> "AspectDictionary":
        """The phrases become patterns, so they are read first."""
        out: dict[str, set[str]] = {}
        for r in table.select("aspect", "phrase").distinct().collect():
            if r["aspect"] is not None and r["phrase"] is not None:
                out.setdefault(r["aspect"], set()).add(r["phrase"])
        return cls({a: tuple(sorted(p)) for a, p in sorted(out.items())})

    @property
    def aspects(self) -> list[str]:
        return sorted(self.phrases)


def _is_low(settings: Settings) -> Column:
    return F.col("rating") <= settings.low_rating_max


def _with_text(fct: DataFrame, settings: Settings) -> DataFrame:
    return fct.where(F.col("text").isNotNull() & (F.length("text") >= settings.min_text_chars))


def low_review_counts(fct: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Low-rated text reviews per niche (a niche-level table)."""
    return (_with_text(fct, settings).where(_is_low(settings))
            .groupBy("niche").agg(F.count(F.lit(1)).alias("n_low")))


def top_low_niches(fct: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """The focus niche first, then the niches with the most low-rated text
    reviews (its repeat dropped).  The focus niche without any low review is
    an error."""
    counts = low_review_counts(fct, settings)
    focus = counts.where(F.col("niche") == settings.focus_niche)
    if focus.isEmpty():
        raise ValueError(f"focus niche {settings.focus_niche!r} has no low-rated text review")
    top = counts.orderBy(F.col("n_low").desc(), F.col("niche")).limit(settings.compare_niches)
    both = (focus.withColumn("_prio", F.lit(0))
            .unionByName(top.withColumn("_prio", F.lit(1)))
            .groupBy("niche").agg(F.min("_prio").alias("_prio"), F.max("n_low").alias("n_low")))
    order = Window.partitionBy().orderBy("_prio", F.col("n_low").desc(), "niche")
    return both.select(F.row_number().over(order).alias("position"), "niche", "n_low")


def low_text_reviews(fct: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Low-rated text reviews of all niches, with the markup stripped beside."""
    return _with_text(fct, settings).where(_is_low(settings)).withColumn("clean_text", strip_markup("text"))


def low_reviews(fct: DataFrame, compared: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Low-rated text reviews of the compared niches, markup stripped.  The
    compared-niche list has at most ``compare_niches + 1`` rows."""
    return (low_text_reviews(fct, settings).join(F.broadcast(compared.select("niche")), "niche", "left_semi")
            .select("parent_asin", "user_id", "text", "niche", "rating", "review_date",
                    F.year("review_date").alias("review_year"), "helpful_vote", "review_title", "clean_text"))


def review_blob(title: str = "review_title", clean: str = "clean_text") -> Column:
    """lower(title + '. ' + clean text), NULL title as ''."""
    return F.lower(F.concat(F.coalesce(F.col(title), F.lit("")), F.lit(". "), F.coalesce(F.col(clean), F.lit(""))))


def tag_aspects(reviews: DataFrame, dictionary: AspectDictionary) -> DataFrame:
    """Add ``aspects``: the sorted names of every aspect one of whose phrases
    occurs in the review blob as whole words."""
    blob = review_blob()
    hits = [F.when(blob.rlike(whole_phrase_pattern(list(dictionary.phrases[a]))), F.lit(a))
            for a in dictionary.aspects]
    tagged = F.array_compact(F.array(*hits)) if hits else F.array().cast("array<string>")
    return reviews.withColumn("aspects", tagged)


def phrase_matches(reviews: DataFrame, phrases: DataFrame) -> DataFrame:
    """review (its key), rating, aspect and phrase for every phrase that occurs
    in a review as whole words; one inside a longer one counts too.

    A review can only hold phrases whose first word it has.  So its words are
    joined with the first words of the dictionary, and only the phrases found
    that way are looked for; neither side needs a limit.
    """
    word = f"{WORD_CHAR}+"
    texts = reviews.select(F.struct("parent_asin", "user_id", F.sha2("text", 256).alias("text")).alias("review"), "rating",
                           review_blob().alias("blob"))
    # Phrases without any word have an empty first word, and so has every review.
    words = F.array_distinct(F.concat(F.array(F.lit("")), F.regexp_extract_all("blob", F.lit(word), F.lit(0))))
    dictionary = phrases.select("aspect", "phrase").distinct().withColumn("word", F.regexp_extract("phrase", word, 0))
    likely = texts.select(F.col("review").alias("of"), F.explode(words).alias("word")).join(dictionary, "word")
    return (likely.join(texts, F.col("of") == F.col("review")).where(F.regexp_like("blob", whole_phrase("phrase")))
            .select("review", "rating", "aspect", "phrase"))


def phrase_audit(focus: DataFrame, phrases: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per phrase of the dictionary: low and high reviews that match it, how
    much more common it is in low ones (lift), and the low reviews its aspect
    would lose without it (n_only)."""
    low, high = F.col("rating") <= settings.low_rating_max, F.col("rating") >= settings.high_rating_min
    found = phrase_matches(focus, phrases).where(low | high)
    counts = found.groupBy("aspect", "phrase").agg(F.count(F.when(low, 1)).alias("n_low"), F.count(F.when(high, 1)).alias("n_high"))
    alone = (found.where(low).groupBy("review", "aspect").agg(F.count(F.lit(1)).alias("n"), F.min("phrase").alias("phrase"))
             .where("n = 1").groupBy("aspect", "phrase").agg(F.count(F.lit(1)).alias("n_only")))
    totals = focus.agg(F.count(F.when(low, 1)).alias("all_low"), F.count(F.when(high, 1)).alias("all_high"))
    keys = ["aspect", "phrase"]
    audited = phrases.select(*keys).distinct().join(counts, keys, "left").join(alone, keys, "left").fillna(0, ["n_low", "n_high", "n_only"])
    return attach_totals(audited, totals).select(
        *keys, "n_low", "n_high",
        safe_ratio(safe_ratio(F.col("n_low"), F.col("all_low")), safe_ratio(F.col("n_high"), F.col("all_high"))).alias("lift"), "n_only")


def phrase_discovery(fct: DataFrame, dictionary: AspectDictionary, settings: Settings = DEFAULT, min_reviews: int = 5,
                     max_share: float = 0.5) -> DataFrame:
    """Words and word pairs of complaints that the dictionary lacks, per niche.

    A term is reported if at least ``min_reviews`` low-rated reviews without any
    aspect have it, if at most ``max_share`` of all low-rated ones do, and if it
    is more common among low than among high ratings.  A review counts once for
    a term.
    """
    low, high = _is_low(settings), F.col("rating") >= settings.high_rating_min
    reviews = tag_aspects(_with_text(fct, settings).where(low | high).withColumn("clean_text", strip_markup("text")), dictionary)
    words = F.regexp_extract_all(review_blob(), F.lit(f"{WORD_CHAR}{{2,}}"), F.lit(0))
    pairs = F.zip_with("words", F.slice("words", F.lit(2), F.greatest(F.size("words"), F.lit(1))), lambda a, b: F.concat(a, F.lit(" "), b))
    kinds = {"n_low": low, "n_high": high, "n_uncaught": low & (F.size("aspects") == 0)}
    marked = reviews.select("niche", *[F.coalesce(c, F.lit(False)).cast("bigint").alias(k) for k, c in kinds.items()], words.alias("words"))
    terms = (marked.select("niche", *kinds, F.explode(F.array_distinct(F.array_compact(F.concat("words", pairs)))).alias("term"))
             .groupBy("niche", "term").agg(*[F.sum(k).alias(k) for k in kinds]).where(F.col("n_uncaught") >= min_reviews))
    sizes = marked.groupBy("niche").agg(F.sum("n_low").alias("all_low"), F.sum("n_high").alias("all_high"))
    low_share = F.col("n_low") / F.col("all_low")
    high_share = F.coalesce(safe_ratio(F.col("n_high"), F.col("all_high")), F.lit(0.0))
    return (terms.join(sizes, "niche").where((low_share <= max_share) & (low_share > high_share))
            .select("niche", "term", "n_uncaught", "n_low", "n_high", safe_ratio(low_share, high_share).alias("lift")))


def _aspect_pairs(dictionary: AspectDictionary) -> Column:
    """(aspect, tagged) for every aspect of the dictionary; explode it to get
    one row per review and aspect."""
    return F.explode(F.array(*[F.struct(F.lit(a).alias("aspect"),
                                        F.array_contains("aspects", a).alias("tagged"))
                               for a in dictionary.aspects]))


def aspect_tag_table(low: DataFrame, focus: DataFrame, dictionary: AspectDictionary) -> DataFrame:
    """Every review of the low corpus or the focus corpus once, with its
    aspects."""
    cols = ["parent_asin", "user_id", "text", "rating", "review_title", "clean_text"]
    reviews = deal_out(low.select(*cols).unionByName(focus.select(*cols)), REVIEW_KEY).dropDuplicates(REVIEW_KEY)
    return tag_aspects(reviews, dictionary).select("parent_asin", "user_id", "text", "rating", "aspects")


def aspect_prevalence(tagged_low: DataFrame, dictionary: AspectDictionary,
                      settings: Settings = DEFAULT) -> DataFrame:
    """Share of each compared niche's low reviews tagged with each aspect."""
    pairs = tagged_low.select("niche", _aspect_pairs(dictionary).alias("p"))
    return (pairs.groupBy("niche", F.col("p.aspect").alias("aspect"))
            .agg(F.avg(F.col("p.tagged").cast("double")).alias("prevalence"),
                 F.count(F.lit(1)).alias("n_reviews"))
            .select("niche", "aspect", "prevalence", "n_reviews",
                    (F.col("niche") == settings.focus_niche).alias("is_focus")))


def wilson_interval(k: Column, n: Column, z: float) -> tuple[Column, Column]:
    """95 % (for z = 1.96) Wilson score interval of k successes in n trials,
    clamped to [0, 1]; n = 0 gives (0, 0)."""
    nd = n.cast("double")
    p = k / nd
    z2 = z * z
    denom = 1 + z2 / nd
    centre = (p + z2 / (2 * nd)) / denom
    half = F.lit(z) * F.sqrt(p * (1 - p) / nd + z2 / (4 * nd * nd)) / denom
    lo = F.when(n > 0, F.greatest(F.lit(0.0), centre - half)).otherwise(F.lit(0.0))
    hi = F.when(n > 0, F.least(F.lit(1.0), centre + half)).otherwise(F.lit(0.0))
    return lo, hi


def aspect_lift(tagged_focus: DataFrame, dictionary: AspectDictionary, settings: Settings = DEFAULT) -> DataFrame:
    """Per aspect in the focus niche: prevalence among low and high ratings,
    lift, mentions, mean rating of mentioning reviews, Wilson interval."""
    low = F.col("rating") <= settings.low_rating_max
    high = F.col("rating") >= settings.high_rating_min
    tagged = F.col("p.tagged")
    pairs = tagged_focus.select("rating", _aspect_pairs(dictionary).alias("p"))
    agg = pairs.groupBy(F.col("p.aspect").alias("aspect")).agg(
        F.count(F.when(low, 1)).alias("n_low"),
        F.count(F.when(high, 1)).alias("n_high"),
        F.count(F.when(low & tagged, 1)).alias("_k_low"),
        F.count(F.when(high & tagged, 1)).alias("_k_high"),
        F.count(F.when(tagged, 1)).alias("n_mentions"),
        F.avg(F.when(tagged, F.col("rating"))).alias("mean_rating_mentioning"),
    )
    low_prev = F.when(F.col("n_low") > 0, F.col("_k_low") / F.col("n_low")).otherwise(F.lit(0.0))
    high_prev = F.when(F.col("n_high") > 0, F.col("_k_high") / F.col("n_high")).otherwise(F.lit(0.0))
    lo, hi = wilson_interval(F.col("_k_low"), F.col("n_low"), settings.wilson_z)
    return agg.select(
        "aspect", "n_low", "n_high", low_prev.alias("low_prev"), high_prev.alias("high_prev"),
        F.when(high_prev > 0, low_prev / high_prev).alias("lift"),
        "n_mentions", "mean_rating_mentioning", lo.alias("wilson_lo"), hi.alias("wilson_hi"))


def aspect_trend(tagged_focus: DataFrame, dictionary: AspectDictionary, settings: Settings = DEFAULT) -> DataFrame:
    """Yearly aspect prevalence among the focus niche's low reviews, for
    years with at least ``trend_min_reviews`` such reviews."""
    low = tagged_focus.where(_is_low(settings))
    pairs = low.select("review_year", _aspect_pairs(dictionary).alias("p"))
    return (pairs.groupBy("review_year", F.col("p.aspect").alias("aspect"))
            .agg(F.avg(F.col("p.tagged").cast("double")).alias("prevalence"),
                 F.count(F.lit(1)).alias("n_reviews"))
            .where(F.col("n_reviews") >= settings.trend_min_reviews))


def _focus_low_by_aspect(tagged_focus: DataFrame, settings: Settings) -> DataFrame:
    return (tagged_focus.where(_is_low(settings))
            .select("*", F.explode("aspects").alias("aspect")))


def aspect_examples(tagged_focus: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Per aspect, the most helpful low reviews of the focus niche with near
    duplicates (same lower-cased opening characters) collapsed first."""
    # Snippets are cut first: the rows are sorted afterwards, and whole texts would fill a task's memory.
    rows = (tagged_focus.where(_is_low(settings))
            .select("aspects", "parent_asin", "user_id", "helpful_vote", "rating",
                    F.lower(F.substring("clean_text", 1, settings.example_prefix_chars)).alias("_prefix"),
                    snippet("clean_text", settings.example_snippet_chars).alias("snippet"))
            .select("*", F.explode("aspects").alias("aspect")))
    votes = F.coalesce(F.col("helpful_vote"), F.lit(0))
    rank_key = F.struct((-votes).alias("k0"), F.col("parent_asin").alias("k1"), F.col("user_id").alias("k2"))
    kept = (rows.groupBy("aspect", "_prefix")
            .agg(F.min_by(F.struct("parent_asin", "user_id", "helpful_vote", "rating", "snippet"), rank_key).alias("r"))
            .select("aspect", "r.*"))
    order = Window.partitionBy("aspect").orderBy(
        F.coalesce(F.col("helpful_vote"), F.lit(0)).desc(), "parent_asin", "user_id")
    return (kept.withColumn("position", F.row_number().over(order))
            .where(F.col("position") <= settings.examples_per_aspect)
            .select("aspect", "position", "parent_asin", "user_id", "helpful_vote", "rating", "snippet"))


def audit_sample(tagged_focus: DataFrame, dictionary: AspectDictionary, settings: Settings = DEFAULT) -> DataFrame:
    """A seeded random sample of ``max(1, audit_sample_size // aspects)``
    tagged low reviews per aspect, without replacement.  The order is a hash
    of the seed and the review key, so reruns draw the same reviews."""
    k = max(1, settings.audit_sample_size // max(1, len(dictionary.aspects)))
    rows = _focus_low_by_aspect(tagged_focus, settings)
    draw = F.xxhash64(F.lit(settings.seed), F.col("aspect"), *[F.col(c) for c in REVIEW_KEY])
    order = Window.partitionBy("aspect").orderBy(draw, *REVIEW_KEY)
    return (rows.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= k)
            .select("aspect", "parent_asin", "user_id", "rating",
                    snippet("clean_text", settings.audit_snippet_chars).alias("snippet")))


def aspect_priority(lift: DataFrame) -> DataFrame:
    """Prevalence (x), lift (y), above-median flags and severity per aspect
    (an aspect-level table)."""
    whole = Window.partitionBy()
    return lift.select(
        "aspect", F.col("low_prev").alias("x"), F.col("lift").alias("y"),
        (F.col("low_prev") >= F.median("low_prev").over(whole)).alias("x_high"),
        F.coalesce(F.col("lift") >= F.median("lift").over(whole), F.lit(False)).alias("y_high"),
        F.when(F.col("mean_rating_mentioning").isNotNull(),
               F.greatest(5.2 - F.col("mean_rating_mentioning"), F.lit(0.3))).alias("severity"))


def aspect_rank(prevalence: DataFrame, settings: Settings = DEFAULT, top: int = 4) -> DataFrame:
    """The focus niche's most frequent aspects, the first marked as main."""
    order = Window.partitionBy().orderBy(F.col("prevalence").desc(), "aspect")
    return (prevalence.where(F.col("niche") == settings.focus_niche)
            .select(F.row_number().over(order).alias("position"), "aspect", "prevalence")
            .where(F.col("position") <= top)
            .withColumn("is_top", F.col("position") == 1))


# Corpus assembly ----------------------------------------------------------------

class ComplaintCorpus:
    """The corpora and tagged tables of one complaint-mining run."""

    def __init__(self, spark: SparkSession, data_dir: str, settings: Settings = DEFAULT):
        self.settings = settings
        self.wh = shared_warehouse(spark, data_dir, settings)
        self.dictionary = AspectDictionary.from_table(read_table(spark, data_dir, ASPECT_PHRASES))

    @property
    def compared(self) -> DataFrame:
        return top_low_niches(self.wh.fct, self.settings)

    @property
    def low(self) -> DataFrame:
        return low_reviews(self.wh.fct, self.compared, self.settings)

    @property
    def focus(self) -> DataFrame:
        return focus_reviews(self.wh.fct, self.settings)

    @property
    def tagged_low(self) -> DataFrame:
        return tag_aspects(self.low, self.dictionary)

    @property
    def tagged_focus(self) -> DataFrame:
        return tag_aspects(self.focus, self.dictionary)

    def prevalence(self) -> DataFrame:
        return aspect_prevalence(self.tagged_low, self.dictionary, self.settings)

    def lift(self) -> DataFrame:
        return aspect_lift(self.tagged_focus, self.dictionary, self.settings)


# Jobs, each of (spark, data_dir) ----------------------------------------------

def top_low_niches_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ComplaintCorpus(spark, data_dir).compared


def low_reviews_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ComplaintCorpus(spark, data_dir).low


def focus_reviews_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ComplaintCorpus(spark, data_dir).focus


def aspect_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ComplaintCorpus(spark, data_dir)
    return aspect_tag_table(c.low, c.focus, c.dictionary)


def aspect_prevalence_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ComplaintCorpus(spark, data_dir).prevalence()


def aspect_lift_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ComplaintCorpus(spark, data_dir).lift()


def aspect_trend_table(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ComplaintCorpus(spark, data_dir)
    return aspect_trend(c.tagged_focus, c.dictionary)


def aspect_examples_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return aspect_examples(ComplaintCorpus(spark, data_dir).tagged_focus)


def audit_sample_table(spark: SparkSession, data_dir: str) -> DataFrame:
    c = ComplaintCorpus(spark, data_dir)
    return audit_sample(c.tagged_focus, c.dictionary)


def phrase_audit_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return phrase_audit(focus_reviews(shared_warehouse(spark, data_dir).fct), read_table(spark, data_dir, ASPECT_PHRASES))


def phrase_discovery_table(spark: SparkSession, data_dir: str) -> DataFrame:
    dictionary = AspectDictionary.from_table(read_table(spark, data_dir, ASPECT_PHRASES))
    return phrase_discovery(shared_warehouse(spark, data_dir).fct, dictionary)


def aspect_priority_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return aspect_priority(ComplaintCorpus(spark, data_dir).lift())


def aspect_rank_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return aspect_rank(ComplaintCorpus(spark, data_dir).prevalence())


def run_complaint_mining(spark: SparkSession, data_dir: str, settings: Settings = DEFAULT) -> DataFrame:
    """The whole job: writes prevalence, lift, trend, examples, the audit
    sample and the topic summary; returns the lift table as written.  The
    focus niche without low reviews stops the job before anything is
    written."""
    from nichescope.plans.topics import topic_summary, focus_low_corpus

    c = ComplaintCorpus(spark, data_dir, settings)
    c.compared.count()  # fails early when the focus niche has no low review
    out = run_folder(spark, "complaints")
    tables = {
        "aspect_prevalence": c.prevalence(),
        "aspect_lift": c.lift(),
        "aspect_trend": aspect_trend(c.tagged_focus, c.dictionary, settings),
        "aspect_examples": aspect_examples(c.tagged_focus, settings),
        "audit_sample": audit_sample(c.tagged_focus, c.dictionary, settings),
        "topics": topic_summary(spark, focus_low_corpus(c.focus, settings), settings),
    }
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/aspect_lift")
