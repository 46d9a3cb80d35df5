"""Measures equal a plain count; the verdict does not depend on rule order."""

from __future__ import annotations

import random
from collections import Counter

from nichescope.llm import quality_rules
from tests.llm.conftest import WORDS


def plain_measures(text):
    text = text or ""
    words = WORDS.findall(text)
    grams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    seen = Counter(grams)
    repeated = {j for i, g in enumerate(grams) if seen[g] > 1 for j in range(i, i + 3)}
    lines = [x for x in text.split("\n") if WORDS.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def test_measures_and_base_rules(odd_docs):
    got = quality_rules.judge(odd_docs).select("row.text", "q.*", "failed", "kept").collect()
    assert len(got) == odd_docs.count()
    for r in got:
        want = plain_measures(r["text"])
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == want, r["text"]
        assert r["failed"] == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert not (r["failed"] and r["kept"])


def test_cascade_keeps_what_the_full_report_keeps(odd_docs, repeated_docs):
    for docs in (odd_docs, repeated_docs):
        want = sorted(map(str, quality_rules.judge(docs).where("kept").select("row.*").collect()))
        assert sorted(map(str, quality_rules.keep_good(docs).collect())) == want


def test_order_changes_nothing(odd_docs):
    def run(rules):
        return {r["doc_id"] for r in quality_rules.judge(odd_docs, rules=rules).where("kept").select("row.doc_id").collect()}
    kept = run(quality_rules.RULES)
    assert kept == run(quality_rules.RULES[::-1])


def test_clean_text_stays(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("etaoinshrdlu", k=rng.randrange(2, 9)))
    docs = spark.createDataFrame([(i, " ".join(word() for _ in range(n))) for i, n in enumerate((60, 300, 5000))], "doc_id long, text string")
    assert quality_rules.keep_good(docs).count() == 3


def test_each_rule_rejects(spark):
    good = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(120))
    bad = [good.replace(" ", " # "), " ".join(f"a{i}" for i in range(120)), good[:300].replace(" ", "9876543210 9"),
           good.upper(), "\n".join([good, *[good[:60]] * 3])]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([good, *bad])], "doc_id long, text string")
    assert [r["doc_id"] for r in quality_rules.keep_good(docs).collect()] == [0]


def test_empty_table_and_columns(no_docs, odd_docs):
    assert quality_rules.keep_good(no_docs).count() == 0
    assert quality_rules.keep_good(odd_docs).schema == odd_docs.schema


def test_order_is_by_rejections_per_second(odd_docs):
    order = quality_rules.rule_order(odd_docs)
    gain = [share / seconds for _, seconds, share in order]
    assert gain == sorted(gain, reverse=True) and len(order) == len(quality_rules.BASE_RULES + quality_rules.RULES)


def test_slow_rule_goes_last(spark):
    """Two rules reject the same share; one of them has far more to count."""
    docs = spark.createDataFrame([(" ".join(f"w{i}x{k}" for k in range(40 + i)),) for i in range(200)], "text string")
    slow = quality_rules.Rule("slow", lambda text, m: (m["n_repeat_words"] >= 0) & (m["n_words"] > 100))
    fast = quality_rules.Rule("fast", lambda text, m: m["n_words"] > 100)
    for _ in range(3):
        assert [rule.name for rule, _, _ in quality_rules.rule_order(docs, rules=(slow, fast))] == ["fast", "slow"]
