"""Every count of the audit against filters applied one after another."""

from __future__ import annotations

from collections import defaultdict
from itertools import permutations

from nichescope.llm import filter_audit
from tests.llm.conftest import WORDS


def plain_audit(docs, labels):
    rows, seen = defaultdict(list), set()
    for key, text, part in sorted(docs, key=lambda r: r[0]):
        text = text or ""
        words = WORDS.findall(text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * sum("A" <= c <= "Z" for c in text) > 2 * len(text), "D": any(c in "#$%&*|" for c in text), "E": text in seen}
        seen.add(text)
        rows[part or ""].append(({f for f in fails if fails[f]}, labels.get(key, (0, 0))))
    out = {}
    for part, own in rows.items():
        shapley = defaultdict(int)
        for order in permutations("ABCDE"):
            left = own
            for step, f in enumerate(order, 1):
                gone = [r for r in left if f in r[0]]
                left = [r for r in left if f not in r[0]]
                shapley[f] += len(gone)
                out[part, "".join(order), step] = [
                    len(left), len(gone), sum(f in r[0] for r in own) - len(gone), sum(r[0] == {f} for r in own),
                    sum(r[1][0] == 1 for r in gone), sum(r[1][1] == 1 for r in gone)]
        for (of, order, step), counts in out.items():
            if of == part:
                counts.append(shapley[order[step - 1]])
    return out


def test_counts_match_filters_applied_in_turn(spark, odd_docs):
    docs = [(r["doc_id"], r["text"], r["source"]) for r in odd_docs.collect()]
    labels = {key: (i % 2, i % 3 == 0 and 1 or None) for i, (key, _, _) in enumerate(docs) if i % 4}
    table = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    got = filter_audit.audit(filter_audit.failed_filters(odd_docs, table)).collect()
    assert {tuple(r[:3]): list(r[3:]) for r in got} == plain_audit(docs, labels)
    assert len(got) == 600 * len({s or "" for _, _, s in docs})


def test_repeated_and_missing_ids(spark, no_docs):
    docs = spark.createDataFrame([(1, "same", "a"), (1, "same", "a"), (2, "same", "a"), (None, "same", "a"), (None, "own", "a")],
                                 "doc_id long, text string, source string")
    labels = spark.createDataFrame([(1, 0, 0), (1, 1, 0)], "doc_id long, quality int, toxic int")
    rows = filter_audit.failed_filters(docs, labels).collect()
    assert sorted((r["mask"] >> 4, r["good"]) for r in rows) == [(0, False), (0, True), (0, True), (1, False), (1, False)]
    assert filter_audit.audit(filter_audit.failed_filters(no_docs, labels)).count() == 0
