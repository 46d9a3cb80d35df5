"""Small document tables for the tests; all texts are made up."""

from __future__ import annotations

import random
import re

import pytest

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, id long, length long, cut string"


def prose(rng: random.Random, n: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}{rng.choice(['', '', '.', ','])}" for _ in range(n))


def odd_rows(seed: int = 5) -> list[tuple]:
    """Copies, near copies, shared passages, nulls, empty, tiny and very long
    texts, other white space and other scripts, in three sources and none."""
    rng = random.Random(seed)
    base = prose(rng, 300)
    texts = [base, base, base.upper()]
    for k in range(12):
        words = base.split(" ")
        for _ in range(1 + k % 5):
            words[rng.randrange(len(words))] = f"edit{k}"
        texts.append(" ".join(words))
    passage = prose(rng, 80)
    texts += [f"{prose(rng, 60)}\n{passage}\n{prose(rng, 40)}" for _ in range(6)]
    texts += [None, "", " \n\t ", "one", "one two three", "one two three", "a b c d", "é ü ñ 漢字 🙂 test", "漢字" * 300]
    texts += ["same line here\n" * 30, "x\ty\x0bz\x0cq\r\nw   v", "### $$$ %%% ***", "!" * 700, prose(rng, 12000)]
    texts += [f"menu home about\n{prose(rng, 120)}\nall rights reserved" for _ in range(25)]
    texts += ["la " * 90 + prose(rng, 30), "stop " + "ab " * 400]
    sources = ["s1", "s1", "s2", None, "ä"]
    return [(i * 3 + 1, t, "en" if i % 4 else None, sources[i % 5] if i > 20 else "s1", None, "r", 7, 0, None)
            for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    return spark.createDataFrame(odd_rows(), SCHEMA).repartition(5).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def repeated_docs(spark):
    """Whole rows repeated, and a null id, beside ordinary rows."""
    rows = odd_rows()[:20]
    return spark.createDataFrame([*rows, *rows[:7], (None, *rows[3][1:])], SCHEMA)
