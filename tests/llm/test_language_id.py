"""Automata accept exactly the substrings; languages are told apart."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from nichescope.llm import language_id


def test_automaton_accepts_all_substrings_and_no_others():
    rng = random.Random(1)
    for _ in range(30):
        text = [rng.randrange(3) for _ in range(rng.randrange(1, 15))]
        move = language_id.suffix_automaton(text, 3)
        inside = {tuple(text[a:b]) for a in range(len(text)) for b in range(a + 1, len(text) + 1)}
        for _ in range(200):
            word, state = tuple(rng.randrange(3) for _ in range(rng.randrange(1, 6))), 0
            for s in word:
                state = move[state, s] if state >= 0 else -1
            assert (state >= 0) == (word in inside)


def test_phrases_match_a_plain_parse():
    rng = random.Random(2)
    make = lambda n: "".join(rng.choice("abcd ") for _ in range(n))
    train = {"x": [make(200)], "y": [make(300)]}
    model, texts = language_id.LanguageModel.learn(train), [make(n) for n in (1, 5, 255, 256, 257, 900)] + ["zzz", "", "é1"]
    bits, lettered = model.entropies(texts)
    for text, row in zip(texts, bits):
        for source, got in zip((train["x"][0], train["y"][0]), row):
            source, phrases = source.replace(" ", "\0"), 0
            for at in range(0, len(text), language_id.PIECE):
                piece, phrase = text[at : at + language_id.PIECE].replace(" ", "\0").replace("1", "\0"), ""
                phrases += 1
                for c in piece:
                    if phrase + c in source:
                        phrase += c
                    else:
                        phrases, phrase = phrases + 1, c if c in source else ""
            assert np.isclose(got, phrases * np.log2(len(source) + 2) / max(len(text), 1))
    assert lettered.tolist() == [any(c.isalpha() for c in t) for t in texts]


def test_held_out_accuracy(spark, sf_mid):
    got = language_id.document_languages(spark, sf_mid).join(spark.read.parquet(f"{sf_mid}/documents.parquet").select("doc_id", "lang", "text"), "doc_id")
    tested = got.where("held_out and length(text) > 50")
    assert tested.where("lang = lang_pred").count() > 0.97 * tested.count() > 100


def test_odd_rows(odd_docs, no_docs, repeated_docs):
    model = language_id.LanguageModel.learn(language_id.labelled_texts(odd_docs))
    rows = language_id.identify(odd_docs, model, ["doc_id", F.col("text").alias("t")]).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        lettered = any(c.isalpha() for c in r["t"] or "")
        assert (r["lang_pred"], r["score"]) == (("en", 1.0) if lettered else ("und", 0.0))
    empty = language_id.LanguageModel.learn(language_id.labelled_texts(no_docs))
    assert {r["lang_pred"] for r in language_id.identify(repeated_docs, empty, ["doc_id"]).collect()} == {"und"}
    assert language_id.identify(no_docs, model, ["doc_id"]).count() == 0
