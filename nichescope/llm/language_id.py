"""Language identification by cross-parsing entropy.

Labelled text of each language becomes a suffix automaton, which recognises
every substring of that text.  A document is cut into the longest phrases that
the automaton knows.  Text in the automaton's language needs few phrases; their
number, times the bits that point into the labelled text, per character, is an
estimate of the cross entropy.  The language with the lowest one wins.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nichescope.llm import textcols
from nichescope.llm.stages import read_documents

#: Labelled documents from which each language is learnt, and their lengths.
#: Up to 24 * 4000 characters a language; the rest of the labels is not read.
TRAIN_DOCUMENTS, TRAIN_CHARS = 24, (300, 4000)
UNDETERMINED = "und"
#: Documents are parsed side by side in pieces of so many characters.
PIECE = 256


@lru_cache(maxsize=1)
def _folded() -> np.ndarray:
    """For every code point its lower-case letter; 0 if it isn't a letter."""
    table = np.zeros(0x110000, np.int32)
    for c in range(0x110000):
        if not 0xD800 <= c < 0xE000 and (x := chr(c)).isalpha():
            table[c] = ord(low) if len(low := x.lower()) == 1 else c
    return table


def _letters(text: str) -> np.ndarray:
    """Folded letters; what stands between letters counts as 0."""
    return _folded()[np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")]


def suffix_automaton(symbols: list[int], n_symbols: int) -> np.ndarray:
    """Transitions [state, symbol] of the automaton that accepts all substrings
    of ``symbols``; -1 where there is none, state 0 at the start."""
    move, link, length = [[-1] * n_symbols], [-1], [0]
    last = 0
    for s in symbols:
        state = len(move)
        move.append([-1] * n_symbols)
        length.append(length[last] + 1)
        link.append(0)
        p, last = last, state
        while p >= 0 and move[p][s] < 0:
            move[p][s] = state
            p = link[p]
        if p < 0:
            continue
        q = move[p][s]
        if length[q] > length[p] + 1:
            # q also ends longer substrings: split off a state for the short ones.
            copy = len(move)
            move.append(move[q][:])
            length.append(length[p] + 1)
            link.append(link[q])
            while p >= 0 and move[p][s] == q:
                move[p][s] = copy
                p = link[p]
            link[q] = q = copy
        link[state] = q
    return np.array(move, np.int32)


@dataclass(frozen=True)
class LanguageModel:
    """Automata of all languages over one alphabet; ``symbol`` maps a folded
    code point to it, letters that no language has to the last symbol."""

    languages: tuple[str, ...]
    symbol: np.ndarray
    automata: tuple[np.ndarray, ...]
    bits: tuple[float, ...]

    @classmethod
    def learn(cls, texts: dict[str, list[str]]) -> LanguageModel:
        coded = {k: _letters(" ".join(v)) for k, v in sorted(texts.items())}
        alphabet = np.unique(np.concatenate([[0], *coded.values()]))
        symbol = np.full(0x110000, len(alphabet), np.int16)
        symbol[alphabet] = np.arange(len(alphabet))
        automata = tuple(suffix_automaton(symbol[x].tolist(), len(alphabet) + 1) for x in coded.values())
        return cls(tuple(coded), symbol, automata, tuple(float(np.log2(len(x) + 2)) for x in coded.values()))

    def entropies(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Bits per character of each text in each language, and which texts
        have a letter."""
        coded = [_letters(x) for x in texts]
        sizes = np.array([len(x) for x in coded])
        lettered = np.array([bool(x.any()) for x in coded])
        pieces = -(-sizes // PIECE)
        owner = np.repeat(np.arange(len(texts)), pieces)
        grid = np.full(len(owner) * PIECE, -1, np.int16)
        start = (np.cumsum(pieces) - pieces) * PIECE
        for a, x in zip(start.tolist(), coded, strict=True):
            grid[a : a + len(x)] = self.symbol[x]
        columns = np.ascontiguousarray(grid.reshape(-1, PIECE).T)
        # A text's last piece may be short: parse long pieces first, then only as many as still have text.
        used = (columns >= 0).sum(axis=0)
        order = np.argsort(-used, kind="stable")
        columns, active = columns[:, order], np.searchsorted(-used[order], -np.arange(PIECE), "left")
        out = np.zeros((len(texts), len(self.languages)))
        for k, (automaton, bits) in enumerate(zip(self.automata, self.bits, strict=True)):
            width, flat = automaton.shape[1], automaton.reshape(-1)
            again = np.maximum(automaton[0], 0)
            state, phrases = np.zeros(len(owner), np.int32), np.ones(len(owner), np.int32)
            for column, n in zip(columns, active.tolist(), strict=True):
                if not n:
                    break
                s = column[:n]
                step = flat[state[:n] * width + s]
                miss = step < 0
                phrases[:n] += miss
                state[:n] = np.where(miss, again[s], step)
            out[:, k] = np.bincount(owner[order], phrases, len(texts)) * bits / np.maximum(sizes, 1)
        return out, lettered


def labelled_texts(docs: DataFrame, lang_col: str = "lang", id_col: str = "doc_id", text_col: str = "text") -> dict[str, list[str]]:
    """For each language the texts of up to TRAIN_DOCUMENTS documents, chosen by
    a hash of the id among those of TRAIN_CHARS length, or else of any length."""
    text, lang = F.col(f"`{text_col}`"), F.col(f"`{lang_col}`")
    size = F.length(text)
    rows = docs.where(lang.isNotNull() & (size > 0)).select(
        lang.alias("lang"), text.alias("text"), (~size.between(*TRAIN_CHARS)).alias("unfit"),
        F.xxhash64(F.col(f"`{id_col}`")).alias("order"))
    first = Window.partitionBy("lang").orderBy("unfit", "order", F.length("text"))
    chosen = rows.withColumn("n", F.row_number().over(first)).where(F.col("n") <= TRAIN_DOCUMENTS)
    texts: dict[str, list[str]] = {}
    for r in chosen.select("lang", "n", F.when(F.col("unfit"), F.left("text", F.lit(TRAIN_CHARS[1]))).otherwise(F.col("text")).alias("text")).orderBy("lang", "n").collect():
        texts.setdefault(r["lang"], []).append(r["text"])
    return texts


def identify(docs: DataFrame, model: LanguageModel, keep: list[str | Column], text_col: str = "text") -> DataFrame:
    """The columns ``keep`` plus lang_pred and score for every row of ``docs``.

    The score is the lead over the second language: 0 if both need as many bits
    per character, 1 if there is no second one.  Null texts, texts without a
    letter and all texts when no language is known are undetermined, score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        model = shared.value
        for batch in textcols.slices(batches, "text"):
            names, scores = [UNDETERMINED] * batch.num_rows, np.zeros(batch.num_rows)
            if model.languages:
                bits, lettered = model.entropies([x or "" for x in batch.column("text").to_pylist()])
                best = bits.argmin(axis=1)
                ranked = np.sort(bits, axis=1)
                lead = 1 - ranked[:, 0] / np.maximum(ranked[:, 1], 1e-9) if bits.shape[1] > 1 else np.ones(len(bits))
                scores = np.where(lettered, lead, 0.0)
                names = [model.languages[k] if ok else UNDETERMINED for k, ok in zip(best.tolist(), lettered.tolist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("kept"), pa.array(names, pa.string()), pa.array(scores)],
                                             ["kept", "lang_pred", "score"])

    rows = docs.select(F.struct(*keep).alias("kept"), F.col(f"`{text_col}`").cast("string").alias("text"))
    kind = rows.schema["kept"].dataType.simpleString()
    return rows.mapInArrow(predict, f"kept {kind}, lang_pred string, score double").select("kept.*", "lang_pred", "score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learnt without the held-out quarter."""
    docs = read_documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = LanguageModel.learn(labelled_texts(docs.where(~held_out)))
    return identify(docs, model, ["doc_id", held_out.alias("held_out")])
