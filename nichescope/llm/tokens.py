"""Token ids of whole texts, encoding each distinct word once per worker.

The tokenizers library does the encoding.  No token of the vocabularies used
here spans the border between a word and the white space after it, so a text's
ids are those of its pieces one after another, and a frequent piece is only
encoded once.  A text with white space other than blanks and line breaks is
encoded in one go.

Most pieces are a Latin word with perhaps some marks behind it.  The tokenizer
parts these before it looks for merges, so its merge model can be given the word
alone, which takes a third of the time of a full encoding.
"""

from __future__ import annotations

import os
import re
import struct
from functools import lru_cache

WORD_BPE, BYTE_BPE = "word_bpe_49k.json", "byte_bpe_50k.json"
#: Distinct pieces after which a worker starts a new set; it keeps the set before
#: too, from which pieces still in use return (together about 250 MB).
REMEMBERED = 500_000

_OTHER_SPACE = re.compile(r"[^\S \n]")
#: A vocabulary that drops white space needs words only.
_PIECES = {WORD_BPE: re.compile(r"[^ \n]+"), BYTE_BPE: re.compile(r"[ \n]*[^ \n]+|[ \n]+")}


def tokenizer_folder(folder: str | None = None) -> str:
    """``folder``, or else what the environment names in TOKENIZER_DIR."""
    return folder or os.environ["TOKENIZER_DIR"]


#: A line break, a word of letters whose lower case is one letter each, and marks;
#: an apostrophe could belong to the word.
_PLAIN = re.compile(r"(\n?)( ?[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]+)([!-&(-/:-@\[-`{-~]*)").fullmatch


def _byte_letters() -> dict[int, str]:
    """The letter with which a byte-level vocabulary writes each byte: its own
    character if that is visible, else the next one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class PieceEncoder:
    """``encode`` gives the ids of a text as little-endian unsigned 32-bit
    integers, with ``end_id`` appended."""

    def __init__(self, path: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        name = os.path.basename(path)
        self._tokenizer = Tokenizer.from_file(path)
        self._merge = self._tokenizer.model.tokenize
        self._pieces, self._folds, self._letters = _PIECES[name].findall, name == WORD_BPE, _byte_letters()
        self._known: dict[str, bytes] = {}
        self._before: dict[str, bytes] = {}
        self._end = self._bytes([end_id])
        self._marks: dict[str, bytes] = {}

    @staticmethod
    def _bytes(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def _whole(self, text: str) -> bytes:
        return self._bytes(self._tokenizer.encode(text, add_special_tokens=False).ids)

    def _mark(self, text: str) -> bytes:
        found = self._marks.get(text)
        if found is None:
            found = self._marks[text] = self._whole(text)
        return found

    def _word(self, word: str) -> bytes:
        found = self._known.get(word) or self._before.get(word)
        if found is None:
            text = (word.lower() if self._folds else word).encode().decode("latin-1").translate(self._letters)
            found = self._bytes([x.id for x in self._merge(text)])
        self._known[word] = found
        return found

    def _learn(self, piece: str) -> None:
        """Make the ids of a piece known."""
        found = self._before.get(piece)
        if found is None:
            parts = _PLAIN(piece)
            if parts is None:
                found = self._whole(piece)
            else:
                start, word, marks = parts.groups()
                found = self._word(word)
                if start or marks:
                    found = self._mark(start) + found + self._mark(marks)
        self._known[piece] = found

    def encode(self, text: str) -> bytes:
        if _OTHER_SPACE.search(text):
            return self._whole(text) + self._end
        if len(self._known) > REMEMBERED:
            self._known, self._before = {}, self._known
            self._marks.clear()
        pieces, known = self._pieces(text), self._known
        for x in pieces:
            if x not in known:
                self._learn(x)
        return b"".join([known[x] for x in pieces]) + self._end


@lru_cache(maxsize=4)
def encoder(path: str, end_id: int) -> PieceEncoder:
    """One encoder for each file and worker process, kept between tasks."""
    return PieceEncoder(path, end_id)
