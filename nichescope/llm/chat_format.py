"""Chat formatting: conversations in any common layout as training text.

Records come as JSON in many layouts: a prompt with its completion, an
instruction with an answer, a list of messages under one name or another.  The
nested field paths that a record has are hashed, and the hash selects the
declarative mapping that turns it into canonical turns (role and text).  Fields
that no mapping knows don't count, so records may carry any others.

A template then writes the turns as one text.  Control strings inside the texts
are escaped, so a user can't end a turn by writing its end mark, and the escape
is undone on reading.  The loss mask lists the stretches to train on.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = "array<struct<role: string, text: string>>"


@dataclass(frozen=True)
class Messages:
    """Turns listed under ``field``, each with a role and a text field."""

    field: str
    role: str
    text: str

    @property
    def paths(self) -> tuple[str, ...]:
        return (self.field, f"{self.field}[].{self.role}", f"{self.field}[].{self.text}")


@dataclass(frozen=True)
class Turn:
    """One turn of a fixed role: its fields, joined by an empty line."""

    role: str
    paths: tuple[str, ...]


@dataclass(frozen=True)
class Layout:
    """How records with certain field paths map to turns.  A record may lack
    those in ``optional``."""

    name: str
    parts: tuple[Messages | Turn, ...]
    optional: tuple[str, ...] = ()

    @property
    def paths(self) -> set[str]:
        return {path for part in self.parts for path in part.paths}


LAYOUTS = (
    Layout("messages", (Messages("messages", "role", "content"),)),
    Layout("conversations", (Messages("conversations", "from", "value"),)),
    Layout("prompt", (Turn("system", ("system",)), Turn("user", ("prompt",)), Turn("assistant", ("completion",))), ("system",)),
    Layout("instruction", (Turn("system", ("system",)), Turn("user", ("instruction", "input")), Turn("assistant", ("output",))),
           ("system", "input")),
    Layout("question", (Turn("system", ("system",)), Turn("user", ("question",)), Turn("assistant", ("answer",))), ("system",)),
)
#: Other names of the canonical roles.
ROLE_NAMES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def fingerprint(paths: set[str]) -> str:
    return hashlib.sha256(",".join(sorted(paths)).encode()).hexdigest()


def mappings(layouts: tuple[Layout, ...] = LAYOUTS) -> dict[str, tuple[Layout, set[str]]]:
    """The layout and the field paths that belong to each fingerprint."""
    found: dict[str, tuple[Layout, set[str]]] = {}
    for layout in layouts:
        for n in range(len(layout.optional) + 1):
            for absent in combinations(layout.optional, n):
                paths = layout.paths - set(absent)
                if found.setdefault(fingerprint(paths), (layout, paths))[0] is not layout:
                    raise ValueError(f"layout {layout.name} has the field paths of another one")
    return found


def _turns(record: Column, layout: Layout, paths: set[str]) -> Column:
    """The turns of a record (a variant) that has exactly these paths."""
    roles = F.create_map(*[F.lit(x) for pair in ROLE_NAMES.items() for x in pair])
    turn = lambda role, text: F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))

    def messages(part: Messages) -> Column:
        listed = F.try_variant_get(record, f"$.{part.field}", f"array<struct<`{part.role}`: string, `{part.text}`: string>>")
        return F.transform(listed, lambda m: turn(F.coalesce(F.try_element_at(roles, m[part.role]), m[part.role]), m[part.text]))

    parts = []
    for part in layout.parts:
        if isinstance(part, Messages):
            parts.append(messages(part))
        elif texts := [F.try_variant_get(record, f"$.{path}", "string") for path in part.paths if path in paths]:
            parts.append(F.array(turn(F.lit(part.role), F.concat_ws("\n\n", *texts))))
    return F.concat(*parts)


def canonical_turns(records: DataFrame, id_col: str = "id", record_col: str = "record", layouts: tuple[Layout, ...] = LAYOUTS) -> DataFrame:
    """id, layout and turns of every record, a JSON object.

    A null role or text is empty.  A record that is null, no JSON object or of
    an unknown layout has a null layout and no turns; one whose fields hold
    other types than its layout asks for has no turns either.
    """
    record = F.col("_record")
    known = sorted({path for layout in layouts for path in layout.paths})
    # The first message of a list shows which fields its messages have.
    has = lambda path: F.try_variant_get(record, "$." + path.replace("[]", "[0]"), "variant").isNotNull()
    found = records.select(F.col(f"`{id_col}`").alias("id"), F.try_parse_json(F.col(f"`{record_col}`")).alias("_record")).withColumn(
        "_fingerprint", F.sha2(F.concat_ws(",", *[F.when(has(path), path) for path in known]), 256))
    layout, turns = F.lit(None).cast("string"), F.array().cast(TURNS)
    for value, (mapping, paths) in mappings(layouts).items():
        chosen = F.col("_fingerprint") == value
        layout = F.when(chosen, mapping.name).otherwise(layout)
        turns = F.when(chosen, _turns(record, mapping, paths)).otherwise(turns)
    return found.select("id", layout.alias("layout"), F.coalesce(turns, F.array().cast(TURNS)).alias("turns"))


@dataclass(frozen=True)
class Template:
    """Marks around the role and the text of a turn, further control strings of
    the tokenizer, and the roles to train on.

    A backslash behind the first character breaks a control string; where text
    has some there already, one more is added, so taking one away restores it.
    """

    begin: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "<|endoftext|>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    trained: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        for x in self.control:
            for y in self.control:
                if any(y.startswith(x[i:]) or x[i:].startswith(y) for i in range(x == y, len(x))):
                    raise ValueError(f"control strings {x} and {y} overlap")

    @property
    def control(self) -> tuple[str, ...]:
        return (self.begin, self.middle, self.end, *self.reserved)

    def _broken(self, least: str) -> re.Pattern:
        return re.compile("|".join(rf"{re.escape(x[0])}\\{least}(?={re.escape(x[1:])})" for x in self.control))

    def escape(self, text: str) -> str:
        return self._broken("*").sub(lambda m: m[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._broken("+").sub(lambda m: m[0][:-1], text)

    def write(self, turns: list[dict]) -> tuple[str, list[dict]]:
        """The text of a conversation, and start and length (in characters) of
        every stretch to train on."""
        pieces, loss, at = [], [], 0
        for turn in turns:
            head, body = self.begin + self.escape(turn["role"]) + self.middle, self.escape(turn["text"])
            if turn["role"] in self.trained:
                loss.append({"start": at + len(head), "length": len(body)})
            pieces += [head, body, self.end]
            at += len(head) + len(body) + len(self.end)
        return "".join(pieces), loss

    def read(self, text: str) -> Iterator[dict]:
        """The turns of a written conversation."""
        for turn in text.split(self.end)[:-1]:
            role, body = turn.removeprefix(self.begin).split(self.middle)
            yield {"role": self.unescape(role), "text": self.unescape(body)}


_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
_LOSS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
#: Conversations that a task holds as Python objects at a time.
ROWS = 200


def _pieces(batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            yield batch.slice(start, ROWS)


def format_chats(records: DataFrame, id_col: str = "id", record_col: str = "record", layouts: tuple[Layout, ...] = LAYOUTS,
                 template: Template = Template()) -> DataFrame:
    """id, layout, text and loss (start and length of the stretches to train
    on, in characters) of every record; see ``canonical_turns``.  Without turns
    the text is empty."""
    def write(batches):
        for batch in _pieces(batches):
            done = [template.write(turns) for turns in batch.column("turns").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("layout"), pa.array([text for text, _ in done], pa.string()),
                 pa.array([loss for _, loss in done], _LOSS)], ["id", "layout", "text", "loss"])

    turns = canonical_turns(records, id_col, record_col, layouts)
    kind = turns.schema["id"].dataType.simpleString()
    return turns.mapInArrow(write, f"id {kind}, layout string, text string, loss array<struct<start: long, length: long>>")


def read_chats(chats: DataFrame, template: Template = Template()) -> DataFrame:
    """id, turns, loss_text, the original text under the loss mask, and n_chars,
    the length of the formatted text, of every formatted conversation."""
    def read(batches):
        for batch in _pieces(batches):
            texts, masks = batch.column("text").to_pylist(), batch.column("loss").to_pylist()
            under = ["".join(template.unescape(text[x["start"] : x["start"] + x["length"]]) for x in mask)
                     for text, mask in zip(texts, masks, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([list(template.read(text)) for text in texts], _TURNS), pa.array(under, pa.string()),
                 pa.array(list(map(len, texts)), pa.int64())], ["id", "turns", "loss_text", "n_chars"])

    kind = chats.schema["id"].dataType.simpleString()
    return chats.select("id", "text", "loss").mapInArrow(read, f"id {kind}, turns {TURNS}, loss_text string, n_chars long")


def gathered_turns(rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """id and turns of conversations that come with a row for each turn.

    Turns without a number come last; equal numbers are ordered by role and
    text; repeated rows stay.  One conversation has to fit in a task.
    """
    turn, role, text = (F.col(f"`{c}`") for c in (turn_col, role_col, text_col))
    row = F.struct(turn.isNull().alias("last"), turn.alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                   F.coalesce(text, F.lit("")).alias("text"))
    turns = F.transform(F.sort_array("rows"), lambda r: F.struct(r["role"].alias("role"), r["text"].alias("text")))
    return rows.groupBy(F.col(f"`{id_col}`").alias("id")).agg(F.collect_list(row).alias("rows")).select("id", turns.alias("turns"))


def chat_digests(chats: DataFrame) -> DataFrame:
    """Turns, trained text and size of every formatted conversation, as read
    back from its text."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_chats(chats).select(
        F.col("id").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.col("n_chars").alias("formatted_chars"))
