"""Format chat records of many layouts for training.

Data sets keep conversations in different JSON layouts: a prompt and a response, an
instruction with its input and output, or a list of messages. The paths of a record's
fields, hashed, are its fingerprint, which selects the mapping that turns the record into
turns of role and text. Mappings only state where things are (``LAYOUTS``); fields that
no mapping names do not count.

Formatted text marks each turn. Where a role or text holds one of the marks itself, or
another control string, an invisible character after its first character keeps it from
acting as one; reading the text back takes the character out again.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
#: Strings that act as marks in this or in other common templates.
CONTROLS = (TURN, SAYS, END, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|endoftext|>",
            "<|im_start|>", "<|im_end|>")
#: An invisible character (word joiner) that takes a control string apart.
BREAK = "\u2060"
_FIRST = "[<\\[]"
_REST = "(?:" + "|".join(re.escape(c[1:]) for c in CONTROLS) + ")"


@dataclass(frozen=True)
class Fields:
    """A layout with a field for each part of the conversation.

    ``turns`` lists role and paths; the texts of several paths are joined by a blank
    line. Records may lack the ``optional`` paths.
    """
    turns: tuple[tuple[str, tuple[str, ...]], ...]
    optional: tuple[str, ...] = ()

    def paths(self) -> list[str]:
        return [p for _, paths in self.turns for p in paths]

    def read(self, record: Column) -> Column:
        def text(path: str) -> Column:
            found = F.try_variant_get(record, "$." + path, "string")
            return F.nullif(found, F.lit("")) if path in self.optional else found

        def turn(role: str, paths: tuple[str, ...]) -> Column:
            texts = [text(p) for p in paths]
            said = F.struct(F.lit(role).alias("role"), F.concat_ws("\n\n", *texts).alias("text"))
            return F.when(F.coalesce(*texts).isNotNull(), said) if set(paths) <= set(self.optional) else said

        return F.filter(F.array(*itertools.starmap(turn, self.turns)), lambda t: t.isNotNull())


@dataclass(frozen=True)
class Messages:
    """A layout with a list of messages, each an object with a role and a text."""
    messages: str
    role: str
    text: str
    roles: tuple[tuple[str, str], ...] = ()  # other names of roles

    @property
    def optional(self) -> tuple[str, ...]:  # an empty list shows no fields
        return tuple(self.paths()[1:])

    def paths(self) -> list[str]:
        return [self.messages, f"{self.messages}[0].{self.role}", f"{self.messages}[0].{self.text}"]

    def read(self, record: Column) -> Column:
        listed = F.try_variant_get(record, "$." + self.messages, f"array<struct<`{self.role}`: string, `{self.text}`: string>>")

        def turn(message: Column) -> Column:
            role = F.coalesce(message[self.role], F.lit(""))
            for other, name in self.roles:
                role = F.when(message[self.role] == other, name).otherwise(role)
            return F.struct(role.alias("role"), F.coalesce(message[self.text], F.lit("")).alias("text"))

        return F.transform(listed, turn)


LAYOUTS: dict[str, Fields | Messages] = {
    "messages": Messages("messages", "role", "content"),
    "dialogue": Messages("conversations", "from", "value", (("human", "user"), ("gpt", "assistant"))),
    "instruction": Fields((("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))),
                          ("system", "input")),
    "prompt": Fields((("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))), ("system",)),
    "completion": Fields((("user", ("prompt",)), ("assistant", ("completion",)))),
    "question": Fields((("user", ("question",)), ("assistant", ("answer",)))),
}


def _has(record: Column, path: str) -> Column:
    """Whether a record has a path, be its value null or not."""
    return F.try_variant_get(record, "$." + path, "variant").isNotNull()


def _fingerprints(layout: Fields | Messages) -> list[str]:
    """Fingerprints of all records that a layout describes."""
    needed = [p for p in layout.paths() if p not in layout.optional]
    sets = itertools.chain.from_iterable(
        itertools.combinations(layout.optional, n) for n in range(len(layout.optional) + 1))
    return [hashlib.md5("\n".join(sorted([*needed, *some])).encode()).hexdigest() for some in sets]


def fingerprint(record: Column, layouts: dict[str, Fields | Messages] = LAYOUTS) -> Column:
    """Hash of those field paths of a VARIANT record that the layouts name."""
    known = sorted({p for layout in layouts.values() for p in layout.paths()})
    return F.md5(F.concat_ws("\n", *(F.when(_has(record, p), p) for p in known)).cast("binary"))


def canonical_turns(records: DataFrame, record_col: str = "record",
                    layouts: dict[str, Fields | Messages] = LAYOUTS) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` to JSON records of any known layout.

    Records that are no JSON, and those whose fields match no layout, keep a null
    layout and null turns, so that nothing is lost silently; counting them by
    fingerprint shows which mapping is missing. Missing texts and roles are empty.
    """
    owner: dict[str, str] = {}
    for name, layout in layouts.items():
        for key in _fingerprints(layout):
            if owner.setdefault(key, name) != name:
                raise ValueError(f"layouts {owner[key]} and {name} describe the same fields")
    parsed = records.withColumn("_record", F.try_parse_json(record_col))
    marked = parsed.withColumn("fingerprint", fingerprint(F.col("_record"), layouts))
    named = marked.withColumn("layout", F.coalesce(*(
        F.when(F.col("fingerprint").isin([k for k, n in owner.items() if n == name]), name) for name in layouts)))
    turns = F.coalesce(*(F.when(F.col("layout") == name, layout.read(F.col("_record"))) for name, layout in layouts.items()))
    return named.withColumn("turns", turns).drop("_record")


def escape(text: Column) -> Column:
    """Keep control strings in a text from acting as such."""
    return F.regexp_replace(text, f"({_FIRST})({BREAK}*{_REST})", f"$1{BREAK}$2")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, f"({_FIRST}){BREAK}({BREAK}*{_REST})", "$1$2")


def format_turns(turns: Column, learned: Sequence[str] = ("assistant",)) -> Column:
    """Turns as parts of the formatted text: ``array<struct<text, learn>>``.

    The parts joined are the text to train on. ``learn`` is the loss mask: it is true
    for the texts of the learned roles, and false for marks, role names and other texts.
    """
    def parts(turn: Column) -> Column:
        def part(text: Column, learn: Column) -> Column:
            return F.struct(text.alias("text"), learn.alias("learn"))
        return F.array(part(F.concat(F.lit(TURN), escape(turn["role"]), F.lit(SAYS)), F.lit(False)),
                       part(escape(turn["text"]), turn["role"].isin(list(learned))), part(F.lit(END), F.lit(False)))
    return F.flatten(F.transform(turns, parts))


def formatted_text(parts: Column) -> Column:
    """The whole text of formatted parts."""
    return F.array_join(F.transform(parts, lambda p: p["text"]), "")


def learned_texts(parts: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(F.filter(parts, lambda p: p["learn"]), lambda p: unescape(p["text"]))


def read_turns(text: Column) -> Column:
    """Role and text of each turn of a formatted text."""
    def turn(marked: Column) -> Column:
        halves = F.split(marked, re.escape(SAYS), 2)
        return F.struct(unescape(F.substr(halves[0], F.lit(len(TURN) + 1))).alias("role"), unescape(halves[1]).alias("text"))
    ended = F.split(text, re.escape(END), -1)
    return F.transform(F.slice(ended, F.lit(1), F.size(ended) - 1), turn)
