"""Byte-pair encoding and decoding with a tokenization automaton.

The automaton's arcs are labelled with tokens, and it accepts exactly the token
sequences that the merges produce. Each merge changes it, in order: ``a b -> ab``

* takes the arc ``b`` away from the state that ``a`` leads to, since the two
  can no longer stand side by side, and
* adds an arc ``ab`` wherever ``a`` may stand, leading to the state that ``b``
  led to at that time.

Arcs are not all written out, as there is one for most pairs of tokens. Whether a
token may follow another is worked out from the merges that made both when it is first
asked, and remembered. A word has one accepted path. The new words of many texts are
taken through the automaton together, by tables (:mod:`keelson.llm.token_tables`); a
very long word is taken alone, by trying the longest token first and stepping back where
none fits. Decoding emits the labels of the arcs.
"""

from __future__ import annotations

import functools
import itertools
import json
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keelson.llm.token_tables import LONGEST_WORD, WordTables
from keelson.llm.words import text_slices

#: Words whose tokens, and token pairs whose arcs, are remembered by a worker.
REMEMBERED_WORDS = 150_000
REMEMBERED_ARCS = 120_000
#: Words and chunks that are looked up, and encoded where new, at a time.
CHUNKS_AT_ONCE = 200_000
#: Characters beyond Latin letters, and separators on which Python splits but tokenizers don't.
_NOT_PLAIN = re.compile("[^\0-\x1b\x20-\u024f]")


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Automaton:
    """Token automaton of a vocabulary and its ordered merges."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], suffix: str = ""):
        self.vocab, self.suffix = vocab, suffix
        self.longest = max((len(t.removesuffix(suffix)) for t in vocab), default=1)
        #: Arcs taken away: for each token, the tokens that may no longer follow
        #: it and the order of the merge that took them.
        self.removed: dict[int, dict[int, int]] = {}
        #: For each token the merge that made it: order, left and right token.
        self.made: dict[int, tuple[int, int, int]] = {}
        for order, (left, right) in enumerate(merges):
            a, b = vocab[left], vocab[right]
            self.removed.setdefault(a, {}).setdefault(b, order)
            self.made[vocab[left + right]] = (order, a, b)
        self.arcs: dict[tuple[int, int], bool] = {}

    def _inherited(self, token: int, side: int) -> list[tuple[int, int]]:
        """The token, its part on one side (1 left, 2 right), that part's part and so
        on, each with the first merge from which on the token no longer follows it."""
        until = len(self.made)
        chain = [(token, until)]
        while made := self.made.get(token):
            token, until = made[side], min(until, made[0])
            chain.append((token, until))
        return chain

    def _may_follow(self, before: int, after: int) -> bool:
        """Whether the state that ``before`` leads to has an arc ``after``.

        The state has the removals that its right part had when the token was
        made; the arc was added where its left part had one.
        """
        arcs = self._inherited(after, 1)
        for left, until in self._inherited(before, 2):
            if gone := self.removed.get(left):
                for right, made in arcs:
                    order = gone.get(right)
                    # A merge takes an arc away before it adds its own.
                    if order is not None and order < until and order <= made:
                        return False
        return True

    def _arc(self, before: int, after: int) -> bool:
        arc = (before, after)
        known = self.arcs.get(arc)
        if known is None:
            if len(self.arcs) >= REMEMBERED_ARCS:
                self.arcs.clear()
            known = self.arcs[arc] = self._may_follow(before, after)
        return known

    def encode(self, word: str) -> list[int]:
        """Tokens of one word, given in the vocabulary's letters.

        Takes the longest arc that may follow and steps back where none does. A
        place that was left so is on no accepted path, since a prefix has only
        one; each place is therefore left at most once.
        """
        size, vocab = len(word), self.vocab
        path: list[tuple[int, int]] = []  # token and where it starts
        left: set[int] = set()
        place, end = 0, min(size, self.longest)
        while place < size:
            while end > place:
                token = vocab.get(word[place:end] if end < size else word[place:] + self.suffix)
                if token is not None and end not in left and (not path or self._arc(path[-1][0], token)):
                    path.append((token, place))
                    place, end = end, min(size, end + self.longest)
                    break
                end -= 1
            else:
                if not path:
                    raise ValueError("a letter of the word is not in the vocabulary")
                left.add(place)
                end = place - 1
                place = path.pop()[1]
        return [token for token, _ in path]


class TextEncoder:
    """Encode whole texts as a tokenizer file describes."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model = spec["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = Automaton(model["vocab"], merges, model.get("end_of_word_suffix") or "")
        library = Tokenizer.from_file(path)
        self.normalizer, self.splitter = library.normalizer, library.pre_tokenizer
        #: Latin text without combining marks is in normal form already, and the
        #: split drops white space, so folding to lower case does the same.
        self.lowers = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])] == [
            "NFC", "Replace", "Lowercase"]
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.pattern = regex.compile(split["pattern"]["Regex"])
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.parts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.letters = _byte_letters()
        self.bytes = {letter: b for b, letter in enumerate(self.letters)}
        self.tables = WordTables(model["vocab"], merges, self.automaton.suffix, self.bytes)
        #: Whether a run of letters is one word, so that it need not be split.
        self.keeps_letters = self.pattern.findall("aßéz") == ["aßéz"]
        self.forget()

    def forget(self) -> None:
        """Free what was remembered, as a worker may stay idle after its task."""
        self.words, self.chunks, self.old_words, self.old_chunks = {}, {}, {}, {}
        self.automaton.arcs.clear()

    def _learn_words(self, words: set[str]) -> None:
        """Encode words of split texts that are not remembered."""
        new = {w: w.encode() for w in self._unknown(self.words, self.old_words, words)}
        short = [w for w, raw in new.items() if len(raw) <= LONGEST_WORD]
        if short:
            self.words.update(zip(short, self.tables.encode([new[w] for w in short])))
        for word, raw in new.items():
            if self.words.get(word) is None:
                tokens = self.automaton.encode("".join(map(self.letters.__getitem__, raw)))
                self.words[word] = np.array(tokens, np.int32).tobytes()

    def _learn_chunks(self, chunks: set[str]) -> None:
        """Encode runs of lower-case Latin text without white space that are not remembered."""
        new = self._unknown(self.chunks, self.old_chunks, chunks)
        whole = {c for c in new if self.keeps_letters and c.isalpha()}
        split = {c: self.pattern.findall(c) for c in new - whole}
        self._learn_words(whole.union(*split.values()))
        known = self.words.__getitem__
        self.chunks.update(zip(whole, map(known, whole)))
        self.chunks.update((c, b"".join(map(known, words))) for c, words in split.items())

    @staticmethod
    def _unknown(known: dict[str, bytes], old: dict[str, bytes], keys: set[str]) -> set[str]:
        """Keys that are not remembered; those of the older memory are taken over."""
        new = keys.difference(known)
        kept = new.intersection(old)
        known.update(zip(kept, map(old.__getitem__, kept)))
        return new - kept

    def _split(self, text: str) -> Iterator[tuple[bool, list[str]]]:
        """Stretches of a text's chunks (true) or words (false); a special token stands alone."""
        for part in self.parts.split(text) if self.parts and "<" in text else (text,):
            if part in self.special:
                yield False, [part]
                continue
            plain = self.lowers and not _NOT_PLAIN.search(part)
            if plain:
                pieces = part.lower().split()
            else:  # leave normal forms and the classes of characters to the library
                words = self.splitter.pre_tokenize_str(self.normalizer.normalize_str(part))
                pieces = [bytes(map(self.bytes.__getitem__, w)).decode() for w, _ in words]
            for start in range(0, len(pieces), CHUNKS_AT_ONCE):
                yield plain, pieces[start:start + CHUNKS_AT_ONCE]

    def encode(self, texts: Iterable[str]) -> list[np.ndarray]:
        """Token ids of each text; a special token's text becomes that token."""
        found: list[list[bytes]] = []
        held: list[tuple[list[bytes], bool, list[str]]] = []
        size = 0
        for text in texts:
            found.append([])
            for plain, pieces in self._split(text):
                held.append((found[-1], plain, pieces))
                size += len(pieces)
                if size >= CHUNKS_AT_ONCE:
                    self._look_up(held)
                    held, size = [], 0
        self._look_up(held)
        return [np.frombuffer(b"".join(ids), np.int32) for ids in found]

    def _look_up(self, held: list[tuple[list[bytes], bool, list[str]]]) -> None:
        """Add the ids of each stretch to its text."""
        if len(self.words) + len(self.chunks) > REMEMBERED_WORDS:  # what is not used again goes next time
            self.old_words, self.old_chunks, self.words, self.chunks = self.words, self.chunks, {}, {}
        self.words.update((t, np.int32(i).tobytes()) for t, i in self.special.items())
        self._learn_chunks(set(itertools.chain.from_iterable(p for _, plain, p in held if plain)))
        self._learn_words(set(itertools.chain.from_iterable(p for _, plain, p in held if not plain)))
        for ids, plain, pieces in held:
            ids.append(b"".join(map((self.chunks if plain else self.words).__getitem__, pieces)))


class TokenLabels:
    """The text of every token of a tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        labels = {i: t for t, i in spec["model"]["vocab"].items()} | {
            t["id"]: t["content"] for t in spec["added_tokens"]}
        self.labels = pa.array([labels.get(i) for i in range(max(labels) + 1)], pa.string())

    def decode(self, ids: pa.Array) -> pa.Array:
        """Text of each list of ids: the labels of its arcs, joined by spaces."""
        labels = self.labels.take(ids.flatten())
        sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), labels), " ")


@functools.cache
def _shipped(kind: type, name: str) -> TextEncoder | TokenLabels:
    """What a worker needs of a tokenizer file that was sent with the job."""
    return kind(SparkFiles.get(name))


def _ship(spark: SparkSession, path: str) -> str:
    """Send the tokenizer file to all executors, late ones included."""
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rpartition("/")[2]


def _encoding(name: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _shipped(TextEncoder, name)
        for batch in text_slices(batches, "text"):
            ids = encoder.encode(t or "" for t in batch.column("text").to_pylist())
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), lists], names=["doc_id", "ids"])
        encoder.forget()
    return encode


def _decoding(name: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = _shipped(TokenLabels, name)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("ids"), labels.decode(part.column("ids"))],
                    names=["doc_id", "ids", "text"])
    return decode


def encode_texts(spark: SparkSession, docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``(doc_id, ids)``: the token ids of each whole text; null counts as empty.

    ``tokenizer_file`` is a byte-level BPE tokenizer in the JSON format of the
    tokenizers library; texts are normalised and split as it says, without
    truncation, padding or added special tokens.
    """
    name = _ship(spark, tokenizer_file)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(_encoding(name), "doc_id long, ids array<int>")


def decode_ids(spark: SparkSession, encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """``(doc_id, ids, text)``: the text that each list of ids stands for."""
    name = _ship(spark, tokenizer_file)
    return encoded.select("doc_id", "ids").mapInArrow(
        _decoding(name), "doc_id long, ids array<int>, text string")


def encode_and_decode(spark: SparkSession, docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """``(doc_id, ids, text)``: the token ids of each whole text and the text they stand for.

    The same as ``decode_ids`` after ``encode_texts``, but a task needs one Python
    process instead of two, and the ids do not pass through Spark in between.
    """
    name = _ship(spark, tokenizer_file)
    encode, decode = _encoding(name), _decoding(name)
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")) \
        .mapInArrow(lambda batches: decode(encode(batches)), "doc_id long, ids array<int>, text string")
