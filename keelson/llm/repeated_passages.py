"""Remove passages that occur more than once anywhere in the corpus.

A window is a fixed number of consecutive words. A word is removed when a window
that covers it starts in at least one other place too. Comparing every window
would move many times the corpus, so windows are found through anchors: shorter
runs of words that start where the place modulo 21 is in a difference cover. For
any two places some offset below 21 puts both on the cover, so two equal windows
share an anchor at the same distance from their starts. Only windows around an
anchor that occurs elsewhere are then extended to full length and compared.

Documents are dealt into chunks. A chunk sends each distinct hash once, as part
of one array for each range of hashes, and gets one bit for each back. A passage
that very many documents share is thus one hash for each chunk.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.words import text_buffer, window_hashes, word_hashes

WINDOW_WORDS = 35
PERIOD = 21
#: Every difference modulo 21 is one of two of these.
COVER = (0, 1, 4, 14, 16)
CHUNK_BYTES = 8 << 20

_KEYS = "chunk long, shard long, keys binary"
_FLAGS = "chunk long, shard long, step int, flags binary"


class _Chunk:
    """Words of one chunk's documents, in an order that does not depend on the shuffle."""

    def __init__(self, table: pa.Table, window: int):
        self.table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.words, self.starts = word_hashes(self.table["text"])
        self.window = window
        sizes = np.diff(self.starts)
        self.place = np.arange(len(self.words)) - np.repeat(self.starts[:-1], sizes)
        self.left = np.repeat(sizes, sizes) - self.place

    def anchors(self) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of the anchors."""
        size = self.window - PERIOD + 1
        at = np.flatnonzero(np.isin(np.arange(PERIOD), COVER)[self.place % PERIOD] & (self.left >= size))
        return at, window_hashes(self.words, size)[at] if len(at) else np.empty(0, np.uint64)

    def windows(self, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of the full windows that hold one of the given anchors."""
        change = np.zeros(len(self.words) + 1, np.int64)
        np.add.at(change, anchors - np.minimum(self.place[anchors], PERIOD - 1), 1)
        np.add.at(change, anchors + 1, -1)
        at = np.flatnonzero((np.cumsum(change[:-1]) > 0) & (self.left >= self.window))
        return at, window_hashes(self.words, self.window)[at] if len(at) else np.empty(0, np.uint64)


def _send(chunk: int, hashes: np.ndarray, shards: int) -> pa.Table:
    """The chunk's distinct hashes, cut into equal ranges of values."""
    distinct = np.unique(hashes)
    shard = ((distinct >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)
    names, first = np.unique(shard, return_index=True)
    parts = [part.tobytes() for part in np.split(distinct, first[1:])] if len(distinct) else []
    return pa.table({"chunk": np.full(len(names), chunk, np.int64), "shard": names,
                     "keys": pa.array(parts, pa.binary())})


def _repeated(hashes: np.ndarray, flags: pa.Table, step: int) -> np.ndarray:
    """Which hashes occur elsewhere in the chunk or, by the flags received, in others."""
    if not len(hashes):
        return np.zeros(0, bool)
    distinct, index, count = np.unique(hashes, return_inverse=True, return_counts=True)
    own = flags.filter(pc.equal(flags["step"], step)).sort_by("shard")
    elsewhere = np.frombuffer(b"".join(own["flags"].to_pylist()), np.uint8).astype(bool)
    if len(elsewhere) != len(distinct):
        raise ValueError("documents changed while repeated passages were looked up")
    return ((count > 1) | elsewhere)[index]


def _answer(step: int) -> Callable[[pa.Table], pa.Table]:
    """Tell each chunk which hashes of a range other chunks have too."""
    def answer(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
        hashes = np.concatenate(parts)
        order = np.argsort(hashes, kind="stable")
        same = hashes[order][1:] == hashes[order][:-1]
        found = np.zeros(len(hashes), np.uint8)
        found[order] = np.concatenate([[False], same]) | np.concatenate([same, [False]])
        flags = [f.tobytes() for f in np.split(found, np.cumsum([len(p) for p in parts])[:-1])]
        return pa.table({"chunk": table["chunk"], "shard": table["shard"],
                         "step": np.full(len(parts), step, np.int32), "flags": pa.array(flags, pa.binary())})
    return answer


def _kept(table: pa.Table, flags: pa.Table, window: int) -> pa.Table:
    """Each document without the words that repeated windows cover."""
    chunk = _Chunk(table, window)
    at, hashes = chunk.anchors()
    at, hashes = chunk.windows(at[_repeated(hashes, flags, 0)])
    at = at[_repeated(hashes, flags, 1)]
    change = np.zeros(len(chunk.words) + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + window, -1)
    kept = np.cumsum(change[:-1]) == 0
    data, offsets = text_buffer(chunk.table["text"])
    texts, removed = [], []
    for i in range(chunk.table.num_rows):
        words = data[offsets[i]:offsets[i + 1]].tobytes().split()
        stay = kept[chunk.starts[i]:chunk.starts[i + 1]]
        removed.append(len(words) - int(stay.sum()))
        texts.append(b" ".join(words if stay.all() else [words[k] for k in np.flatnonzero(stay).tolist()]))
    return pa.table({"doc_id": chunk.table["doc_id"], "n_words": np.diff(chunk.starts).astype(np.int64),
                     "n_removed": pa.array(removed, pa.int64()), "text": pa.array(texts, pa.binary()).cast(pa.string())})


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, window: int = WINDOW_WORDS,
                             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove every word covered by a window of words that also starts elsewhere.

    Returns one row per input row: ``doc_id, n_words, n_removed, text``, the
    text being the kept words joined by one space. All copies of a passage go,
    within a document too; windows are judged on the input. Null and empty
    texts have no words. Rows that repeat an id are judged as separate
    documents. ``window`` is 22 words at least.
    """
    if window <= PERIOD:
        raise ValueError(f"a window has more than {PERIOD} words")
    text = F.coalesce(F.col(text_col), F.lit(""))
    total = docs.select(F.sum(F.octet_length(text))).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // CHUNK_BYTES))
    dealt = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"),
                        F.pmod(F.xxhash64(id_col), F.lit(parts)).alias("chunk"))

    def anchor_keys(key: tuple, table: pa.Table) -> pa.Table:
        return _send(key[0].as_py(), _Chunk(table, window).anchors()[1], parts)

    def window_keys(key: tuple, table: pa.Table, flags: pa.Table) -> pa.Table:
        chunk = _Chunk(table, window)
        at, hashes = chunk.anchors()
        return _send(key[0].as_py(), chunk.windows(at[_repeated(hashes, flags, 0)])[1], parts)

    chunks = dealt.groupBy("chunk")
    anchors = chunks.applyInArrow(anchor_keys, _KEYS).groupBy("shard").applyInArrow(_answer(0), _FLAGS)
    windows = chunks.cogroup(anchors.groupBy("chunk")).applyInArrow(window_keys, _KEYS) \
        .groupBy("shard").applyInArrow(_answer(1), _FLAGS)
    return chunks.cogroup(anchors.unionByName(windows).groupBy("chunk")).applyInArrow(
        lambda table, flags: _kept(table, flags, window), "doc_id long, n_words long, n_removed long, text string")
