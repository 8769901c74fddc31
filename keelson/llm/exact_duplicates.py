"""Exact duplicates through a cuckoo-filter index of text digests.

The index is cut by digest into shards, one for each shuffle partition. A shard
is a cuckoo filter in front of buckets that hold the stored digests. A digest
that the filter has not seen is new without any look at stored content; a hit is
checked against the bucket it points to. When an insertion finds no free place,
the filter is rebuilt at twice the size from the stored digests.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.words import SPACES
from keelson.sources.sinks import write_new_table

DIGEST_BYTES = 32
SLOTS = 4
MAX_MOVES = 200


class CuckooIndex:
    """Live digests with a value each; digests are uniformly random bytes.

    ``slots`` holds one-byte-pair fingerprints, SLOTS to a bucket, zero being
    free; ``stored`` holds the (digest, value) pair behind each slot.
    """

    def __init__(self, buckets: int = 1024):
        self._reset(buckets)

    def __len__(self) -> int:
        return self.size

    def _reset(self, buckets: int) -> None:
        self.buckets = buckets  # a power of two
        self.size = 0
        self.slots = [0] * (buckets * SLOTS)
        self.stored: list = [None] * (buckets * SLOTS)

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        """Fingerprint and the two buckets of a digest."""
        mark = int.from_bytes(digest[8:10], "little") or 1
        first = int.from_bytes(digest[10:18], "little") & (self.buckets - 1)
        return mark, first, self._other(first, mark)

    def _other(self, bucket: int, mark: int) -> int:
        return (bucket ^ (mark * 0x5BD1E995)) & (self.buckets - 1)

    def find(self, digest: bytes) -> int | None:
        """Slot of a live digest; a fingerprint hit is checked against the digest."""
        mark, first, second = self._places(digest)
        for bucket in (first, second):
            for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
                if self.slots[slot] == mark and self.stored[slot][0] == digest:
                    return slot
        return None

    def insert(self, digest: bytes, value) -> None:
        """Add a digest that is not live; grow when there is no place for it."""
        mark, first, second = self._places(digest)
        entry, bucket = (digest, value), first
        for choice in (first, second):
            if 0 in self.slots[choice * SLOTS:choice * SLOTS + SLOTS]:
                bucket = choice
                break
        for move in range(MAX_MOVES):
            start = bucket * SLOTS
            for slot in range(start, start + SLOTS):
                if not self.slots[slot]:
                    self.slots[slot], self.stored[slot] = mark, entry
                    self.size += 1
                    return
            slot = start + move % SLOTS
            self.slots[slot], mark = mark, self.slots[slot]
            self.stored[slot], entry = entry, self.stored[slot]
            bucket = self._other(bucket, mark)
        live = [*self.items(), entry]
        self._reset(2 * self.buckets)
        for kept in live:
            self.insert(*kept)

    def delete(self, digest: bytes) -> bool:
        """Remove a digest; False if it is not live."""
        slot = self.find(digest)
        if slot is None:
            return False
        self.slots[slot], self.stored[slot] = 0, None
        self.size -= 1
        return True

    def items(self) -> Iterator[tuple]:
        """All live (digest, value) pairs."""
        return (entry for entry in self.stored if entry is not None)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests = [hashlib.sha256((t or b"").translate(None, SPACES)).digest()
                   for t in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("n_points"), pa.array(digests, pa.binary())],
            names=["doc_id", "n_points", "digest"])


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, n_points, digest)`` of each text: its code points, and the
    SHA-256 of its UTF-8 bytes without ASCII white space. Null counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.length(text).cast("long").alias("n_points"),
                       text.cast("binary").alias("text")) \
        .mapInArrow(_digests, "doc_id long, n_points long, digest binary")


def _better(a: tuple, b: tuple) -> tuple:
    """Of two (n_points, doc_id), the one that stays: longest, then smallest id."""
    def order(x: tuple) -> tuple:
        return -x[0], x[1] is None, x[1] or 0
    return min(a, b, key=order)


def _table(index: CuckooIndex) -> Iterator[pa.RecordBatch]:
    rows = [(d, *v) for d, v in index.items()]
    for start in range(0, len(rows), 10_000):
        digest, points, ids, copies = zip(*rows[start:start + 10_000])
        yield pa.RecordBatch.from_arrays(
            [pa.array(digest, pa.binary()), pa.array(ids, pa.int64()), pa.array(points, pa.int64()),
             pa.array(copies, pa.int64())], names=["digest", "keep_id", "n_points", "copies"])


def _insert_rows(index: CuckooIndex, batch: pa.RecordBatch) -> None:
    for digest, doc, points, copies in zip(*(batch.column(c).to_pylist() for c in (
            "digest", "keep_id", "n_points", "copies"))):
        slot = index.find(digest)
        if copies < 0:
            if slot is not None:
                left = index.stored[slot][1][2] + copies
                value = (*index.stored[slot][1][:2], left)
                index.delete(digest)
                if left > 0:
                    index.insert(digest, value)
        elif slot is None:
            index.insert(digest, (points, doc, copies))
        else:
            old = index.stored[slot][1]
            index.stored[slot] = (digest, (*_better(old[:2], (points, doc)), old[2] + copies))


def _combined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum up the copies that one task reads, so that a text with very many
    copies sends one row for each so many rows read, not one for each copy."""
    index = CuckooIndex()
    for batch in batches:
        _insert_rows(index, batch)
        if len(index) >= 100_000:
            yield from _table(index)
            index = CuckooIndex()
    yield from _table(index)


def _shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply one shard's changes: insertions first, then deletions."""
    index = CuckooIndex()
    for batch in batches:
        _insert_rows(index, batch)
    yield from _table(index)


_INDEX = "digest binary, keep_id long, n_points long, copies long"


def live_digests(inserted: DataFrame, index: DataFrame | None = None,
                 deleted: DataFrame | None = None) -> DataFrame:
    """The index after a change: ``(digest, keep_id, n_points, copies)`` for each live digest.

    ``inserted`` and ``deleted`` are text digests; ``index`` is an earlier
    result. A deletion takes one copy away, and a digest goes with its last
    copy; deletions of digests that are not live do nothing. The row that
    ``keep_id`` names is that of the digest's insertions, deleted or not.
    """
    def rows(digests: DataFrame, copies: int) -> DataFrame:
        return digests.select("digest", F.col("doc_id").alias("keep_id"), "n_points",
                              F.lit(copies).cast("long").alias("copies"))

    changes = rows(inserted, 1).mapInArrow(_combined, _INDEX)
    if index is not None:
        changes = changes.unionByName(index.select("digest", "keep_id", "n_points", "copies"))
    if deleted is None:
        return changes.repartition("digest").mapInArrow(_shard, _INDEX)
    gone = rows(deleted, 1).groupBy("digest").agg(
        F.first("keep_id").alias("keep_id"), F.first("n_points").alias("n_points"),
        (-F.sum("copies")).alias("copies"))
    return changes.unionByName(gone).repartition("digest") \
        .sortWithinPartitions(F.col("copies") < 0).mapInArrow(_shard, _INDEX)


def exact_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Group documents whose texts are equal when ASCII white space is removed.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept,
    text_sha256``. Of equal texts the one with the most code points stays, then
    the smallest id. Null texts count as empty and equal one another. Rows that
    repeat an id and text each count, and are kept or dropped alike.
    """
    digests = write_new_table(spark, text_digests(docs, id_col, text_col), "text-digests")
    groups = write_new_table(spark, live_digests(digests), "live-digests")
    return digests.select("doc_id", "digest").join(groups.select("digest", "keep_id", "copies"), "digest").select(
        "doc_id", "keep_id", F.col("copies").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
