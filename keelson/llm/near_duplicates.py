"""Near-duplicate documents by word shingles.

Two documents are linked when the Jaccard similarity of their shingle sets
reaches a threshold. The search has three steps:

1. One pass over the texts reduces each document to MinHash samples. Rows of
   samples form band keys, and all samples are folded into an odd sketch: a
   bitmap in which every sample flips one bit. The bits in which two sketches
   differ tell how many samples differ, and so how similar the sets are.
2. Documents that share a band key are compared by their sketches, one exclusive
   or and bit count for each pair, and grouped where they may be similar enough.
3. Within each such group the full shingle sets are compared exactly.

Documents with equal sets are handled once. A band key or a group with very
many documents is cut into tiles, and each pair of tiles is a task's work; a
task returns at most one link for each document, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.llm.words import mix, text_slices, window_hashes, word_hashes
from keelson.operators.components import connected_components
from keelson.sources.sinks import write_new_table

SHINGLE_WORDS = 5
BANDS, ROWS = 32, 5
SKETCH_BITS = 512
#: The sketch estimate is off by about 0.04; pairs down to so far below the
#: threshold are compared exactly, so that sketches lose next to no similar pair.
MARGIN = 0.25
#: Upper bounds of a tile. Below them a group of n documents is cut into about
#: the square root of n tiles over 8 (bands) or 3 (full sets), so that a large
#: group spreads over many tasks while its rows are copied few times.
TILE_DOCUMENTS = 2048
TILE_SHINGLES = 300_000
TILE_SETS = 1024

_SEEDS = mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64))
_FACTORS = (_SEEDS[::2] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (_SEEDS[1::2] >> np.uint64(32)).astype(np.uint32)

_FEATURES = "doc_id long, n_shingles long, set_key binary, bands array<long>, sketch binary"


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text.

    A-Z count as a-z. A text with fewer words than a shingle has its whole
    word sequence as its one shingle; a text without words has none.
    """
    words, starts = word_hashes(texts, lower=True)
    windows = window_hashes(words, SHINGLE_WORDS)
    sets = []
    for start, end in zip(starts[:-1], starts[1:]):
        if end - start >= SHINGLE_WORDS:
            sets.append(np.unique(windows[start:end - SHINGLE_WORDS + 1]))
        else:
            sets.append(window_hashes(words[start:end], end - start) + np.uint64(end - start)
                        if end > start else words[:0])
    return sets


def _sketches(signatures: np.ndarray) -> np.ndarray:
    """Odd sketches (bytes) of rows of MinHash samples."""
    samples = signatures.shape[1]
    bit = mix(signatures.astype(np.uint64) * np.uint64(samples)
              + np.arange(samples, dtype=np.uint64)) % np.uint64(SKETCH_BITS)
    row = np.arange(len(signatures))[:, None] * SKETCH_BITS
    flips = np.bincount((row + bit.astype(np.int64)).ravel(), minlength=len(signatures) * SKETCH_BITS)
    return np.packbits((flips & 1).astype(np.uint8).reshape(-1, SKETCH_BITS), axis=1)


def _differing_bits(similarity: float) -> float:
    """Expected differing bits of two odd sketches at a Jaccard similarity."""
    differing = BANDS * ROWS * (1 - similarity)
    return SKETCH_BITS / 2 * (1 - math.exp(-4 * differing / SKETCH_BITS))


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        sets = shingle_sets(batch.column("text"))
        sizes = np.array([len(s) for s in sets], np.int64)
        full = np.flatnonzero(sizes)
        ids = batch.column("doc_id")
        keys: list = [None] * len(sets)
        bands: list = [None] * len(sets)
        sketches: list = [None] * len(sets)
        if len(full):
            values = np.concatenate(sets)
            starts = (np.cumsum(sizes) - sizes)[full]
            sums = np.stack([np.add.reduceat(values, starts),
                             np.add.reduceat(mix(values), starts)], axis=1)
            short = (values >> np.uint64(32)).astype(np.uint32)
            signatures = np.stack([np.minimum.reduceat(short * a + b, starts)
                                   for a, b in zip(_FACTORS, _SHIFTS)], axis=1)
            rows = signatures.reshape(len(full), BANDS, ROWS).astype(np.uint64)
            band = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2]).copy()
            for i in range(ROWS):
                band = mix(band * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, i])
            for i, key, own, sketch in zip(full, sums, band.view(np.int64), _sketches(signatures)):
                keys[i], bands[i], sketches[i] = key.tobytes(), own, sketch.tobytes()
        yield pa.RecordBatch.from_arrays(
            [ids.cast(pa.int64()), pa.array(sizes), pa.array(keys, pa.binary()),
             pa.array(bands, pa.list_(pa.int64())), pa.array(sketches, pa.binary())],
            names=["doc_id", "n_shingles", "set_key", "bands", "sketch"])


def _forest(first: int, near: Callable[[int, np.ndarray], np.ndarray], count: int) -> Iterator[tuple[int, int]]:
    """Links that join all of ``count`` items that ``near`` joins, at most one each.

    ``near(item, others)`` tells which others are linked with the item. An item
    that has been reached is not compared with others reached before.
    """
    left = np.arange(first, count)
    while len(left):
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            item = queue.pop()
            hit = near(item, left)
            found = left[hit]
            left = left[~hit]
            for other in found.tolist():
                yield item, other
                queue.append(other)


def _candidate_links(limit: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Links within runs of rows of equal (band, low, high), rows being sorted so."""

    def run_links(ids: np.ndarray, sketches: np.ndarray) -> Iterator[tuple[int, int]]:
        def near(item: int, others: np.ndarray) -> np.ndarray:
            return np.bitwise_count(sketches[others] ^ sketches[item]).sum(axis=1) <= limit

        for i, j in _forest(0, near, len(ids)):
            yield int(ids[i]), int(ids[j])

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def runs(last: bool) -> Iterator[pa.RecordBatch]:
            """Handle all complete runs that are held and keep the open one."""
            table = pa.Table.from_batches(held).combine_chunks()
            key = np.stack([table[c].to_numpy() for c in ("band", "low", "high")], axis=1)
            cuts = np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1
            done = table.num_rows if last else int(cuts[-1]) if len(cuts) else 0
            ids = table["doc_id"].to_numpy()
            data = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(len(ids), -1)
            found = []
            bounds = [0, *cuts[cuts < done].tolist(), done]
            sizes = np.diff(bounds)
            twos = np.array(bounds[:-1])[sizes == 2]
            if len(twos):  # most runs are pairs
                hit = twos[np.bitwise_count(data[twos] ^ data[twos + 1]).sum(axis=1) <= limit]
                found += zip(ids[hit].tolist(), ids[hit + 1].tolist())
            for k in np.flatnonzero(sizes > 2).tolist():
                found += run_links(ids[bounds[k]:bounds[k + 1]], data[bounds[k]:bounds[k + 1]])
            held[:] = table.slice(done).to_batches()
            if found:
                pairs = np.unique(np.sort(np.array(found, np.int64), axis=1), axis=0)
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                if sum(b.num_rows for b in held) >= 2 * TILE_DOCUMENTS:
                    yield from runs(False)
        if held:
            yield from runs(True)

    return links


def _exact_links(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links between the documents of one pair of tiles by their full sets."""

    def links(table: pa.Table) -> pa.Table:
        ids = table["doc_id"].to_numpy()
        sets = shingle_sets(table["text"])
        sizes = np.array([len(s) for s in sets], np.int64)
        if len(ids) <= 16:
            def shared(item: int, others: np.ndarray) -> np.ndarray:
                own = sets[item]
                return np.array([len(np.intersect1d(own, sets[o], assume_unique=True)) for o in others])
        else:
            common = _shared_counts(sets)

            def shared(item: int, others: np.ndarray) -> np.ndarray:
                return common[item, others]

        def near(item: int, others: np.ndarray) -> np.ndarray:
            both = shared(item, others)
            return 100 * both >= percent * (sizes[item] + sizes[others] - both)

        found = [(int(ids[i]), int(ids[j])) for i, j in _forest(0, near, len(ids))]
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return links


def _shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, as products of blocks of the membership matrix."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    wanted = (count > 1)[column]  # a shingle of one document is in no intersection
    order = np.argsort(column[wanted], kind="stable")
    owner, column = owner[wanted][order], (np.cumsum(count > 1) - 1)[column[wanted]][order]
    shared = np.zeros((len(sets), len(sets)), np.int64)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        low, high = np.searchsorted(column, [start, start + width])
        members = np.zeros((len(sets), width), np.float32)
        members[owner[low:high], column[low:high] - start] = 1
        shared += (members @ members.T).astype(np.int64)
    return shared


def _tiled(rows: DataFrame, key: str) -> DataFrame:
    """Give each row to the pairs of tiles of its group: ``low <= high``.

    ``tiles`` holds the number of tiles of the row's group.
    """
    tile = F.when(F.col("tiles") == 1, 0).otherwise(F.pmod(F.xxhash64(F.lit(key), "doc_id"), F.col("tiles")))
    return rows.withColumn("tile", tile.cast("int")).withColumn(
        "with", F.explode(F.sequence(F.lit(0), (F.col("tiles") - 1).cast("int")))).withColumn(
        "low", F.least("tile", "with")).withColumn("high", F.greatest("tile", "with"))


def near_duplicates(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id",
                    text_col: str = "text", percent: int = 75) -> DataFrame:
    """Group documents whose shingle sets are at least ``percent`` % similar.

    Returns one row per input row: ``doc_id, n_shingles, component_id, kept``.
    The component is the smallest id reachable over links and that document is
    the one kept. Null and empty texts have no shingles and link with nothing.
    Rows that repeat an id are one node and get the same component; rows
    without an id are kept and link with nothing.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    features = write_new_table(spark, texts.mapInArrow(_features, _FEATURES), "shingle-features")

    # Documents with equal sets: the smallest id stands for all.
    full = features.where("doc_id is not null and set_key is not null")
    equal = write_new_table(
        spark, full.groupBy("set_key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
        .where("n > 1").select("set_key", "first"), "equal-sets")
    members = features.join(equal, "set_key", "left").select(
        "doc_id", "n_shingles", "bands", "sketch", "set_key",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id")).alias("first"))
    single = members.where("doc_id = first and set_key is not null")

    # Band keys held by several documents, with the number of tiles of each.
    keys = single.select("doc_id", F.explode("bands").alias("band"))
    busy = write_new_table(spark, keys.groupBy("band").count().where("count > 1").select(
        "band", F.greatest(F.ceil(F.col("count") / TILE_DOCUMENTS), F.ceil(F.sqrt("count") / 8)).alias("tiles")),
        "shared-bands")
    shared = _tiled(keys.join(busy, "band"), "band").select("doc_id", "band", "low", "high")
    compared = shared.join(single.select("doc_id", "sketch"), "doc_id").repartition("band", "low", "high") \
        .sortWithinPartitions("band", "low", "high", "doc_id")
    candidates = compared.mapInArrow(
        _candidate_links(_differing_bits(percent / 100 - MARGIN)), "a long, b long").distinct()
    groups = write_new_table(spark, connected_components(spark, candidates), "similar-groups")

    # Exact comparison within each group.
    sizes = groups.join(single.select(F.col("doc_id").alias("node"), "n_shingles"), "node") \
        .groupBy("component").agg(F.greatest(F.ceil(F.sum("n_shingles") / TILE_SHINGLES), F.ceil(F.count("*") / TILE_SETS),
                                      F.ceil(F.sqrt(F.count("*")) / 3)).alias("tiles"))
    sized = write_new_table(spark, sizes, "similar-group-sizes")
    inside = groups.join(sized, "component").select(F.col("node").alias("doc_id"), "component", "tiles")
    links = _tiled(texts.join(inside, "doc_id"), "group").groupBy("component", "low", "high") \
        .applyInArrow(_exact_links(percent), "a long, b long")
    found = write_new_table(spark, connected_components(spark, links), "near-duplicate-groups")

    joined = members.select("doc_id", "n_shingles", "first").join(
        found.withColumnRenamed("node", "first"), "first", "left")
    component = F.coalesce("component", "first")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.col("doc_id").eqNullSafe(component).alias("kept"))
