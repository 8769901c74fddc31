"""Phrases whose words stand together more often than by chance.

Every word opens one window: itself and the words that follow it in its piece of text, up
to the longest phrase, padded with nulls where the piece ends. Only these windows are
counted. A phrase occurs as often as windows begin with it, so a ROLLUP over the window's
columns, last one first, gives the counts of all shorter phrases.

Most windows would be unique, though few of them hold a frequent phrase. So a first pass
finds which hashes of one to four adjacent words are frequent, and a window ends where the
phrase from its start stops being so: no longer phrase from there can be frequent either.
The first pass moves two bytes for a hash, and counts them in arrays of fixed size. The
frequent ones go to the tasks as a bitmap of fixed size. Hashes that share a place in either
may let a rare phrase pass; that costs a longer window and changes no count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.llm.words import mix, text_slices, word_hashes
from keelson.sources.sinks import write_new_table

LONGEST = 5
#: Bits of the map of frequent phrases: 16 MB.
MAP_BITS = 1 << 27
#: Hashes have 32 bits. The first ten name a range, which is counted in one array; the next
#: six are sent as the number of hashes with each value, the last 16 as they are.
RANGES, _MIDDLES = 1 << 10, 1 << 6
_BLOCK_BITS = 1 << 15
#: Each language's phrases are ranked in so many parts before the best of all parts.
RANKING_PARTS = 512
_BREAKS = "[.,;:!?\\n\\x0b\\f\\r]"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_COLUMNS = [f"w{i}" for i in range(1, LONGEST + 1)]


def _piece_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """All words of the texts in a row, the text each is from, and whether the next
    word follows in the same piece."""
    pieces = pc.split_pattern_regex(pc.fill_null(texts, "").cast(pa.large_string()), _BREAKS)
    words = pc.split_pattern_regex(pieces.flatten(), "[ \\t]+")
    piece = pc.list_parent_indices(words).to_numpy()
    flat = words.flatten()
    full = pc.not_equal(flat, "")
    piece = piece[full.to_numpy(zero_copy_only=False)]
    text = pc.list_parent_indices(pieces).to_numpy()[piece]
    joined = np.zeros(len(piece), bool)
    joined[:-1] = piece[1:] == piece[:-1]
    return flat.filter(full).dictionary_encode(), text, joined


class _Slice:
    """Words of some documents in a row, and the phrases of up to four words that they open."""

    def __init__(self, batch: pa.RecordBatch):
        self.languages = batch.column("lang")
        self.words, self.text, joined = _piece_words(batch.column("text"))
        own = mix(word_hashes(self.words.dictionary)[0][self.words.indices.to_numpy()]
                  + batch.column("language").to_numpy().view(np.uint64)[self.text])
        #: For each length: the phrases' hashes, and which of them lie within one piece.
        self.phrases = [(own, np.ones(len(own), bool))]
        for lead in range(1, LONGEST - 1):
            shorter, inside = self.phrases[-1]
            self.phrases.append((mix(shorter[:-1] * np.uint64(3) + own[lead:]), inside[:-1] & joined[lead - 1:-1]))


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[_Slice]:
    for batch in text_slices(batches, "text"):
        part = _Slice(batch)
        if len(part.text):
            yield part


def _hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of the phrases of each slice, packed by range."""
    for part in _slices(batches):
        keys = np.sort(np.concatenate([(h[inside] >> np.uint64(32)).astype(np.uint32) for h, inside in part.phrases]))
        middles = np.searchsorted(keys, np.arange(RANGES * _MIDDLES + 1, dtype=np.uint64) << np.uint64(16))
        sizes, low = np.diff(middles).astype(np.uint32).reshape(RANGES, _MIDDLES), (keys & np.uint32(0xFFFF)).astype(np.uint16)
        full = np.flatnonzero(sizes.any(axis=1))
        packed = [sizes[r].tobytes() + low[middles[r * _MIDDLES]:middles[(r + 1) * _MIDDLES]].tobytes() for r in full.tolist()]
        yield pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), pa.array(packed, pa.binary())], names=["range", "packed"])


def _frequent_hashes(least: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Hashes that occur ``least`` times or more; rows are sorted by range."""
    def frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, counts = None, np.zeros(_MIDDLES << 16, np.int64)

        def found() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(counts >= least) + current * len(counts))], names=["hash"])

        for batch in batches:
            ranges = batch.column("range").to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(ranges)) + 1).tolist(), len(ranges)]
            for start, end in zip(cuts[:-1], cuts[1:]):
                if end > start:
                    if ranges[start] != current:
                        if current is not None:
                            yield found()
                        current = int(ranges[start])
                        counts[:] = 0
                    packed = batch.column("packed").slice(start, end - start).to_pylist()
                    sizes = np.concatenate([np.frombuffer(p, np.uint32, _MIDDLES) for p in packed])
                    low = np.concatenate([np.frombuffer(p, np.uint16, offset=4 * _MIDDLES) for p in packed])
                    high = np.repeat(np.tile(np.arange(_MIDDLES) << 16, len(packed)), sizes)
                    np.add.at(counts, high + low, 1)
        if current is not None:
            yield found()
    return frequent


def _windows(frequent: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def is_frequent(hashes: np.ndarray) -> np.ndarray:
        bit = (hashes >> np.uint64(32)) % np.uint64(MAP_BITS)
        bitmap = np.frombuffer(frequent.value, np.uint8)
        return (bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 != 0

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _slices(batches):
            words, inside = part.words, is_frequent(part.phrases[0][0])
            language, word = part.languages.dictionary_encode(), words.indices.to_numpy()
            columns = {"lang": pa.array(language.indices.to_numpy()[part.text]), "w1": pa.array(word, mask=~inside)}
            for k in range(1, LONGEST):  # the word that leads by k
                if k < LONGEST - 1:
                    hashes, joined = part.phrases[k]
                    inside[:-k] &= joined & is_frequent(hashes)
                    inside[-k:] = False
                else:  # both phrases that are shorter by one word
                    inside[:-1] &= inside[1:]
                    inside[-1] = False
                columns[_COLUMNS[k]] = pa.array(np.roll(word, -k), mask=~inside)
            found = pa.table(columns).group_by(list(columns), use_threads=False).aggregate([([], "count_all")]).combine_chunks()
            yield from pa.table(
                [language.dictionary.take(found["lang"])] + [words.dictionary.take(found[c]).cast(pa.string()) for c in _COLUMNS]
                + [found["count_all"]], names=["lang", *_COLUMNS, "n"]).to_batches()
    return windows


def _bitmap(spark: SparkSession, frequent: DataFrame) -> Broadcast:
    """Bitmap of the hashes, sent to all tasks."""
    bit = F.pmod(F.col("hash"), F.lit(MAP_BITS))
    blocks = frequent.groupBy(F.floor(bit / _BLOCK_BITS).alias("block")).agg(
        F.bitmap_construct_agg((bit % _BLOCK_BITS)).alias("bits"))
    whole = bytearray(MAP_BITS // 8)
    for block, bits in blocks.toLocalIterator():
        start = block * _BLOCK_BITS // 8
        whole[start:start + len(bits)] = bits
    return spark.sparkContext.broadcast(bytes(whole))


def phrase_counts(spark: SparkSession, docs: DataFrame, least: int, lang_col: str = "lang",
                  text_col: str = "text") -> DataFrame:
    """``(lang, size, phrase, n)`` for all phrases of up to five words that occur
    ``least`` times or more in a language; ``size`` 0 counts all words of the language."""
    lang = F.coalesce(F.col(lang_col), F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.xxhash64(lang).alias("language"), F.translate(text_col, _UPPER, _LOWER).alias("text"))
    frequent = texts.mapInArrow(_hashes, "range int, packed binary").repartition("range").sortWithinPartitions("range") \
        .mapInArrow(_frequent_hashes(least), "hash long")
    windows = texts.mapInArrow(_windows(_bitmap(spark, frequent)), f"lang string, {' string, '.join(_COLUMNS)} string, n long")
    counted = windows.groupBy("lang", *_COLUMNS).agg(F.sum("n").alias("n"))
    # Of the columns, the last ones are summed over: their bits are set in the grouping id.
    size = F.lit(LONGEST) - F.bit_count(F.grouping_id())
    rolled = counted.rollup("lang", *_COLUMNS).agg(F.sum("n").alias("n"), size.cast("int").alias("size"))
    words = F.array(*_COLUMNS)
    whole = (F.col("size") == 0) | (F.col("n") >= least) & F.element_at(words, F.greatest("size", F.lit(1))).isNotNull()
    return write_new_table(spark, rolled.where((F.col("size") >= 0) & whole).select(
        "lang", "size", F.concat_ws(" ", *_COLUMNS).alias("phrase"), "n"), "phrase-counts")


def _part(first: Column | int, size: Column | int) -> Column:
    """Some words of the phrase, joined by spaces."""
    return F.array_join(F.slice(F.split("phrase", " "), F.lit(first) if isinstance(first, int) else first,
                                F.lit(size) if isinstance(size, int) else size), " ")


def collocations(spark: SparkSession, docs: DataFrame, least: int = 100, top: int = 2000, inside_percent: int = 100,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The phrases of each language whose words attract each other most.

    Texts are lower-cased (A-Z) and cut into pieces at ``. , ; : ! ?`` and line ends;
    phrases are two to five adjacent words of one piece. A phrase that occurs ``a >= least``
    times is scored at each of its cuts in two, which occur ``l`` and ``r`` times, as
    1000 * a * n / (l * r), rounded down, where ``n`` counts the language's words. Its
    weakest cut counts, the first of equal ones. A phrase that stands inside a longer one
    is dropped if the longer one has ``inside_percent`` of its occurrences or more.

    Returns up to ``top`` phrases a language: ``lang, rank, phrase, a, l, r, n, score``,
    by score, occurrences (both descending) and phrase. Documents without a language
    count as ``und``; null and empty texts have no words.
    """
    counts = phrase_counts(spark, docs, least, lang_col, text_col)
    phrases = counts.where("size >= 2").withColumnRenamed("n", "a")
    parts = counts.where("size >= 1").select("lang", "phrase", "n")
    # A table of its own, so that Spark sees how small it is and need not deal phrases by language.
    totals = write_new_table(spark, counts.where("size = 0").select("lang", "n"), "language-words")

    longer = phrases.where("size > 2").withColumn("inner_size", F.explode(F.sequence(F.lit(2), F.col("size") - 1))) \
        .withColumn("first", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("inner_size") + 1))) \
        .groupBy("lang", _part(F.col("first"), F.col("inner_size")).alias("phrase")).agg(F.max("a").alias("longer"))
    free = phrases.join(longer, ["lang", "phrase"], "left") \
        .where(F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a"))).drop("longer")

    cuts = free.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    halves = cuts.select("lang", "phrase", "a", "cut", _part(1, F.col("cut")).alias("head"),
                         _part(F.col("cut") + 1, F.col("size") - F.col("cut")).alias("tail"))
    known = halves.join(parts.select("lang", F.col("phrase").alias("head"), F.col("n").alias("l")), ["lang", "head"]) \
        .join(parts.select("lang", F.col("phrase").alias("tail"), F.col("n").alias("r")), ["lang", "tail"]).join(totals, "lang")
    exact = {c: F.col(c).cast("decimal(18,0)") for c in "alrn"}
    score = F.call_function("div", 1000 * exact["a"] * exact["n"], exact["l"] * exact["r"])
    weakest = known.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest")) \
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_PARTS))
    best = weakest.withColumn("part", part).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))) \
        .where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
