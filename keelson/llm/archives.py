"""Write and read WARC archives.

An archive is read in splits, so a task sees places where a record seems to
start without knowing what came before; a payload may well hold such a place
itself. Each task therefore emits candidates: where each seems to start and
where, by its stated length, the next one must. Following these from the start
of the file by pointer jumping, in a number of steps that grows with the
logarithm of the records, keeps the real records. Payloads that were cut at a
false start are put together again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.sources.sinks import write_new_table

MAGIC = b"WARC/1.0\r\n"
_END = b"\r\n\r\n"
_LENGTH = re.compile(rb"^content-length:[ \t]*([0-9]{1,15})[ \t]*\r$", re.I | re.M)


def sha1_base32(data: Column) -> Column:
    """SHA-1 of bytes in upper-case base 32, as WARC digests write it."""
    hexed = F.sha1(data)
    groups = [F.lpad(F.conv(F.substring(hexed, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def find_revisits(spark: SparkSession, records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``(record_id, digest, refers_to)`` of records whose payload an earlier one has.

    ``records`` has ``record_id`` and ``payload``; the smallest id of equal
    payloads is the one referred to. Shorter payloads than ``min_bytes`` never
    refer. Only ids and digests are shuffled.
    """
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    digests = records.where(F.octet_length(payload) >= min_bytes).select(
        "record_id", sha1_base32(payload).alias("digest"))
    first = write_new_table(spark, digests.groupBy("digest").agg(
        F.min("record_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n"), "payload-firsts")
    return write_new_table(spark, digests.join(first, "digest").where("record_id <> refers_to").select(
        "record_id", "digest", "refers_to").distinct(), "payload-revisits")


def write_archive(records: DataFrame, revisits: DataFrame, path: str, date: str) -> None:
    """Write one WARC record per row to new files under ``path``.

    ``records`` has ``record_id``, ``uri`` and ``payload`` (null counts as
    empty). A record found in ``revisits`` gets the headers of its response
    without the payload. ``date`` is the capture time in ISO form.
    """
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    rows = records.select("record_id", F.regexp_replace("uri", "[\\x00-\\x20]+", "%20").alias("uri"),
                          payload.alias("payload"), sha1_base32(payload).alias("digest"))
    rows = rows.join(revisits, ["record_id", "digest"], "left")
    kind = F.when(F.col("refers_to").isNull(), "response").otherwise("revisit")
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload").cast("string"), F.lit("\r\n\r\n")).cast("binary")
    block = F.concat(http, F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b"")))

    def header(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    head = F.concat(
        F.lit(MAGIC.decode()), header("WARC-Type", kind),
        header("WARC-Record-ID", F.concat(F.lit("<urn:record:"), F.col("record_id").cast("string"), F.lit(">"))),
        header("WARC-Date", F.lit(date)), header("WARC-Target-URI", F.col("uri")),
        header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        header("WARC-Refers-To", F.concat(F.lit("<urn:record:"), F.col("refers_to").cast("string"), F.lit(">"))),
        header("Content-Type", F.lit("application/http; msgtype=response")),
        header("Content-Length", F.octet_length(block).cast("string")), F.lit("\r\n"))
    # A record ends with two line ends, which the text writer puts after each row.
    rows.select(F.concat(head.cast("binary"), block).cast("string").alias("value")) \
        .write.mode("errorifexists").option("lineSep", _END.decode()).text(path)


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The bytes between magic strings, in the order of the file within each split."""
    return spark.read.option("lineSep", MAGIC.decode()).text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.col("value").cast("binary").alias("value"))


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the pieces of each split."""
    split, at = None, 0
    for batch in batches:
        places = []
        for own in zip(batch.column("file").to_pylist(), batch.column("split").to_pylist()):
            split, at = own, (at + 1 if own == split else 0)
            places.append(at)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(places, pa.int64())],
                                         names=["file", "split", "value", "at"])


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size of each piece, and how far on the next record starts if this is one."""
    for batch in _placed(batches):
        sizes, steps = [], []
        for value in batch.column("value").to_pylist():
            end = value.find(_END)
            length = _LENGTH.search(value, 0, end + 2) if end >= 0 else None
            sizes.append(len(value) + len(MAGIC))
            steps.append(end + len(_END) + int(length[1]) + len(_END) + len(MAGIC) if length else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("file"), batch.column("split"), batch.column("at"), pa.array(sizes, pa.int64()),
             pa.array(steps, pa.int64())], names=["file", "split", "at", "size", "step"])


def _reachable(table: pa.Table) -> pa.Table:
    """Pieces of one file that are not a record by themselves, with the record each belongs to."""
    table = table.sort_by([("split", "ascending"), ("at", "ascending")])
    size = table["size"].to_numpy()
    start = np.cumsum(size) - size
    count = len(start)
    goal = start + table["step"].to_pandas().fillna(-1).to_numpy(np.int64)
    bounds = np.append(start, start[-1] + size[-1])
    following = np.searchsorted(bounds, goal)
    sound = table["step"].is_valid().to_numpy() & (following <= count)
    sound &= bounds[np.minimum(following, count)] == goal
    lost = count + 1  # where broken records lead
    jump = np.append(np.where(sound, following, lost), [count, lost])
    reached = np.zeros(count + 2, bool)
    if size[0] == len(MAGIC) and count > 1:  # the file starts with a record
        reached[1] = True
    for _ in range(int(count).bit_length() + 1):
        reached[jump[reached]] = True
        jump = jump[jump]
    records = np.flatnonzero(reached[:count] & sound)
    owner = np.full(count, -1)
    lengths = following[records] - records
    places = np.repeat(records, lengths)
    owner[np.repeat(records - (np.cumsum(lengths) - lengths), lengths) + np.arange(lengths.sum())] = places
    parts = np.bincount(owner[owner >= 0], minlength=count)
    odd = np.flatnonzero((owner < 0) | (parts[np.maximum(owner, 0)] > 1))
    return pa.table({"file": table["file"].take(odd), "split": table["split"].take(odd), "at": table["at"].take(odd),
                     "record": pa.array([x if x >= 0 else None for x in owner[odd].tolist()], pa.int64())})


_RECORD = ("record_type string, record_id string, uri string, refers_to string, payload_digest string, "
           "payload_bytes long, payload binary")


def _parsed(values: list[bytes]) -> pa.RecordBatch:
    columns: dict[str, list] = {c.split()[0]: [] for c in _RECORD.split(", ")}
    for value in values:
        head, _, rest = value.partition(_END)
        fields = {k.strip().lower(): v.strip() for k, _, v in (
            line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n"))}
        block = rest[:int(fields["content-length"])]
        length, payload = len(block), block
        if fields.get("content-type", "").startswith("application/http"):
            http, _, payload = block.partition(_END)
            stated = _LENGTH.search(http + b"\r\n")
            length = int(stated[1]) if stated else len(payload)
        named = {"record_type": "warc-type", "record_id": "warc-record-id", "uri": "warc-target-uri",
                 "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest"}
        for column, field in named.items():
            columns[column].append(fields.get(field))
        columns["payload_bytes"].append(length)
        columns["payload"].append(None if fields.get("warc-type") == "revisit" else payload)
    kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(v, kinds.get(c, pa.string())) for c, v in columns.items()],
                                      names=list(columns))


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            yield _parsed(batch.column("value").slice(start, 500).to_pylist())


def _joined(table: pa.Table) -> pa.Table:
    """One record from the pieces that false starts cut it into."""
    ordered = table.sort_by([("split", "ascending"), ("at", "ascending")])
    return pa.table({"value": pa.array([MAGIC.join(ordered["value"].to_pylist())], pa.binary())})


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All records of the uncompressed WARC files under ``path``.

    Columns: ``record_type, record_id, uri, refers_to, payload_digest,
    payload_bytes, payload``; a revisit has no payload but states its bytes.
    What follows a broken record in its file cannot be trusted and is left out.
    """
    pieces = _pieces(spark, path)
    found = pieces.mapInArrow(_candidates, "file string, split long, at long, size long, step long")
    odd = write_new_table(spark, found.groupBy("file").applyInArrow(
        _reachable, "file string, split long, at long, record long"), "archive-pieces")
    placed = pieces.mapInArrow(_placed, "file string, split long, value binary, at long")
    place = ["file", "split", "at"]
    whole = placed.join(odd, place, "left_anti").select("value")
    cut = placed.join(odd.where("record is not null"), place).groupBy("file", "record") \
        .applyInArrow(_joined, "value binary")
    return whole.unionByName(cut).mapInArrow(_records, _RECORD)
