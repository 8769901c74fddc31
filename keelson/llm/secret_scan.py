"""Find secrets in texts: known patterns, and strings that compression finds novel.

Patterns find assignments of credentials, access keys and long hexadecimal runs.
Beyond these, a long string near a sensitive word is a candidate; in
``NAME=value`` that is the value, and the name may be the sensitive word. It is
compressed with zstandard after a dictionary of common identifiers and of the
text around it, without other copies of the string. Names and paths cost few
extra bytes that way; a string that stays almost as long as it was is random, and
is reported wherever it stands in the text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.words import text_slices

KINDS = ("assign", "access", "hex", "novel")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
#: One of these is in every text that holds an assignment.
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_LEAST = 20
_LONG = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}" % _LEAST)
#: Equals signs between a name and its value, not those that end a base64 string.
_EQUALS = re.compile(r"=+(?=[^=])")
_SENSITIVE = re.compile(
    r"password|passwd|secret|token|key|auth|bearer|credential|private|signature|session|cookie|pwd|passphrase", re.I | re.A)
_BEFORE = 48
_AROUND = 2000
#: Share of its length that a string must still cost to count as novel.
NOVELTY = 0.8

#: Identifiers that are common in code and settings.
IDENTIFIERS = (
    "access", "address", "application", "argument", "authorization", "bearer", "boolean", "bucket", "callback",
    "certificate", "class", "client", "config", "connection", "const", "container", "content", "context", "cookie",
    "credentials", "database", "default", "description", "document", "encoding", "endpoint", "environment", "error",
    "exception", "export", "function", "handler", "header", "identifier", "import", "instance", "integer", "interface",
    "length", "message", "method", "module", "object", "option", "package", "parameter", "password", "private",
    "process", "production", "property", "protected", "provider", "public", "query", "request", "resource",
    "response", "return", "schema", "secret", "server", "service", "session", "signature", "source", "static",
    "status", "storage", "string", "struct", "target", "template", "timeout", "timestamp", "token", "undefined",
    "update", "user", "username", "value", "variable", "version", "0123456789", "abcdefghijklmnopqrstuvwxyz",
    "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
)


def _novelty(text: str, start: int, end: int, dictionary: bytes) -> float:
    """Extra compressed bytes for each character of a string in its surroundings.

    Other copies of the string are blanked out, also those that the surroundings cut.
    """
    value, size = text[start:end], end - start
    before = text[max(0, start - _AROUND - size):start].replace(value, "\n" * size)[-_AROUND:]
    around = before + "\n" + text[end:end + _AROUND + size].replace(value, "\n" * size)[:_AROUND]
    primed = zstandard.ZstdCompressor(level=19, write_content_size=False, dict_data=zstandard.ZstdCompressionDict(
        dictionary + around.encode("utf-8", "replace"), dict_type=zstandard.DICT_TYPE_RAWCONTENT))
    return (len(primed.compress(text[start:end].encode())) - len(primed.compress(b""))) / (end - start)


def _values(run: str) -> list[tuple[int, int]]:
    """Start and end of the values in a run such as ``NAME=value``, the last one first.

    A value too short to be a candidate is taken together with what stands before it.
    """
    values, end = [], len(run)
    for before, start in [*reversed([m.span() for m in _EQUALS.finditer(run)]), (0, 0)]:
        if end - start >= _LEAST:
            values.append((start, end))
            end = before
    return values


def _copies(text: str, values: set[str]) -> Iterator[tuple[int, int]]:
    """Start and end of each place of the values, overlapping ones too, in one pass.

    Values consist of the characters of a run and are at least ``_LEAST`` long, so the
    first characters from each place in a run tell which values may stand there.
    """
    heads: dict[str, list[str]] = {}
    for value in values:
        heads.setdefault(value[:_LEAST], []).append(value)
    for run in _LONG.finditer(text) if heads else ():
        for start in range(run.start(), run.end() - _LEAST + 1):
            for value in heads.get(text[start:start + _LEAST], ()):
                if text.startswith(value, start):
                    yield start, start + len(value)


def find_secrets(text: str, identifiers: Sequence[str] = IDENTIFIERS) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of each secret, by start and kind; ends are exclusive.

    Matches of one kind do not overlap. A novel string is reported at each of its
    places, but only outside the spans that the patterns found.
    """
    spans = []
    lowered = text.lower()
    if any(word in lowered for word in _ASSIGN_WORDS):
        spans += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in _ACCESS.finditer(text)]
    spans += [(*m.span(), "hex") for m in _HEX.finditer(text)]
    taken = bytearray(len(text))
    for start, end, _ in spans:
        taken[start:end] = b"\1" * (end - start)
    random: set[str] = set()
    dictionary = " ".join(identifiers).encode()

    def novel(start: int, end: int) -> bool:
        value = text[start:end]
        return value in random or (
            any(c.isdigit() for c in value) and any(c.isalpha() for c in value)
            and _SENSITIVE.search(text, max(0, start - _BEFORE), start) is not None
            and 1 not in taken[start:end] and _novelty(text, start, end, dictionary) >= NOVELTY)

    for match in _LONG.finditer(text):
        values = [(match.start() + s, match.start() + e) for s, e in _values(match[0])]
        found = [v for v in values if novel(*v)]
        if not found and match.span() not in values and novel(*match.span()):
            found = [match.span()]
        random.update(text[s:e] for s, e in found)
    for start, end in sorted(_copies(text, random), key=lambda c: (c[0], -c[1])):
        if 1 not in taken[start:end]:
            taken[start:end] = b"\1" * (end - start)
            spans.append((start, end, "novel"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _scan(identifiers: tuple[str, ...]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    kind = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            found = [[{"kind": k, "start": s, "end": e} for s, e, k in find_secrets(t or "", identifiers)]
                     for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(kind))],
                                             names=["doc_id", "secrets"])
    return scan


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 identifiers: Sequence[str] = IDENTIFIERS) -> DataFrame:
    """``(doc_id, secrets)`` for each input row: an array of kind, start and end.

    Places count code points. Null and empty texts have no secrets.
    """
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        _scan(tuple(identifiers)), "doc_id long, secrets array<struct<kind: string, start: bigint, end: bigint>>")
