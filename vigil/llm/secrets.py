"""Secret scan with multipart credential linking.

Some patterns are secrets by themselves. Others are weak: an account name, an
endpoint or a random-looking string means little alone. Weak candidates are
reported only if parts that complete each other stand in one scope.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCOPE = 300  # code points between two parts of one credential
KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
KEYWORDS = re.compile(r"passw(?:or)?d|secret|token|api_?key", re.IGNORECASE | re.ASCII)
# weak parts: an account name, also with a prefix as in DB_USER, a random-looking string, a host named in a setting
IDENTIFIER = re.compile(
    r"""(?<![A-Za-z0-9])(?:user(?:name)?|login|account|client_?id|access_?key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""",
    re.IGNORECASE | re.ASCII)
RANDOM = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}(?![A-Za-z0-9+/_=-])")
ENDPOINT = re.compile(
    r"""(?<![A-Za-z0-9])(?:url|uri|dsn|server|endpoint|host(?:name)?)["']?\x20*[:=]\x20*["']?"""
    r"""(?:[a-z][a-z0-9+.-]{1,15}://)?[A-Z0-9-]+(?:[.:][A-Z0-9-]+)+[^\s"'<>]*""", re.IGNORECASE | re.ASCII)
LINK = re.compile(r"\b[a-z][a-z0-9+.-]{1,15}://[^\s\"'<>]{4,}", re.ASCII)
LOGIN = re.compile(r"://[^\s/@:]+:[^\s/@]+@")  # an account and its password inside a link
# which parts complete a weak one
COMPLETES = {
    "identifier": ("assign", "secret"),
    "secret": ("access", "identifier", "endpoint"),
    "endpoint": ("assign", "access", "secret"),
}

Span = tuple[int, int, str]


def base_spans(text: str) -> list[Span]:
    """Secrets that need no company: assignments, access ids and long hex runs."""
    found = []
    if KEYWORDS.search(text):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    if "AKIA" in text:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    return found + [(*m.span(), "hex") for m in HEX.finditer(text)]


def _looks_random(word: str) -> bool:
    """Letters and digits mixed, with over 3.5 bits for each character and without longer words or numbers.

    Of ``NAME=value`` only the value is judged.
    """
    word = word.rstrip("=").rsplit("=", 1)[-1]
    runs = re.findall(r"[A-Z]?[a-z]+|[A-Z]+|\d+", word)
    if not re.search(r"\d", word) or not re.search(r"[A-Za-z]", word) or len(word) > 3 * len(runs):
        return False
    return -sum(n / len(word) * math.log2(n / len(word)) for n in Counter(word).values()) > 3.5


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping stretches joined, in ascending order."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def linked_spans(text: str, base: list[Span], scope: int = SCOPE) -> list[Span]:
    """Weak candidates that have a completing part at most ``scope`` away.

    An interval join on sorted starts: each candidate looks up the nearest
    part of every kind that completes it. A link that holds an account and its
    password is complete by itself; any other link is plain text, and so are the
    words in it.
    """
    weak, links = [], list(LINK.finditer(text)) if "://" in text else []
    whole = [(*m.span(), "endpoint") for m in links if LOGIN.search(m[0])]
    if re.search(r"user|login|account|client|access", text, re.IGNORECASE):
        weak += [(*m.span(), "identifier") for m in IDENTIFIER.finditer(text)]
    if re.search(r"ur[li]|dsn|server|endpoint|host", text, re.IGNORECASE):
        named = [(*m.span(), "endpoint") for m in ENDPOINT.finditer(text)]
        weak += [s for s in named if not any(a < s[1] and s[0] < b for a, b, _ in whole)]
    if not weak and not whole and not any(kind == "access" for _, _, kind in base):
        return []
    taken = _merged([*(s[:2] for s in [*base, *weak]), *(m.span() for m in links)])
    for m in RANDOM.finditer(text):
        at = bisect_left(taken, (m.end(),))  # the last stretch that begins before the word's end
        if _looks_random(m[0]) and not (at and taken[at - 1][1] > m.start()):
            weak.append((*m.span(), "secret"))
    parts: dict[str, list[tuple[int, int]]] = {}
    for start, end, kind in sorted([*base, *weak, *whole]):
        parts.setdefault(kind, []).append((start, end))

    def near(start: int, end: int, kind: str) -> bool:
        there = parts.get(kind, [])
        at = bisect_left(there, (start,))
        return any(b + scope >= start and a <= end + scope for a, b in there[max(0, at - 1) : at + 1])

    return whole + [s for s in weak if any(near(s[0], s[1], kind) for kind in COMPLETES[s[2]])]


def joined(spans: list[Span]) -> str:
    """Spans as text, ``kind:start:end`` by start, then in the order of ``KINDS``."""
    return ",".join(f"{k}:{a}:{b}" for a, b, k in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1])))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """Find secrets in every whole text, in one pass without a shuffle.

    Returns, per row, ``id_col, n_assign, n_access, n_hex, base_sha256,
    spans``: counts of the base kinds, the SHA-256 of the base spans as
    joined text, and all spans with the linked ones. Positions count code
    points; ends are exclusive. A null text is an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(1):
                text = value.as_py() or ""
                base = base_spans(text)
                counts = Counter(kind for _, _, kind in base)
                digest = hashlib.sha256(joined(base).encode()).hexdigest()
                rows.append((counts["assign"], counts["access"], counts["hex"], digest,
                             joined(base + linked_spans(text, base, scope))))
            columns = zip(*rows) if rows else [[]] * 5
            kinds = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(list(c), k) for c, k in zip(columns, kinds))],
                names=["id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    found = rows.mapInArrow(run, f"id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
    return found.withColumnRenamed("id", id_col)


def redact(text: str, mask: str = "[REDACTED]", scope: int = SCOPE) -> str:
    """The text with every secret, and every linked part, replaced by ``mask``."""
    base, at, out = base_spans(text), 0, []
    for start, end, _ in sorted(base + linked_spans(text, base, scope)):
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join(out) + text[at:]


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Mask the secrets of every text; all other columns stay as they are."""
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(at)
            texts = pa.array([None if t is None else redact(t) for t in column.to_pylist()], column.type)
            yield batch.set_column(at, batch.schema.field(at), texts)

    return docs.mapInArrow(run, docs.schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets of every document."""
    return scan_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"))


def mask_document_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: secrets are masked in every text; ``n_chars`` follows."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)
