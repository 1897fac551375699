"""SpotSigs fingerprints: chains of content words that follow common words."""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.ngram_join import set_components
from vigil.llm.words import mix, word_hashes

# anchors: common words of English, German, French and Spanish
ANCHORS = """
a an and are as at be by for from had has have he in is it not of on or she that the their they this to was were which
with you
als auch auf aus bei das dem den der des die ein eine einem einen einer er es für im ist mit nach nicht sich sie sind
und von war wie wird zu zum zur
au aux avec ce ces cette dans de du elle est et il ils la le les leur mais ne ou par pas plus pour qui que sa se ses
son sont sur un une
al con como del el en esta las lo los más no para pero por su sus una y
""".split()
CHAIN = 2
_PUNCTUATION = bytes(32 if chr(i) in ".,;:!?\"'()[]{}*#$%&|" else i for i in range(256))
_ANCHOR_HASHES = np.unique(word_hashes(" ".join(ANCHORS).encode()))


def spot_set(text: bytes | None) -> np.ndarray:
    """The sorted distinct spot signatures of a text.

    A spot is an anchor with the ``CHAIN`` content words that come next; near
    the end it has fewer. Without any anchor every word acts as one. A text
    without words has no spots.
    """
    words = word_hashes((text or b"").translate(_PUNCTUATION))
    if not len(words):
        return words
    anchor = _ANCHOR_HASHES[np.minimum(np.searchsorted(_ANCHOR_HASHES, words), len(_ANCHOR_HASHES) - 1)] == words
    content = np.flatnonzero(~anchor)
    at = np.flatnonzero(anchor) if anchor.any() else np.arange(len(words))
    spots, following = words[at], np.searchsorted(content, at, side="right")
    chain = np.concatenate([words[content], np.zeros(CHAIN, np.uint64)])
    for i in range(CHAIN):
        spots = mix(spots * np.uint64(0x9E3779B97F4A7C15) + chain[np.minimum(following + i, len(content))])
    return np.unique(spots)


def fingerprint(text: bytes | None) -> str:
    """The text's spots as base64 of sorted unsigned 32-bit numbers."""
    return base64.b64encode(np.unique((spot_set(text) >> np.uint64(32)).astype("<u4")).tobytes()).decode()


def likeness(a: str, b: str, least: float = 0.0) -> float:
    """Jaccard similarity of two fingerprints; two empty ones are alike.

    Sets whose lengths alone keep them below ``least`` are not compared: 0.
    """
    if a == b:
        return 1.0
    x, y = (np.frombuffer(base64.b64decode(f), "<u4") for f in (a, b))
    if not len(x) or not len(y) or min(len(x), len(y)) < least * max(len(x), len(y)):
        return 0.0
    both = len(np.intersect1d(x, y, assume_unique=True))
    return both / (len(x) + len(y) - both)


def fingerprint_pairs(texts: DataFrame, text: str, others: dict[str, str]) -> DataFrame:
    """Add ``fingerprint`` of a text column, and for other text columns a fingerprint and a likeness.

    ``others`` maps a text column to a suffix; the new columns are
    ``fingerprint_<suffix>`` and ``near_<suffix>``. The text columns are
    dropped, all others stay. Null texts count as empty.
    """
    kept = [c for c in texts.columns if c != text and c not in others]
    rows = texts.select(*kept, *(F.col(c).cast("binary").alias(f"text_{i}") for i, c in enumerate([text, *others])))
    new = ["fingerprint", *(f"{kind}_{s}" for s in others.values() for kind in ("fingerprint", "near"))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [[fingerprint(t.as_py()) for t in c] for c in batch.columns[len(kept):]]
            columns = [pa.array(prints[0], pa.string())]
            for other in prints[1:]:
                near = [likeness(a, b) for a, b in zip(prints[0], other)]
                columns += [pa.array(other, pa.string()), pa.array(near, pa.float64())]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(kept)], *columns], names=[*kept, *new])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema if f.name in kept]
    fields += [f"{n} {'double' if n.startswith('near') else 'string'}" for n in new]
    return rows.mapInArrow(run, ", ".join(fields))


def spot_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """Group near-duplicate documents by the Jaccard similarity of their spots.

    Sets are ordered by length, and ranges of lengths that can't reach the
    similarity are never compared. See ``set_components`` for the result.
    """
    return set_components(docs, spot_set, percent, id_col, text_col)
