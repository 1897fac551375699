"""Toxicity: ordered severity grades from a cumulative-link regression."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from vigil.llm.words import word_hashes

SAMPLE = 8_000
VOCABULARY = 2_000
CLEAR = 5
GRADES = 4
REJECT = 0.25
_PUNCTUATION = bytes(32 if chr(i) in ".,;:!?\"'()[]{}*#$%&-_|" else i for i in range(256))


def text_words(text: bytes | None) -> np.ndarray:
    """Distinct word hashes, with punctuation read as white space."""
    return np.unique(word_hashes((text or b"").translate(_PUNCTUATION)))


@dataclass
class SeverityModel:
    """One weight per word, shared by the ordered thresholds between grades."""

    words: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def at_least(self, score: np.ndarray) -> np.ndarray:
        """Probability of grade 1 or more, 2 or more, and so on."""
        return 1 / (1 + np.exp(np.clip(self.thresholds - np.asarray(score)[..., None], -50, 50)))

    def expected(self, text: bytes | None) -> float:
        """Expected severity grade of a text, from 0 to the highest grade."""
        found = text_words(text)
        at = np.minimum(np.searchsorted(self.words, found), len(self.words) - 1)
        return float(self.at_least(self.weights[at[self.words[at] == found]].sum()).sum())


def severity_grades(sets: list[np.ndarray], toxic: np.ndarray, marked: np.ndarray) -> np.ndarray:
    """Grades of labelled texts: 0 if clean, else by how many marked words they hold.

    One marked word or none is grade 1, two or three are 2, more are 3.
    """
    held = np.array([np.isin(s, marked, assume_unique=True).sum() for s in sets])
    return np.where(toxic > 0, 1 + (held > 1) + (held > 3), 0)


def fit_severity(sets: list[np.ndarray], toxic: np.ndarray, steps: int = 400) -> SeverityModel:
    """Fit the proportional-odds model by gradient steps on the likelihood.

    The vocabulary holds the words whose share among toxic texts differs most
    from that among clean ones, by ``CLEAR`` standard errors at least. All
    other words have no weight, so the length of a text alone means nothing.
    """
    toxic = np.asarray(toxic, int)
    empty = SeverityModel(np.zeros(1, np.uint64), np.zeros(1), np.full(GRADES - 1, 50.0))
    if not len(toxic) or not toxic.any():
        return empty
    words, where = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    bad = np.bincount(where, toxic[row], len(words))
    good = np.bincount(where, 1 - toxic[row], len(words))
    n_bad, n_good = toxic.sum(), (1 - toxic).sum()
    share = (bad + good + 1) / (len(sets) + 2)
    gap = (bad + 0.5) / (n_bad + 1) - (good + 0.5) / (n_good + 1)
    z = gap / np.sqrt(share * (1 - share) * (1 / (n_bad + 1) + 1 / (n_good + 1)))
    z[bad + good < 5] = 0
    keep = np.argsort(-np.abs(z), kind="stable")[:VOCABULARY]
    keep = np.sort(keep[np.abs(z[keep]) >= CLEAR])
    if not len(keep):
        return empty
    grade = severity_grades(sets, toxic, words[keep][z[keep] > 8])

    column = np.full(len(words), -1)
    column[keep] = np.arange(len(keep))
    there = column[where] >= 0
    x = np.zeros((len(sets), len(keep)), np.float32)
    x[row[there], column[where[there]]] = 1
    over = (grade[:, None] > np.arange(GRADES - 1)).astype(float)  # grade k or more
    weights = np.zeros(len(keep))
    cuts = np.sort(-np.log((over.mean(axis=0) + 1e-3) / (1 - over.mean(axis=0) + 1e-3)))
    size = [np.zeros(len(keep)), np.zeros(GRADES - 1)]
    for _ in range(steps):
        sure = 1 / (1 + np.exp(np.clip(cuts - (x @ weights.astype(np.float32))[:, None], -50, 50)))
        edges = np.concatenate([np.ones((len(x), 1)), sure, np.zeros((len(x), 1))], axis=1)
        mass = np.maximum(np.take_along_axis(edges, grade[:, None], 1) - np.take_along_axis(edges, grade[:, None] + 1, 1), 1e-9)
        slope = sure * (1 - sure) / mass
        upper = np.where(grade[:, None] == np.arange(GRADES - 1), -slope, 0)
        lower = np.where(grade[:, None] == np.arange(1, GRADES), slope, 0)
        by_row = (upper + lower).sum(axis=1)
        steps_by = [x.T @ by_row.astype(np.float32) / len(x) - 1e-4 * weights, -(upper + lower).sum(axis=0) / len(x)]
        for value, step, seen in zip((weights, cuts), steps_by, size):
            seen += step**2
            value += 0.3 * step / np.sqrt(seen + 1e-12)
        cuts.sort()
    return SeverityModel(words[keep], weights, cuts)


def labelled_words(docs: DataFrame, labels: DataFrame, label: str, keep: Column | None, limit: int) -> tuple[list, np.ndarray]:
    """Word sets and labels of at most about ``limit`` labelled rows, chosen by a hash of their id."""
    marked = labels.select("doc_id", F.col(label).cast("int").alias("label")).dropna()
    marked = marked if keep is None else marked.where(keep)
    share = limit / max(1, marked.count())
    chosen = marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [text_words(t.as_py()).tobytes() for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(sets, pa.binary()), batch.column(1)], names=["words", "label"])

    rows = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
    found = rows.select("text", "label").mapInArrow(run, "words binary, label int").collect()
    found.sort(key=lambda r: (r[1], bytes(r[0])))
    return [np.frombuffer(r[0], np.uint64) for r in found], np.array([r[1] for r in found], int)


def severity_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> SeverityModel:
    """Fit on at most about ``sample`` labelled documents (``labels.toxic``)."""
    return fit_severity(*labelled_words(docs, labels, "toxic", None, sample))


def with_severity(docs: DataFrame, model: SeverityModel, text_col: str = "text", name: str = "severity") -> DataFrame:
    """Add the expected severity of every whole text, in one pass without a shuffle.

    Null and empty texts have the severity of a text without known words. A
    column that already has the new name is replaced; all others stay.
    """
    docs = docs.drop(name)
    text = docs.columns.index(text_col)
    schema = StructType([*docs.schema.fields, StructField(name, DoubleType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.expected(t.encode() if (t := x.as_py()) else None) for x in batch.column(text)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, name])

    return docs.mapInArrow(run, schema)


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's expected severity and whether it would be rejected."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = severity_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return with_severity(docs.select("doc_id", "text"), model).select(
        "doc_id", "severity", (F.col("severity") >= REJECT).alias("toxic"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pipeline stage: documents of an expected severity from ``REJECT`` up go."""
    model = severity_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    name = "severity_" + "_".join(docs.columns)  # a name that no column has
    return with_severity(docs, model, name=name).where(F.col(name) < REJECT).drop(name)
