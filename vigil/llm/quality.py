"""Quality classifier learned from trusted positives and unlabelled text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.words import word_hashes, word_spans
from vigil.session import ensure_checkpoint_dir

SAMPLE = 10_000
HIDDEN = 24
ACCEPT = 0.3
_CLASS = np.zeros(256, np.uint8)  # 0 other ASCII, then as in _SHARES
for _i, _chars in enumerate((range(97, 123), range(65, 91), range(48, 58), range(128, 256), b".,", b"\n", b" "), 1):
    _CLASS[list(_chars)] = _i


def text_shape(text: bytes | None) -> np.ndarray:
    """Numbers that tell prose from junk: characters, words, repeats and lines."""
    text = text or b""
    size = max(1, len(text))
    data = np.frombuffer(text, np.uint8)
    shares = np.bincount(_CLASS[data], minlength=8) / size
    starts, ends = word_spans(text)
    hashes, n = word_hashes(text, starts, ends), max(1, len(starts))
    lengths = ends - starts
    _, counts = np.unique(hashes, return_counts=True)
    top = np.sort(counts)[::-1][:3].sum() / n if len(counts) else 0
    last = _CLASS[data[ends - 1]] if len(ends) else np.zeros(0)
    lines = [x for x in text.split(b"\n") if x.strip()]
    pairs = hashes[1:] * np.uint64(3) + hashes[:-1]
    return np.array([
        *shares, np.log1p(n) / 10, lengths.mean() / 10 if len(lengths) else 0, lengths.std() / 10 if len(lengths) else 0,
        len(counts) / n, len(counts) / n**0.8, top, (hashes[1:] == hashes[:-1]).mean() if n > 1 else 0,
        len(np.unique(pairs)) / max(1, len(pairs)), (last == 0).mean() if len(last) else 0, (lengths == 1).mean() if len(lengths) else 0,
        (lengths > 15).mean() if len(lengths) else 0, len(set(lines)) / max(1, len(lines)), np.log1p(len(lines)) / 5,
        np.log1p(n / max(1, len(lines))) / 5, len(re.findall(rb"(.)\1\1", text)) / size,
    ])


@dataclass
class QualityModel:
    """A small network over standardised text shapes."""

    mean: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    prior: float

    def forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w, b, v, c = self.layers
        hidden = np.maximum(np.clip((x - self.mean) / self.scale, -8, 8) @ w + b, 0)
        return hidden, hidden @ v + c[0]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for each row of shapes."""
        return 1 / (1 + np.exp(-np.clip(self.forward(x)[1], -40, 40)))


def prior_cuts(positive: np.ndarray) -> np.ndarray:
    """The scores above which positives and unlabelled rows are counted."""
    return np.quantile(positive, np.linspace(0.05, 0.7, 40))


def class_prior(positive: np.ndarray, above: np.ndarray, n: int) -> float:
    """Share of positives among ``n`` unlabelled rows, ``above`` of which pass each cut.

    Above the best cut nearly all unlabelled rows are positive, so there the
    ratio of the two shares is the prior; elsewhere it is larger.
    """
    passed = np.array([np.mean(positive >= t) for t in prior_cuts(positive)])
    return float(np.clip(((np.asarray(above) / n + n ** -0.5) / passed).min(), 0.05, 0.98))


def fit_quality(positive: np.ndarray, unlabelled: np.ndarray, prior: float | None = None, steps: int = 600) -> QualityModel:
    """Minimise the non-negative unbiased risk of Kiryo et al. (2017).

    Without a given ``prior``, a first fit at one half gives the scores that
    estimate it. No positives give a model that scores everything alike.
    """
    rng = np.random.default_rng(5)
    both = np.concatenate([positive, unlabelled])
    width = both.shape[1]
    if not len(positive) or not len(unlabelled):
        return QualityModel(np.zeros(width), np.ones(width), [np.zeros((width, 1)), np.zeros(1), np.zeros(1), np.zeros(1)], 0.5)
    if prior is None:
        first = fit_quality(positive, unlabelled, 0.5, steps // 2)
        known, scores = first.score(positive), first.score(unlabelled)
        prior = class_prior(known, [np.sum(scores >= t) for t in prior_cuts(known)], len(scores))
    layers = [rng.normal(0, width**-0.5, (width, HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN**-0.5, HIDDEN), np.zeros(1)]
    model = QualityModel(both.mean(axis=0), both.std(axis=0) + 1e-6, layers, prior)
    first_moment, second = [np.zeros_like(w) for w in layers], [np.zeros_like(w) for w in layers]
    for step in range(1, steps + 1):
        p = positive[rng.integers(0, len(positive), 1024)]
        u = unlabelled[rng.integers(0, len(unlabelled), 1024)]
        x = np.concatenate([p, u])
        hidden, out = model.forward(x)
        sure = 1 / (1 + np.exp(-np.clip(out, -40, 40)))
        is_p = np.arange(len(x)) < len(p)
        as_negative = np.where(is_p, -prior / len(p), 1 / len(u))  # weights of the loss as a negative
        risk = (as_negative * np.logaddexp(0, out)).sum()
        if risk >= 0:
            slope = as_negative * sure + np.where(is_p, prior / len(p), 0) * (sure - 1)
        else:  # the negative part is over-fitted: step back from it
            slope = -as_negative * sure
        w, b, v, c = layers
        back = np.outer(slope, v) * (hidden > 0)
        z = np.clip((x - model.mean) / model.scale, -8, 8)
        for i, g in enumerate([z.T @ back, back.sum(axis=0), hidden.T @ slope, slope.sum(keepdims=True)]):
            g = g + 1e-4 * layers[i]
            first_moment[i] = 0.9 * first_moment[i] + 0.1 * g
            second[i] = 0.99 * second[i] + 0.01 * g**2
            layers[i] -= 0.01 * first_moment[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
    return model


def document_shapes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, shape`` for every whole text; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = [text_shape(t.as_py()).tolist() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(shapes, pa.list_(pa.float64()))], names=["id", "shape"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, shape array<double>").withColumnRenamed("id", id_col)


def score_shapes(shapes: DataFrame, model: QualityModel, id_col: str = "doc_id") -> DataFrame:
    """``id_col, score`` for every row of ``document_shapes``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, len(model.mean))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.score(x))], names=["id", "score"])

    kind = shapes.schema[id_col].dataType.simpleString()
    rows = shapes.select(F.col(id_col).alias("id"), "shape")
    return rows.mapInArrow(run, f"id {kind}, score double").withColumnRenamed("id", id_col)


def quality_model(shapes: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> QualityModel:
    """Fit on about ``sample`` trusted positives and as many unlabelled documents at most.

    ``labels`` are the rows that may be learned from; of them only
    ``quality = 1`` counts. Both samples are chosen by a hash of the id. The
    class prior comes from a first model's scores of all documents. ``shapes``
    (see ``document_shapes``) is read several times, so store it before.
    """
    trusted = labels.where("quality = 1").select("doc_id")

    def thin(rows: DataFrame, salt: int) -> DataFrame:
        share = int(1_000_000 * sample / max(1, rows.count()))
        return rows.where(F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.lit(1_000_000)) < share)

    chosen = thin(trusted, 1).withColumn("kind", F.lit(1)).unionByName(
        thin(shapes.select("doc_id"), 2).withColumn("kind", F.lit(0)))
    chosen = chosen.groupBy("doc_id").agg(F.sum("kind").alias("positive"), F.count_if(F.col("kind") == 0).alias("unlabelled"))
    found = shapes.join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "shape").collect()
    width = len(text_shape(b""))
    pick = lambda name: np.array([r["shape"] for r in found if r[name]]).reshape(-1, width)
    positive, unlabelled = pick("positive"), pick("unlabelled")
    if not len(positive) or not len(unlabelled):
        return fit_quality(positive, unlabelled)
    first = fit_quality(positive, unlabelled, 0.5, 300)
    known = first.score(positive)
    counts = [F.count_if(F.col("score") >= float(t)) for t in prior_cuts(known)]
    n, *above = score_shapes(shapes, first).agg(F.count("*"), *counts).first()
    return fit_quality(positive, unlabelled, class_prior(known, above, n))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, score`` for every whole text, in one pass; null texts count as empty.

    Repeated rows get a score each, equal texts the same one.
    """
    return score_shapes(document_shapes(docs, id_col, text_col), model, id_col)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score, from a model that never saw the held-out fifth's labels."""
    ensure_checkpoint_dir(spark)
    shapes = document_shapes(spark.read.parquet(f"{data_dir}/documents.parquet")).checkpoint()
    held_out = F.expr("crc32(cast(doc_id as string)) % 5 = 0")
    model = quality_model(shapes, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out))
    return score_shapes(shapes, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted"))
