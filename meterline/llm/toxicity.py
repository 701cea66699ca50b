"""Toxicity of whole texts, from two Kneser-Ney models of how words are spelled.

The models learn from a bounded sample of labelled documents; scoring reads
every document. A word speaks for toxicity by how much likelier the toxic model
finds it than the ordinary one, beyond a margin that ordinary words rarely
pass. The mean over a text's words, some neutral words added so that a single odd
word does not settle a short text, is turned into a score by a logistic curve
fitted to labelled rows that the models have not counted. Long texts are judged
like short ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .kneser_ney import WordModel, grams
from .words import find_words, groups, tidy

#: Labelled documents that the models learn from, of each label, and that fit the curve.
SAMPLE_DOCUMENTS = 3_000
#: Difference in log-likelihood up to which a word counts as ordinary.
MARGIN = 3.0
#: Neutral words added to each text.
NEUTRAL_WORDS = 50
#: Remembered words of a Python worker.
CACHE_SLOTS = 1 << 20


def fold(doc_id: str) -> F.Column:
    """Fold 0 to 4 of a document: fold 0 is held out, fold 1 fits the curve, the others are counted."""
    return F.crc32(F.col(doc_id).cast("string")) % 5


def score_toxicity(docs: DataFrame, labels: DataFrame, *, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Score each document from 0 to 1; higher means that `labels.toxic` is likelier 1.

    Reads doc_id and text of `docs`, doc_id and toxic of `labels`; other columns
    are ignored. Returns one row per input row: doc_id, held_out, score and
    predicted (1 from a score of 0.5). Null texts count as empty. Labels that
    are null or have no document are ignored; a document labelled both ways
    counts as toxic. Without labelled rows of both kinds every score is the
    share of toxic ones, or 0 if there are none.
    """
    docs = docs.select(F.col("doc_id"), F.col("text").cast("string").alias("text"))
    shared, score = _fit(docs, labels, sample)
    return (docs.mapInArrow(_weigher(shared, ["doc_id"]), f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, evidence double")
            .select("doc_id", F.coalesce(fold("doc_id") == 0, F.lit(False)).alias("held_out"), score.alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def without_toxic(docs: DataFrame, labels: DataFrame, *, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """The rows of `docs`, all columns kept, that score_toxicity does not call toxic. Each row is judged by its own text alone."""
    shared, score = _fit(docs.select("doc_id", F.col("text").cast("string").alias("text")), labels, sample)
    names = [f"own{i}" for i in range(len(docs.columns))]
    rows = docs.toDF(*names)
    judged = rows.mapInArrow(_weigher(shared, names, names[docs.columns.index("text")]), T.StructType([*rows.schema.fields, T.StructField("evidence", T.DoubleType())]))
    return judged.where(score < 0.5).drop("evidence").toDF(*docs.columns)


def _fit(docs: DataFrame, labels: DataFrame, sample: int) -> tuple[Broadcast, Column]:
    """Both models, and the score of a row as an expression over its `evidence`."""
    known = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max(F.col("toxic").cast("int")).alias("toxic"))
             .withColumn("fold", fold("doc_id")).where("fold != 0"))

    def few(rows: DataFrame) -> DataFrame:
        return rows.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)

    counted, fitted = F.col("fold") > 1, F.col("fold") == 1
    learn = few(known.where(counted & (F.col("toxic") == 1))).union(few(known.where(counted & (F.col("toxic") == 0))))
    shared = docs.sparkSession.sparkContext.broadcast(_learn(docs.join(F.broadcast(learn), "doc_id")))
    fit = docs.join(F.broadcast(few(known.where(fitted))), "doc_id").select("doc_id", "text", "toxic")
    points = fit.mapInArrow(_weigher(shared, ["toxic"]), "toxic int, evidence double").toArrow()
    slope, level = _logistic(points["evidence"].to_numpy(), points["toxic"].to_numpy())
    return shared, 1 / (1 + F.exp(-(F.lit(slope) * F.col("evidence") + F.lit(level))))


def _learn(labelled: DataFrame) -> WordModel:
    counts = (labelled.select("text", "toxic").mapInArrow(tidy(_count_grams), "gram long, ordinary long, toxic long")
              .groupBy("gram").agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")).toArrow())
    return WordModel(counts["gram"].to_numpy(), np.stack([counts["ordinary"].to_numpy(), counts["toxic"].to_numpy()], axis=1))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for toxic in (0, 1):
            rows = batch.filter(pa.array(batch["toxic"].to_numpy() == toxic))
            for _, texts in groups(rows["text"]):
                words = find_words(texts)
                codes, counts = np.unique(grams(words, np.arange(len(words.starts)))[0], return_counts=True)
                yield pa.record_batch([codes, counts * (1 - toxic), counts * toxic], names=["gram", "ordinary", "toxic"])


class _Remembered:
    """Evidence of words already judged, in one slot a hash; a newer word takes the slot of an older one."""

    def __init__(self, model: WordModel) -> None:
        self.model = model
        self.keys = np.zeros(CACHE_SLOTS, dtype=np.uint64)
        self.values = np.zeros(CACHE_SLOTS, dtype=np.float32)

    def of(self, words) -> np.ndarray:
        hashes = words.hashes()
        slots = (hashes % np.uint64(CACHE_SLOTS)).astype(np.int64)
        found = self.values[slots]
        missing = np.flatnonzero(self.keys[slots] != hashes)
        new, first, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
        values = np.maximum(self.model.evidence(words, missing[first]) - MARGIN, 0)
        found[missing] = values[back]
        self.keys[slots[missing[first]]], self.values[slots[missing[first]]] = new, values
        return found


def _weigher(shared, kept: list[str], text: str = "text"):
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remembered = _Remembered(shared.value)
        for batch in batches:
            for at, texts in groups(batch[text]):
                words = find_words(texts)
                sums = np.concatenate(([0], np.cumsum(remembered.of(words), dtype=np.float64)))
                evidence = (sums[words.first[1:]] - sums[words.first[:-1]]) / (words.counts + NEUTRAL_WORDS)
                yield pa.record_batch([*(batch[c].slice(at, len(texts)) for c in kept), pa.array(evidence)], names=[*kept, "evidence"])

    return tidy(weigh)


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and level of the logistic curve through (x, y), by Newton's method with a light pull to 0."""
    if not len(y) or y.min() == y.max():
        share = min(max(float(y.mean()) if len(y) else 0.0, 1e-9), 1 - 1e-9)
        return 0.0, float(np.log(share / (1 - share)))
    at, pull = np.zeros(2), np.diag([1e-3, 1e-3])
    rows = np.stack([x, np.ones(len(x))], axis=1)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(rows @ at, -30, 30)))
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + pull, rows.T @ (y - p) - pull @ at)
        at += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-9:
            break
    return float(at[0]), float(at[1])


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of all `documents`, learned from `labels`."""
    return score_toxicity(spark.read.parquet(f"{tables}/documents.parquet"), spark.read.parquet(f"{tables}/labels.parquet"))
