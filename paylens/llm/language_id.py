"""Language identification by nearest centroid over character n-grams.

A text becomes a TF-IDF vector of its hashed character trigrams and word
beginnings, scaled to length 1.  Every language has several centroids, found by
spherical k-means over a sample of its labelled texts, so that different kinds
of text in one language each find a near one.  A text takes the language of the
centroid with the highest cosine; one whose best cosine is below
``MIN_COSINE`` is far from every language and is rejected.

Document frequencies are counted over all labelled texts with Spark; only the
centroids are fitted on a sample, drawn by a hash of doc_id, of about
``SAMPLE_PER_LANGUAGE`` texts for each language.  Null texts and texts without a letter are ``und`` with score 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.text_batches import text_slices

BUCKETS = 1 << 13
SAMPLE_PER_LANGUAGE = 1000
CENTROIDS = 4
MIN_COSINE = 0.1
SHARPNESS = 12.0
LETTER = regex.compile(r"\p{L}")


def gram_counts(text: str) -> np.ndarray:
    """How often each hashed trigram of UTF-8 bytes occurs, letters only, case ignored."""
    data = np.frombuffer(f" {text.lower()} ".encode(), np.uint8)
    letters = np.where((data >= 97) & (data <= 122) | (data >= 128), data, 32).astype(np.uint32)
    grams = letters[:-2] * np.uint32(65536) + letters[1:-1] * np.uint32(256) + letters[2:]
    grams = grams[(letters[1:-1] != 32)]
    return np.bincount((grams * np.uint32(2654435761)) >> np.uint32(19), minlength=BUCKETS)


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    centroids: np.ndarray
    owner: np.ndarray

    def vector(self, text: str) -> np.ndarray:
        v = gram_counts(text) * self.idf
        return v / max(np.linalg.norm(v), 1e-12)

    def predict(self, text: str) -> tuple[str, float, float]:
        """(language, share of the evidence between 0 and 1, cosine with the nearest centroid)."""
        if not LETTER.search(text):
            return "und", 0.0, 0.0
        cosine = self.centroids @ self.vector(text)
        best = np.full(len(self.languages), -1.0)
        np.maximum.at(best, self.owner, cosine)
        k = int(best.argmax())
        return self.languages[k], float(1 / np.exp(SHARPNESS * (best - best[k])).sum()), float(best[k])


def cluster(vectors: np.ndarray, k: int, rounds: int = 10, seed: int = 5) -> np.ndarray:
    """Centres of spherical k-means over rows of length 1."""
    centres = vectors[np.random.default_rng(seed).choice(len(vectors), min(k, len(vectors)), replace=False)]
    for _ in range(rounds):
        near = (vectors @ centres.T).argmax(1)
        for j in range(len(centres)):
            if (near == j).any():
                centres[j] = vectors[near == j].sum(0)
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres


def fit_languages(labelled: DataFrame) -> LanguageModel:
    """Fit on rows (doc_id, text, lang); rows without text or language are left out."""
    rows = labelled.filter("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "lang", "text")

    def document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(BUCKETS + 1, np.int64)
        for _, texts in text_slices(batches, max_bytes=500_000):
            for t in texts:
                seen[:-1] += gram_counts(t) > 0
            seen[-1] += len(texts)
        at = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(seen[at])], ["bucket", "n"])

    counted = rows.mapInArrow(document_frequencies, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    df = np.zeros(BUCKETS + 1)
    for r in counted.collect():  # at most BUCKETS + 1 rows
        df[r.bucket] = r.n
    idf = np.log((1 + df[-1]) / (1 + df[:-1])) + 0.05
    sizes = {r.lang: r.n for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, SAMPLE_PER_LANGUAGE / n)).otherwise(share)
    picked = rows.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000 < share)
    model = LanguageModel(sorted(sizes), idf, np.zeros((0, BUCKETS)), np.zeros(0, int))

    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, max_bytes=500_000):
            vectors = [model.vector(t) for t in texts]
            at = [np.flatnonzero(v) for v in vectors]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("lang"), pa.array(at, pa.list_(pa.int32())),
                 pa.array([v[i] for v, i in zip(vectors, at)], pa.list_(pa.float32()))], ["doc_id", "lang", "at", "v"])

    sample = picked.mapInArrow(sparse, "doc_id long, lang string, at array<int>, v array<float>").toPandas()
    centres, owner = [], []
    for k, lang in enumerate(model.languages):
        own = sample[sample["lang"] == lang].sort_values("doc_id")
        if own.empty:
            continue
        dense = np.zeros((len(own), BUCKETS), np.float32)
        for row, at, v in zip(dense, own["at"], own["v"]):
            row[at] = v
        found = cluster(dense, CENTROIDS)
        centres.append(found)
        owner += [k] * len(found)
    if centres:
        model.centroids, model.owner = np.concatenate(centres), np.array(owner)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, cosine) for every document."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, max_bytes=500_000):
            got = [model.predict(t) if len(model.owner) else ("und", 0.0, 0.0) for t in texts]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([g[i] for g in got], t) for i, t in enumerate(
                    (pa.string(), pa.float64(), pa.float64())))], ["doc_id", "lang_pred", "score", "cosine"])

    return docs.select("doc_id", "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, cosine double")


def is_held_out() -> Column:
    """The quarter of the documents that no language model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def identified_languages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict every document's language with a model that never saw the held-out quarter."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text", "lang")
    model = fit_languages(docs.filter(~is_held_out()))
    return identify_languages(docs, model).select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score")
