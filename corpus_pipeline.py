"""Cleaning and packing of a document corpus, stage by stage.

Each stage takes (spark, docs, base_dir) and returns the documents it keeps; the
last one returns packed sequences.  Stages are written to Parquet and read back,
so each one plans on its own input and a stopped run has lost one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.joins import without
from paylens.llm.language_id import MIN_COSINE, fit_languages, identify_languages
from paylens.llm.line_dedup import deduplicate_lines
from paylens.llm.ngram_join import link_documents
from paylens.llm.packing import pack_documents
from paylens.llm.toxicity import REJECT, fit_toxicity, score_toxicity
from paylens.session import ensure_small_batches, shared_root


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the limit."""
    ensure_small_batches(spark)
    labels = spark.read.parquet(f"{base_dir}/labels.parquet")
    model = fit_toxicity(docs, labels)
    toxic = score_toxicity(docs, model, with_spans=False).filter(F.col("score") >= REJECT)
    return without(docs, toxic)


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents with letters that are near to a language the corpus names."""
    ensure_small_batches(spark)
    found = identify_languages(docs, fit_languages(docs))
    far = found.filter((F.col("lang_pred") == "und") | (F.col("cosine") < MIN_COSINE))
    return without(docs, far)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without lines that many of them share; those left without text go."""
    kept = deduplicate_lines(docs, batches=5)
    return kept.filter((F.col("n_dropped") == 0) | (F.btrim("text") != "")).withColumn(
        "n_chars", F.char_length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that with the largest doc_id.

    It is also the largest doc_id that keeps a line many documents shared, so the line's last copy stays with it.
    """
    ensure_small_batches(spark)
    links = link_documents(docs).select("doc_id", "component_id").checkpoint()
    last = links.groupBy("component_id").agg(F.max("doc_id").alias("doc_id"))
    return without(docs, links.join(last.select("doc_id"), "doc_id", "left_anti"))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token sequences for training, as pieces of documents."""
    ensure_small_batches(spark)
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table, in a new folder below the shared one."""
    root = f"{shared_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, base_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
