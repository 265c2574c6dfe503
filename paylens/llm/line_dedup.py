"""Removal of lines that repeat across documents, with levelled sorted runs of line hashes.

A store of runs remembers the lines of all documents added so far: each run is
a table of (line key, number of documents, largest doc_id), sorted by key.
Adding a batch of documents writes one small run; when a level holds
``FANOUT`` runs, they are merged into one run of the next level, so that a
lookup joins few runs and each line is rewritten a logarithmic number of times.
A batch is then cleaned against the runs: lines that are common and whose last
document is another one are dropped.

Only DataFrame functions are used.  Line keys are 128 bits of hashes.  A null
or empty text is one empty line.  Runs are written below the session's shared
checkpoint folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.session import shared_root

FANOUT = 4
MIN_CHARS = 40
MIN_DOCUMENTS = 5


def line_key(line: Column) -> Column:
    """The line without white space at its ends, A-Z as a-z."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    stripped = F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))
    # lower() is much faster, and the same where there is nothing but ASCII
    return F.when(F.char_length(stripped) == F.octet_length(stripped), F.lower(stripped)).otherwise(
        F.translate(stripped, upper, lower))


def line_hashes(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """(doc_id, position, k1, k2) of every line whose key has at least ``min_chars`` characters."""
    lines = docs.select("doc_id", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("position", "line"))
    keyed = lines.select("doc_id", "position", line_key(F.col("line")).alias("key")).filter(
        F.char_length("key") >= min_chars)
    return keyed.select("doc_id", "position", F.xxhash64("key").alias("k1"),
                        F.xxhash64(F.lit(1), "key").alias("k2"))


class LineRuns:
    """The levelled runs of one store, in a new folder of its own."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = f"{root or shared_root(spark)}/line-runs-{uuid.uuid4().hex}"
        self.levels: list[list[str]] = []
        self.written = 0

    def _write(self, run: DataFrame, level: int) -> None:
        path = f"{self.root}/run-{self.written}"
        self.written += 1
        run.sortWithinPartitions("k1", "k2").write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def add(self, lines: DataFrame) -> None:
        """Add the lines of new documents as a run, then merge levels that are full.

        A document's lines must all come in one batch.
        """
        self._write(lines.groupBy("k1", "k2", "doc_id").agg(F.lit(1).alias("one"))
                    .groupBy("k1", "k2").agg(F.count("one").alias("n_docs"), F.max("doc_id").alias("last_doc")), 0)
        level = 0
        while level < len(self.levels) and len(self.levels[level]) >= FANOUT:
            full, self.levels[level] = self.levels[level], []
            self._write(self._merged(full), level + 1)
            level += 1

    def _merged(self, paths: list[str]) -> DataFrame:
        runs = self.spark.read.parquet(*paths)
        return runs.groupBy("k1", "k2").agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def common(self, min_documents: int) -> DataFrame:
        """(k1, k2, last_doc) of lines found in at least ``min_documents`` documents, as a written table."""
        path = f"{self.root}/common-{uuid.uuid4().hex}"
        paths = [p for level in self.levels for p in level]
        self._merged(paths).filter(F.col("n_docs") >= min_documents).select("k1", "k2", "last_doc").write.parquet(path)
        return self.spark.read.parquet(path)


def drop_lines(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` with the (doc_id, position) lines taken out, plus n_lines and n_dropped.

    The text between two dropped lines is taken as one slice, so the work is linear in the document.
    """
    places = dropped.groupBy("doc_id").agg(F.array_sort(F.collect_list("position")).alias("_gone"))
    lines = F.split(F.coalesce(F.col("text"), F.lit("")), "\n")
    joined = docs.join(places, "doc_id", "left").withColumn("_lines", lines).withColumn(
        "_stops", F.concat(F.coalesce("_gone", F.array().cast("array<int>")), F.array(F.size("_lines"))))
    kept = F.flatten(F.transform("_stops", lambda stop, i: F.slice(
        F.col("_lines"), F.when(i == 0, 1).otherwise(F.get("_stops", i - 1) + 2),
        stop - F.when(i == 0, 0).otherwise(F.get("_stops", i - 1) + 1))))
    return (joined.withColumn("n_lines", F.size("_lines").cast("long"))
            .withColumn("n_dropped", (F.size("_stops") - 1).cast("long"))
            .withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
            .drop("_gone", "_lines", "_stops"))


def deduplicate_lines(docs: DataFrame, batches: int = 1, min_chars: int = MIN_CHARS,
                      min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Documents without their common lines, each of which stays only in the largest doc_id that holds it.

    The lines' hashes are added to the runs in ``batches`` parts of whole documents.
    """
    spark = docs.sparkSession
    runs = LineRuns(spark)
    hashed = f"{runs.root}/lines"
    part = F.pmod(F.xxhash64("doc_id"), F.lit(batches)).cast("int")
    line_hashes(docs, min_chars).withColumn("part", part).write.partitionBy("part").parquet(hashed)
    lines = spark.read.schema("doc_id long, position int, k1 long, k2 long, part int").parquet(hashed)
    for i in range(batches):
        runs.add(lines.filter(F.col("part") == i))
    hits = lines.join(runs.common(min_documents), ["k1", "k2"]).filter(F.col("doc_id") != F.col("last_doc"))
    return drop_lines(docs, hits.select("doc_id", "position"))


def deduplicate_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents after their common lines are dropped."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    return deduplicate_lines(docs, batches=5).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))


#: The same result in one query: what every document keeps.
DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
  SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
         generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS position
  FROM documents),
keyed AS (
  SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                      'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key FROM lines),
common AS (
  SELECT key, max(doc_id) AS last_doc FROM keyed WHERE length(key) >= 40
  GROUP BY key HAVING count(DISTINCT doc_id) >= 5),
marked AS (
  SELECT k.*, c.key IS NOT NULL AND k.doc_id <> c.last_doc AS gone FROM keyed k LEFT JOIN common c USING (key))
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (gone) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT gone), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
