"""How quality filters interact: what each removes in every order in which they can be applied.

Each document is reduced to a mask of the filters that it fails, and documents
with equal masks to one cell with counts, so that the corpus is read once.  A
recursive query then builds all orders of the filters: it extends each series
by every filter not yet in it and carries the mask of the filters applied so
far.  These few series go to each language's cells, from which every step's
figures are read.  The work after the first pass depends on the numbers of
filters and languages, not on that of documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.session import ensure_checkpoint_dir

WORD_GAP = r"[\x20\x09-\x0D]+"


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at one text alone, by letter, each as its condition of failure."""
    words = F.array_remove(F.split(text, WORD_GAP), "")
    capitals = F.char_length(text) - F.char_length(F.regexp_replace(text, "[A-Z]", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * F.char_length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


REPEATED = "E"
FILTERS = "ABCDE"


def bits_of(failures: dict[str, Column]) -> Column:
    """The sum of the bits of the failed filters."""
    return sum((F.when(c, F.lit(1 << FILTERS.index(k))).otherwise(0) for k, c in failures.items()), F.lit(0))


def failure_cells(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, mask, n, good, toxic): documents of each language by the filters they fail.

    A text fails as repeated where a document with a smaller id has the same text; fingerprints of 256 bits stand for
    texts.  Its first holder is found by a minimum per text, which copies of one text reach already reduced, and
    joined by id, so that no group of copies is gathered.
    """
    text = F.coalesce("text", F.lit(""))
    ensure_checkpoint_dir(docs.sparkSession)
    read = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("text_hash"),
                       bits_of(text_failures(text)).alias("bits")).checkpoint()
    first = read.groupBy("text_hash").agg(F.min("doc_id").alias("doc_id")).withColumn("is_first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max(F.expr("int(quality = 1)")).alias("good"), F.max(F.expr("int(toxic = 1)")).alias("toxic"))
    repeated = F.when(F.col("doc_id").isNotNull() & F.col("is_first").isNull(), 1 << FILTERS.index(REPEATED)).otherwise(0)
    return (read.join(first, ["doc_id", "text_hash"], "left").join(marks, "doc_id", "left")
            .groupBy("part", (F.col("bits") + repeated).alias("mask"))
            .agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                 F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))


# Every series of filters without repetition: its last filter, and the bits of those before it.  `filters` holds the
# letters and their bits.
SERIES_SQL = """
WITH RECURSIVE series(filter_order, before, step, letter, bit) AS (
    SELECT '', 0, 0, '', 0
  UNION ALL
    SELECT s.filter_order || f.letter, s.before | s.bit, s.step + 1, f.letter, f.bit
    FROM series s JOIN {filters} f ON (s.before | s.bit) & f.bit = 0
)
SELECT * FROM series WHERE step > 0
"""

# The figures of a series' last step, from an array with one language's cells (at most one for each mask).
FIGURES = {
    "kept": "aggregate(cells, 0L, (x, c) -> x + if(c.mask & (before | bit) = 0, c.n, 0L))",
    "removed": "aggregate(cells, 0L, (x, c) -> x + if(c.mask & bit != 0 AND c.mask & before = 0, c.n, 0L))",
    "redundant": "aggregate(cells, 0L, (x, c) -> x + if(c.mask & bit != 0 AND c.mask & before != 0, c.n, 0L))",
    "unique_fails": "aggregate(cells, 0L, (x, c) -> x + if(c.mask = bit, c.n, 0L))",
    "good_lost": "aggregate(cells, 0L, (x, c) -> x + if(c.mask & bit != 0 AND c.mask & before = 0, c.good, 0L))",
    "toxic_lost": "aggregate(cells, 0L, (x, c) -> x + if(c.mask & bit != 0 AND c.mask & before = 0, c.toxic, 0L))",
}


def filter_orders(cells: DataFrame) -> DataFrame:
    """One row per part, order of all filters and step, with the figures of that step."""
    spark = cells.sparkSession
    ensure_checkpoint_dir(spark)
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells")).checkpoint()
    filters = spark.createDataFrame([(k, 1 << i) for i, k in enumerate(FILTERS)], "letter string, bit int").coalesce(1)
    series = spark.sql(SERIES_SQL, filters=F.broadcast(filters)).checkpoint()
    whole = series.filter(F.col("step") == len(FILTERS)).select(
        "filter_order", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))).alias("step"))
    steps = whole.withColumn("series", F.expr("left(filter_order, step)")).join(
        F.broadcast(series.drop("step").withColumnRenamed("filter_order", "series")), "series")
    figures = parts.crossJoin(F.broadcast(steps)).select(
        "part", "filter_order", "step", "letter", *(F.expr(e).alias(c) for c, e in FIGURES.items()))
    total = figures.groupBy("part", "letter").agg(F.sum("removed").alias("shapley"))
    return figures.join(total, ["part", "letter"]).select("part", "filter_order", "step", *FIGURES, "shapley")


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of documents (doc_id, text, lang) with labels (doc_id, quality, toxic).

    Null texts count as empty, a null language as the part '', and documents without label as neither good nor toxic.
    A null id is never a repeat.  Other columns are not read; an empty table has no parts and so no rows.
    """
    return filter_orders(failure_cells(docs, labels))


def filter_interactions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Audit the five filters over all documents."""
    return filter_interactions(*(spark.read.parquet(f"{base_dir}/{t}.parquet") for t in ("documents", "labels")))


# The same audit for DuckDB, from masks over every order written out.
FILTER_INTERACTIONS_SQL = r"""
WITH words AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS t, regexp_extract_all(t, '[^\x20\x09-\x0D]+') AS w
    FROM documents
), masks AS (
    SELECT words.part, coalesce(quality = 1, false) AS good, coalesce(toxic = 1, false) AS toxic,
           (len(w) < 200)::INT + 2 * (100 * len(list_distinct(w)) < 50 * len(w))::INT
           + 4 * (100 * length(regexp_replace(t, '[^A-Z]', '', 'g')) > 3 * length(t))::INT
           + 8 * regexp_matches(t, '[#$%&*|]')::INT + 16 * (doc_id > min(doc_id) OVER (PARTITION BY t))::INT AS mask
    FROM words LEFT JOIN labels USING (doc_id)
), cells AS (
    SELECT part, mask, count(*) AS n, count(*) FILTER (good) AS good, count(*) FILTER (toxic) AS toxic FROM masks GROUP BY ALL
), letter(l, b) AS (VALUES ('A', 1), ('B', 2), ('C', 4), ('D', 8), ('E', 16)
), steps AS (
    SELECT v.l || w.l || x.l || y.l || z.l AS filter_order, unnest([1, 2, 3, 4, 5]) AS step,
           unnest([v.b, w.b, x.b, y.b, z.b]) AS bit,
           unnest([0, v.b, v.b + w.b, v.b + w.b + x.b, v.b + w.b + x.b + y.b]) AS before
    FROM letter v, letter w, letter x, letter y, letter z WHERE v.b | w.b | x.b | y.b | z.b = 31
), figures AS (
    SELECT part, filter_order, step, bit,
           sum(n) FILTER (mask & (before | bit) = 0) AS kept,
           sum(n) FILTER (mask & bit > 0 AND mask & before = 0) AS removed,
           sum(n) FILTER (mask & bit > 0 AND mask & before > 0) AS redundant,
           sum(n) FILTER (mask = bit) AS unique_fails,
           sum(good) FILTER (mask & bit > 0 AND mask & before = 0) AS good_lost,
           sum(toxic) FILTER (mask & bit > 0 AND mask & before = 0) AS toxic_lost
    FROM cells, steps GROUP BY ALL
)
SELECT part, filter_order, step::INT AS step, coalesce(kept, 0)::BIGINT AS kept, coalesce(removed, 0)::BIGINT AS removed,
       coalesce(redundant, 0)::BIGINT AS redundant, coalesce(unique_fails, 0)::BIGINT AS unique_fails,
       coalesce(good_lost, 0)::BIGINT AS good_lost, coalesce(toxic_lost, 0)::BIGINT AS toxic_lost,
       coalesce(sum(removed) OVER (PARTITION BY part, bit), 0)::BIGINT AS shapley
FROM figures
"""
