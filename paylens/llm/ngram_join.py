"""Near-duplicate documents by a grouped prefix join on word n-grams.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold.  Steps:

1. Documents with equal sets are collapsed into one class.
2. Every class shows a prefix of its set: its smallest shingle hashes, as many
   as it takes for linked sets to have a known number of them in common.
3. Shingles that only one prefix holds are set aside; classes with too few
   shared ones can have no partner.  The rest put their rarest prefix shingles
   first and keep those of which linked sets must share at least one.
4. Classes with equal size and equal prefix form one group.  Groups that share
   a prefix shingle are tied to that shingle's first group, which gathers every
   possible pair in one family without listing pairs.
5. In large corpora chance ties chain unlike classes into one large family.
   The members of families beyond ``BLOCK`` show their whole sets, and steps 3
   and 4 are repeated with these: only near copies stay together.
6. Families are expanded to their members, whose whole sets are compared in
   blocks; a family still beyond ``BLOCK`` members is split into blocks that
   meet pairwise.  Blocks return edges that span the linked groups, not all pairs.

Shingles are 64-bit hashes.  Null texts and texts without words have an empty
set and link with nothing.  No link is lost and none is estimated.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from paylens.llm.joins import narrow_side, without
from paylens.llm.text_batches import mix, shingle_sets, text_slices
from paylens.llm.vector_dedup import spanning_edges
from paylens.operators.components import connected_components
from paylens.session import ensure_checkpoint_dir

BLOCK = 1000
SLICE = 500_000  # bytes of text read at once


def least_common(n: int, percent: int) -> int:
    """The fewest shingles that a set of n has in common with a linked one."""
    return -(-n * percent // 100)


def shared_in_prefix(n: int, percent: int) -> int:
    """How many prefix shingles of a set of n are sure to be in its partner's prefix.

    More would set aside more classes, but make all prefixes longer.
    """
    return (n - least_common(n, percent)) // 2 + 1


def prefix_length(n: int, percent: int) -> int:
    """Long enough for the share that the largest possible partner asks for."""
    largest = n * 100 // percent
    return min(n, n - least_common(n, percent) + shared_in_prefix(largest, percent))


def _sets(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(doc_id, n, k1, k2, prefix): the set's size, a 128-bit digest of it, and its prefix."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, max_bytes=SLICE):
            sets = shingle_sets(texts, size)
            k1 = np.array([s.sum() for s in sets], np.uint64)
            k2 = np.array([mix(s * np.uint64(7)).sum() for s in sets], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(s) for s in sets], pa.int32()),
                 pa.array(k1.view(np.int64)), pa.array(k2.view(np.int64)),
                 pa.array([s[:prefix_length(len(s), percent)].view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["doc_id", "n", "k1", "k2", "prefix"])

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id long, n int, k1 long, k2 long, prefix array<long>")


def link_sets(ids: np.ndarray, side: np.ndarray, sets: list[np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges that span the linked groups between two blocks (side 0 and 1), or within one block (side 0 alone)."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, held = np.unique(np.concatenate([*sets, np.zeros(0, np.int64)]), return_inverse=True, return_counts=True)
    shared = held[column] > 1  # what only one set holds can't be in common
    owner, column = owner[shared], column[shared]
    column = np.unique(column, return_inverse=True)[1]
    a = np.flatnonzero(side == 0)
    b = np.flatnonzero(side == 1) if side.any() else a
    common = np.zeros((len(a), len(b)), np.float32)
    row_a, row_b = np.full(len(sets), -1), np.full(len(sets), -1)
    row_a[a], row_b[b] = np.arange(len(a)), np.arange(len(b))
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    width = 1024
    for first in range(0, column[-1] + 1 if len(column) else 0, width):
        s = slice(*np.searchsorted(column, [first, first + width]))
        x = np.zeros((len(a), width), np.float32)
        y = np.zeros((len(b), width), np.float32)
        for grid, rows in ((x, row_a), (y, row_b)):
            r = rows[owner[s]]
            grid[r[r >= 0], column[s][r >= 0] - first] = 1
        common += x @ y.T
    union = sizes[a][:, None] + sizes[b][None, :] - common
    hit = (100 * common.astype(np.int64) >= percent * union.astype(np.int64)) & (ids[a][:, None] != ids[b][None, :])
    return spanning_edges(hit, ids[a], ids[b])


def _whole_sets(docs: DataFrame, chosen: DataFrame, size: int) -> DataFrame:
    """The rows of ``chosen``, which name documents by doc_id, each with its document's whole ``set``."""
    names = chosen.columns

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, max_bytes=SLICE):
            found = [s.view(np.int64) for s in shingle_sets(texts, size)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), pa.array(found, pa.list_(pa.int64()))], [*names, "set"])

    schema = StructType([*chosen.schema.fields, StructField("set", ArrayType(LongType()))])
    return docs.select("doc_id", "text").join(narrow_side(chosen), "doc_id").select(*names, "text").mapInArrow(read, schema)


def tied_families(shown: DataFrame) -> DataFrame:
    """(rep, n, family, members): families of two classes or more that hold every possible pair.

    ``shown`` has a row for each class: rep, the size n of its set, the shingles that it shows, and how many of these
    any linked class is sure to show as well (``needed``).
    """
    entries = shown.select("rep", F.explode("shingles").alias("h"))
    held = entries.groupBy("h").agg(F.count("*").alias("held")).filter("held > 1").checkpoint()

    # of p shown shingles, r are sure to be shared: one of the p - r + 1 rarest is among them
    known = entries.join(held, "h").groupBy("rep").agg(F.array_sort(F.collect_list(F.struct("held", "h"))).alias("shared"))
    wanted = F.size("shared") - F.col("needed") + 1
    prefixes = known.join(shown.select("rep", "n", "needed"), "rep").filter(wanted > 0).select(
        "rep", "n", F.transform(F.slice("shared", 1, wanted), lambda s: s.h).alias("prefix"))
    members = prefixes.withColumn("k", F.xxhash64("prefix")).checkpoint()
    groups = members.groupBy("n", "k").agg(F.min("rep").alias("head"), F.any_value("prefix").alias("prefix")).checkpoint()
    postings = groups.select("head", F.explode("prefix").alias("h"))
    hubs = postings.groupBy("h").agg(F.min("head").alias("hub"), F.count("*").alias("heads")).filter("heads > 1")
    ties = postings.join(hubs.select("h", "hub").checkpoint(), "h").select("head", "hub").distinct().filter("head <> hub")
    tied = connected_components(ties, "head", "hub").select(F.col("node").alias("head"), F.col("component_id").alias("family"))
    grown = (members.join(groups.select("n", "k", "head"), ["n", "k"]).join(tied, "head", "left")
             .select("rep", "n", F.coalesce("family", "head").alias("family")).checkpoint())
    counted = grown.groupBy("family").agg(F.count("*").alias("members")).filter("members > 1")
    return grown.join(counted, "family").select("rep", "n", "family", "members").checkpoint()


def possible_families(docs: DataFrame, classes: DataFrame, size: int, percent: int, block: int = BLOCK) -> DataFrame:
    """(rep, n, family, members) for classes (doc_id, n, prefix); those in families beyond ``block`` are tied by whole sets."""
    needed = F.floor((F.col("n") - F.ceil(F.col("n") * percent / 100)) / 2).cast("int") + 1
    families = tied_families(classes.select(
        F.col("doc_id").alias("rep"), "n", F.col("prefix").alias("shingles"), F.least(needed, F.size("prefix")).alias("needed")))
    large = families.filter(F.col("members") > block)
    if large.isEmpty():
        return families
    whole = _whole_sets(docs, large.select(F.col("rep").alias("doc_id"), "n").distinct(), size).checkpoint()
    least = F.ceil(F.col("n") * percent / 100).cast("int")
    return families.filter(F.col("members") <= block).unionByName(tied_families(whole.select(
        F.col("doc_id").alias("rep"), "n", F.col("set").alias("shingles"), least.alias("needed"))))


def link_documents(docs: DataFrame, size: int = 5, percent: int = 80, block: int = BLOCK) -> DataFrame:
    """(doc_id, n_shingles, component_id): the smallest doc_id that links lead to, the document itself included."""
    ensure_checkpoint_dir(docs.sparkSession)
    sets = _sets(docs, size, percent).checkpoint()
    classes = sets.filter("n > 0").groupBy("n", "k1", "k2").agg(F.min("doc_id").alias("rep")).checkpoint()
    copies = sets.select("doc_id", "n", "k1", "k2").join(classes, ["n", "k1", "k2"]).filter("doc_id <> rep")
    families = possible_families(docs, without(sets, copies), size, percent, block)

    # small families share blocks; a large one has blocks of its own that meet pairwise
    packs = (families.count() or 1) // block + 1
    blocks = F.when(F.col("members") <= block, 1).otherwise(F.ceil(F.col("members") / block)).cast("int")
    placed = (families.withColumn("blocks", blocks)
              .withColumn("own", F.pmod(F.xxhash64("rep"), "blocks").cast("int"))
              .withColumn("pack", F.when(F.col("blocks") > 1, F.col("family"))
                          .otherwise(-1 - F.pmod(F.xxhash64("family"), F.lit(packs))))
              .select(F.col("rep").alias("doc_id"), "pack", "own", "blocks"))
    compared = (_whole_sets(docs, placed, size)
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
                .withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other")))

    def compare(table: pa.Table) -> pa.Table:
        ids, own = table.column("doc_id").to_numpy(), table.column("own").to_numpy()
        flat = table.column("set").combine_chunks()
        values, offsets = flat.values.to_numpy(), flat.offsets.to_numpy()
        side = (own != table.column("i")[0].as_py()).astype(int)
        src, dst = link_sets(ids, side, [values[a:b] for a, b in zip(offsets[:-1], offsets[1:])], percent)
        return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})

    edges = compared.groupBy("pack", "i", "j").applyInArrow(compare, "src long, dst long")
    joined = connected_components(edges).select(F.col("node").alias("rep"), "component_id")
    named = classes.join(joined, "rep", "left").select(
        "n", "k1", "k2", F.coalesce("component_id", "rep").alias("component_id")).checkpoint()
    return sets.join(named, ["n", "k1", "k2"], "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def linked_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate documents over shingles of four words and a similarity of 0.85."""
    return link_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), size=4, percent=85)
