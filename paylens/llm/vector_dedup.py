"""Near-duplicate vectors by spherical k-means cells and blocked cosine products.

Equal vectors are collapsed first.  The distinct ones are assigned to cells
around k-means centres fitted on a sample.  A vector also visits every other
cell that can hold a partner: partners with cosine >= t lie within
sqrt(2 - 2t) of each other, so a cell whose border is farther away than that
holds none, and no link is lost.  Within a cell, blocks of its own vectors meet
blocks of its visitors, each pair in a task of bounded size that computes their
cosines as a matrix product.  It returns counts and a few edges that span the
groups, never all pairs.

Vectors without any structure visit nearly all cells, so a cell is as large as a
task can hold: each vector is sent about twice for every ``ROWS_PER_CELL`` rows
of the table, in its own type.

The sample has at most about ``SAMPLE`` rows.  Null vectors, zero vectors and
vectors with null or non-finite components link with nothing.  Vectors of each
length are compared among themselves.  Other columns are not read, and an empty
table gives an empty result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.language_id import cluster
from paylens.llm.text_batches import mix
from paylens.llm.vectors import unit_rows, usable, widths
from paylens.operators.components import connected_components
from paylens.session import ensure_checkpoint_dir

SAMPLE = 20_000
ROWS_PER_CELL = 16_000
MAX_CELLS = 4_096
BLOCK = 32_000
HOT_SHARE = 1_000  # a vector is hot if its copies make up this part of all rows; there are no more such vectors than that
PRODUCTS = 4_000_000  # cosines held at once


def cell_visits(unit: np.ndarray, centres: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, cell, home) of each row's own cell and of all cells whose border lies within ``reach``."""
    near = unit @ centres.T
    home = near.argmax(1)
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 1e-18))
    border = (near[np.arange(len(unit)), home][:, None] - near) / apart[home]
    row, cell = np.nonzero((border <= reach + 1e-9) | (np.arange(len(centres)) == home[:, None]))
    return row, cell, home[row] == cell


def spanning_edges(hit: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Edges that connect all rows which the true cells of ``hit`` connect, at most one for each row.

    Labels spread over the hits until they settle; every row is then tied to its group's label.
    """
    rows, columns = hit.any(1), hit.any(0)
    hit, left, right = hit[rows][:, columns], left[rows], right[columns]
    a, b = left.copy(), right.copy()
    while True:
        new_a = np.minimum(a, np.where(hit, b[None, :], np.iinfo(np.int64).max).min(1, initial=np.iinfo(np.int64).max))
        new_b = np.minimum(b, np.where(hit, new_a[:, None], np.iinfo(np.int64).max).min(0, initial=np.iinfo(np.int64).max))
        if (new_a == a).all() and (new_b == b).all():
            break
        a, b = new_a, new_b
    src, dst = np.concatenate((left, right)), np.concatenate((a, b))
    return src[src != dst], dst[src != dst]


def link_vectors(rows: DataFrame, threshold: float = 0.95, vector: str = "embedding", rows_per_cell: int = ROWS_PER_CELL,
                 block: int = BLOCK) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row: one vector of each group is kept."""
    ensure_checkpoint_dir(rows.sparkSession)
    good = rows.select("vec_id", F.col(vector).alias("v")).filter(usable("v")).filter(F.exists("v", lambda x: x != 0))
    linked = reduce(DataFrame.unionAll, [
        link_equal_lengths(good.filter(F.size("v") == width), width, threshold, rows_per_cell, block)
        for width in widths(good, "v")])
    return rows.select("vec_id").join(linked, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"))


def link_equal_lengths(good: DataFrame, width: int, threshold: float, rows_per_cell: int, block: int) -> DataFrame:
    """(vec_id, n_links, component_id) of usable vectors v that all have ``width`` components."""
    copies = good.groupBy("v").agg(F.min("vec_id").alias("rep"), F.count("*").alias("weight")).checkpoint()
    total = copies.count()
    reach = math.sqrt(2 - 2 * threshold)
    kind = good.schema["v"].dataType.simpleString()

    sample = copies.filter(F.pmod(F.xxhash64("rep"), F.lit(1_000_000)) < 1_000_000 * SAMPLE / max(total, 1)) \
        .select("rep", "v").toPandas().sort_values("rep")
    points = np.array(sample["v"].tolist(), np.float64).reshape(len(sample), width)
    centres = np.zeros((0, width))
    if len(points):
        centres = cluster(points / np.linalg.norm(points, axis=1, keepdims=True),
                          max(1, min(MAX_CELLS, total // rows_per_cell)))

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        """Parts of the batches with (row, cell, home) of all visits."""
        step = max(1, PRODUCTS // max(len(centres), 1))
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                part = batch.slice(start, step)
                yield part, *cell_visits(unit_rows(part.column("v")), centres, reach)

    def count_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros((2, len(centres)), np.int64)
        for _, _, cell, home in visits(batches):
            n += [np.bincount(cell[home], minlength=len(centres)), np.bincount(cell, minlength=len(centres))]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(centres))), *map(pa.array, n)], ["cell", "own", "visitors"])

    blocks = np.ones((2, len(centres)), np.int64)  # blocks of own vectors and of visitors in each cell
    for r in copies.select("v").mapInArrow(count_visits, "cell long, own long, visitors long").groupBy("cell").agg(
            F.sum("own").alias("own"), F.sum("visitors").alias("visitors")).collect():  # at most MAX_CELLS rows
        blocks[:, r.cell] = [max(1, -(-n // block)) for n in (r.own, r.visitors)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each vector once for every task that compares it, as a cell's own or as its visitor."""
        for part, row, cell, home in visits(batches):
            draw = mix(part.column("rep").to_numpy().astype(np.uint64)) >> np.uint64(2)
            for own, r, c in ((True, row[home], cell[home]), (False, row, cell)):
                mine, others = blocks[:, c] if own else blocks[::-1, c]
                r, c, mine = (np.repeat(x, others) for x in (r, c, mine))
                first = np.cumsum(others) - others
                pair = [(draw[r] % mine.astype(np.uint64)).astype(np.int64), np.arange(len(r)) - np.repeat(first, others)]
                at = pa.array(r)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c), *map(pa.array, pair if own else pair[::-1]), pa.array(np.full(len(r), own)),
                     part.column("rep").take(at), part.column("weight").take(at), part.column("v").take(at)],
                    ["cell", "i", "j", "own", "rep", "weight", "v"])

    def compare(table: pa.Table) -> pa.Table:
        """Visitors' numbers of links as ('n') and edges that span the groups, for one pair of blocks."""
        own = table.column("own").to_numpy()
        ids, weight = (table.column(c).to_numpy() for c in ("rep", "weight"))
        x = unit_rows(table.column("v"))
        a, b = np.flatnonzero(~own), np.flatnonzero(own)
        src, dst, n = [], [], []
        step = max(1, PRODUCTS // max(len(b), 1))
        for start in range(0, len(a) if len(b) else 0, step):
            part = a[start:start + step]
            hit = x[part] @ x[b].T >= threshold
            hit &= ids[part][:, None] != ids[b][None, :]
            some = hit.any(1)
            s, d = spanning_edges(hit, ids[part], ids[b])
            src += [ids[part[some]], s]
            dst += [ids[part[some]], d]
            n += [hit[some] @ weight[b], np.zeros(len(s), np.int64)]
        return pa.table({k: pa.array(np.concatenate([*c, np.zeros(0, np.int64)]).astype(np.int64))
                         for k, c in (("src", src), ("dst", dst), ("n", n))})

    dealt = copies.mapInArrow(deal, f"cell long, i long, j long, own boolean, rep long, weight long, v {kind}")
    found = dealt.groupBy("cell", "i", "j").applyInArrow(compare, "src long, dst long, n long").checkpoint()
    counts = found.filter("n > 0").groupBy(F.col("src").alias("rep")).agg(F.sum("n").alias("others"))
    groups = connected_components(found.filter("src <> dst")).select(F.col("node").alias("rep"), "component_id")
    of_rep = copies.join(counts, "rep", "left").join(groups, "rep", "left").select(
        "v", "weight", (F.coalesce("others", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component_id", "rep").alias("component_id")).checkpoint()
    # Rows of vectors with very many copies stay where they are; their vectors are few by definition.
    rows = good.count()
    is_hot = F.col("weight") * HOT_SHARE > max(rows, HOT_SHARE)
    hot = F.broadcast(of_rep.filter(is_hot).drop("weight"))
    spread = good.join(hot.select("v"), "v", "left_anti").join(of_rep.filter(~is_hot), "v")
    return good.join(hot, "v").select("vec_id", "n_links", "component_id").unionAll(
        spread.select("vec_id", "n_links", "component_id"))


def linked_vectors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate groups over all embeddings, whatever their labels."""
    return link_vectors(spark.read.parquet(f"{base_dir}/embeddings.parquet").select("vec_id", "embedding"))
