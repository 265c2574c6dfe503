"""Exact top-k search by inner product with a pivot table.

Every vector's distances to many pivots are computed once.  For a query q and a
candidate x, the triangle inequality gives |d(q,p) - d(x,p)| <= d(q,x) for each
pivot p; the largest of these lower bounds on the distance is an upper bound on
the inner product, (|q|^2 + |x|^2 - d^2) / 2.  Candidates are evaluated in the
order of their bounds, and a query stops once its k-th best score is above all
bounds that are left.  The result is exact: bounds only decide what needs no
evaluation, and equal scores go to the smaller id.

Candidates are split into blocks, which meet blocks of queries in tasks of
bounded size; each returns k rows for each query.  Vectors are integers; where
components are too large for exact products of doubles, scores are summed as
integers of any size, and those beyond 64 bits are read as the nearest 64-bit
integer.

Rows without vector take no part, other columns are not read, and an empty table
gives an empty result.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from paylens.llm.vectors import lists, matrix, usable, widths

PIVOTS = 48
CANDIDATE_BLOCK = 16_000
QUERY_BLOCK = 2_000
STEP = 256  # candidates evaluated at a time
EXACT = 2.0 ** 52  # sums of products below it are exact in double precision


def exact_products(rows: np.ndarray, floats: np.ndarray, q: np.ndarray, squares: np.ndarray) -> np.ndarray:
    """Inner products of whole-number rows with q; ``squares`` are |row|^2 + |q|^2."""
    large = squares >= EXACT
    out = np.where(large, 0, floats @ q.astype(np.float64)).astype(np.int64)
    for i in np.flatnonzero(large):
        out[i] = max(-2**63, min(2**63 - 1, sum(map(operator.mul, rows[i].tolist(), q.tolist()))))
    return out


def search_block(queries: np.ndarray, query_ids: np.ndarray, query_pivots: np.ndarray, rows: np.ndarray,
                 row_ids: np.ndarray, row_pivots: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query_id, vec_id, score) of each query's k best rows of one block."""
    out_q, out_v, out_s = [], [], []
    floats = rows.astype(np.float64)
    norms = (floats * floats).sum(1)
    farthest = row_pivots.max(1, initial=0)
    for q, qid, qp in zip(queries, query_ids, query_pivots):
        bound = np.abs(row_pivots[:, 0] - qp[0])
        for p in range(1, row_pivots.shape[1]):
            np.maximum(bound, np.abs(row_pivots[:, p] - qp[p]), out=bound)
        q_float = q.astype(np.float64)
        squares = q_float @ q_float + norms
        apart = np.maximum(bound - 1e-3 - 1e-6 * (farthest + qp.max()), 0).astype(np.float64)  # distances are rounded
        most = (squares - apart ** 2) / 2 + 1
        most[squares >= EXACT] = np.inf
        order = np.argsort(-most)
        ids, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for start in range(0, len(order), STEP):
            part = order[start:start + STEP]
            if len(scores) >= k and most[part[0]] < scores[k - 1]:
                break
            part = part[row_ids[part] != qid]
            ids = np.concatenate((ids, row_ids[part]))
            scores = np.concatenate((scores, exact_products(rows[part], floats[part], q, squares[part])))
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
        out_q.append(np.full(len(ids), qid)); out_v.append(ids); out_s.append(scores)
    return tuple(np.concatenate([*x, np.zeros(0, np.int64)]).astype(np.int64) for x in (out_q, out_v, out_s))


def top_inner_products(rows: DataFrame, is_query: Column, k: int = 5, candidate_block: int = CANDIDATE_BLOCK,
                       query_block: int = QUERY_BLOCK) -> DataFrame:
    """(query_id, rank, vec_id, score): for every query row, the k other rows with the highest inner product.

    ``rows`` has vec_id and v, an array of whole numbers; ties go to the smaller vec_id.
    Partners are rows with a vector of the query's length.
    """
    rows = rows.filter("v IS NOT NULL")
    return reduce(DataFrame.unionAll, [
        search_equal_lengths(rows.filter(F.size("v") == width), width, is_query, k, candidate_block, query_block)
        for width in widths(rows, "v")])


def search_equal_lengths(rows: DataFrame, width: int, is_query: Column, k: int, candidate_block: int,
                         query_block: int) -> DataFrame:
    """``top_inner_products`` of rows whose vectors all have ``width`` components."""
    total = rows.count()
    chosen = rows.filter(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < 1_000_000 * 4 * PIVOTS / max(total, 1)) \
        .orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).toPandas()
    pivots = np.array(chosen["v"].tolist(), np.float64).reshape(len(chosen), width)
    if not len(pivots):
        pivots = np.zeros((1, width))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = matrix(batch.column("v"))
            if len(x):
                d = (x * x).sum(1)[:, None] + (pivots * pivots).sum(1) - 2 * x @ pivots.T
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, lists(np.sqrt(np.maximum(d, 0)), pa.float32())], [*batch.schema.names, "to_pivots"])

    table = rows.select("vec_id", "v", is_query.alias("query")).mapInArrow(
        measure, f"vec_id long, v {rows.schema['v'].dataType.simpleString()}, query boolean, to_pivots array<float>")
    row_blocks = max(1, -(-total // candidate_block))
    query_blocks = max(1, -(-rows.filter(is_query).count() // query_block))
    draw = F.xxhash64("vec_id")
    # each block of queries meets each block of candidates in one group
    candidates = table.select("vec_id", "v", "to_pivots", F.pmod(draw, F.lit(row_blocks)).alias("block"),
                              F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))).alias("part"))
    queries = table.filter("query").select(
        "vec_id", "v", "to_pivots", F.explode(F.sequence(*(F.lit(n).cast("long") for n in (0, row_blocks - 1)))).alias("block"),
        F.pmod(draw, F.lit(query_blocks)).cast("int").alias("part"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        sides = []
        for t in (left, right):
            sides += [matrix(t.column("v"), np.int64), t.column("vec_id").to_numpy(), matrix(t.column("to_pivots"), np.float32)]
        found = search_block(*sides, k) if left.num_rows and right.num_rows else [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, found))))

    best = queries.groupBy("block", "part").cogroup(candidates.groupBy("block", "part")).applyInArrow(
        search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 best partners of every 50th embedding, over vectors scaled to whole 256ths."""
    rows = spark.read.parquet(f"{base_dir}/embeddings.parquet").filter(usable("embedding"))
    limit = rows.agg(F.max(F.array_max(F.transform("embedding", lambda x: F.abs(x.cast("double")))))).first()[0] or 0
    kind = "int" if limit < 2**22 else "long"
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast(kind))
    return top_inner_products(rows.select("vec_id", whole.alias("v")), F.col("vec_id") % 50 == 0)
