"""Packing of documents into as few training sequences as possible by a grouping genetic algorithm.

A sequence is a bin of fixed size, a document (its ids and an end id) an item.
Only a document longer than a sequence is cut: into whole sequences behind a
first piece that holds the rest.  Whole sequences need no search.

The other pieces are dealt out at random to blocks of about ``BLOCK`` pieces.  A
block is evolved on several islands, each with packings of its own: a crossover
puts well-filled bins of one packing whole into another, dissolves the bins that
held the same pieces, and puts displaced pieces where they fit best.  Between
epochs each island receives the best packing of its neighbour.  A block is
finished once no packing can have fewer bins.  What remains in a block's
emptiest bin is pooled with that of other blocks and packed once more.

The work is linear in the number of pieces, and a task holds one block at a
time.  Pieces are written once, so blocks stay the same when tasks are repeated.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.llm.bpe import byte_alphabet
from paylens.llm.text_batches import text_slices
from paylens.session import ensure_checkpoint_dir

BLOCK = 4096
ISLANDS = 2
EPOCHS = 2
WORDS = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


def byte_tokenizer_path(path: str | None) -> str:
    """The given file, else the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


_encodings: dict[str, tiktoken.Encoding] = {}


def byte_encoding(path: str) -> tiktoken.Encoding:
    """A byte-level tokenizer file of the tokenizers library, for the faster tiktoken; built once in each process."""
    if path not in _encodings:
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab = spec["model"]["vocab"]
        merged = [vocab["".join(m.split(" ") if isinstance(m, str) else m)] for m in spec["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError(f"{path}: ids must follow the order of the merge rules")
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        code = {c: i for i, c in enumerate(byte_alphabet())}
        ranks = {bytes(code[c] for c in t): i for t, i in vocab.items() if t not in special}
        _encodings[path] = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ranks, special_tokens=special)
    return _encodings[path]


def token_pieces(docs: DataFrame, window: int = 2048, end_id: int = 0, tokenizer: str | None = None,
                 keep_ids: bool = True) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32, item): every document's ids, cut only where they exceed a window.

    ``item`` numbers the pieces.  With ``keep_ids`` the ids follow in a column of their own.
    """
    path = byte_tokenizer_path(tokenizer)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_encoding(path)
        item = TaskContext.get().partitionId() << 40
        for batch, texts in text_slices(batches):
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), texts):
                ids = np.append(encoding.encode_to_numpy(text, allowed_special="all"), end_id).astype("<u4")
                edges = [0, *range(len(ids) % window or window, len(ids) + 1, window)]
                for k, (a, b) in enumerate(zip(edges, edges[1:])):
                    rows.append((doc, k, a, b - a, zlib.crc32(ids[a:b]), item, *([ids[a:b].astype(np.int32)] * keep_ids)))
                    item += 1
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "item", "ids"][:6 + keep_ids]
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long, item long" + ", ids array<int>" * keep_ids)


class Packing:
    """One way to pack items: the bin of every item and how full each bin is."""

    def __init__(self, lengths: np.ndarray, window: int, bin_of: np.ndarray | None = None):
        self.lengths, self.window = lengths, window
        self.bin_of = np.full(len(lengths), -1, np.int32) if bin_of is None else bin_of.astype(np.int32)
        self.fill = np.bincount(self.bin_of[self.bin_of >= 0], lengths[self.bin_of >= 0]).astype(np.int64)

    def best_fit(self, items: np.ndarray) -> None:
        """Put items one after another into the fullest bin that has room, else into a new one."""
        fill = self.fill.tolist()
        open_bins: list[list[int]] = [[] for _ in range(self.window + 1)]  # by room left
        rooms = 0  # a bit for every room that some bin has
        for b, f in enumerate(fill):
            if f < self.window:
                open_bins[self.window - f].append(b)
                rooms |= 1 << self.window - f
        for i, n in zip(items.tolist(), self.lengths[items].tolist()):
            fitting = rooms >> n
            if fitting:
                room = n + (fitting & -fitting).bit_length() - 1
                b = open_bins[room].pop()
                if not open_bins[room]:
                    rooms ^= 1 << room
            else:
                room, b = self.window, len(fill)
                fill.append(0)
            fill[b] += n
            self.bin_of[i] = b
            if room > n:
                open_bins[room - n].append(b)
                rooms |= 1 << room - n
        self.fill = np.array(fill, np.int64)

    def without(self, bins: np.ndarray) -> tuple[Packing, np.ndarray]:
        """A copy with the marked bins dissolved and the others renumbered, and the items that they held."""
        number = np.where(bins, -1, np.cumsum(~bins) - 1)
        left = Packing(self.lengths, self.window, number[self.bin_of])
        return left, np.flatnonzero(left.bin_of < 0)

    def fitness(self) -> tuple[int, float]:
        """Fewer bins are better; among equals, full ones beside empty ones."""
        return -len(self.fill), float(((self.fill / self.window) ** 2).sum())


def longest_first(items: np.ndarray, lengths: np.ndarray, rng: np.random.Generator, noise: float = 0.0) -> np.ndarray:
    return items[np.argsort(-lengths[items] * (1 + noise * rng.random(len(items))), kind="stable")]


def crossover(a: Packing, b: Packing, rng: np.random.Generator) -> Packing:
    """A copy of ``a`` with some of the fullest bins of ``b`` put in whole."""
    full = np.argsort(-b.fill, kind="stable")[:max(1, len(b.fill) // 2)]
    chosen = np.zeros(len(b.fill), bool)
    chosen[rng.choice(full, max(1, len(full) // 4), replace=False)] = True
    injected = chosen[b.bin_of]
    touched = np.zeros(len(a.fill), bool)
    touched[a.bin_of[injected]] = True
    touched[np.argsort(a.fill, kind="stable")[:2]] = True  # the emptiest bins get another chance too
    child, displaced = a.without(touched)
    new = np.cumsum(chosen) - 1 + len(child.fill)
    child.bin_of[injected] = new[b.bin_of[injected]]
    child.fill = np.concatenate((child.fill, b.fill[chosen]))
    child.best_fit(longest_first(displaced[~injected[displaced]], a.lengths, rng, noise=0.1))
    return child


def evolve(lengths: np.ndarray, window: int, seed: int, known: list[np.ndarray], population: int = 6,
           generations: int = 60) -> np.ndarray:
    """The bins of the best packing found, starting from those already known."""
    rng = np.random.default_rng(seed)
    fewest = -(-int(lengths.sum()) // window)
    every = np.arange(len(lengths))
    packings = [Packing(lengths, window, k) for k in known]
    while len(packings) < population:
        p = Packing(lengths, window)
        p.best_fit(longest_first(every, lengths, rng, noise=0.3 * bool(packings)))
        packings.append(p)
        if len(p.fill) == fewest:
            break
    for _ in range(generations):
        packings.sort(key=Packing.fitness, reverse=True)
        if len(packings[0].fill) == fewest:
            break
        i, j = rng.choice(len(packings), 2, replace=False)
        child = crossover(packings[i], packings[j], rng)
        if child.fitness() > packings[-1].fitness():
            packings[-1] = child
    return max(packings, key=Packing.fitness).bin_of


ISLAND = "block long, island int, lengths array<int>, bins array<int>, guest array<int>"


def run_islands(islands: DataFrame, window: int) -> DataFrame:
    """One epoch: evolve every island from its own best packing and its guest, where it has them."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            frame["bins"] = [
                evolve(np.asarray(r.lengths, np.int64), window, hash((r.block, r.island, r.guest is None)) % 2**32,
                       [np.asarray(k) for k in (r.bins, r.guest) if k is not None]) for r in frame.itertuples()]
            frame["guest"] = None
            yield frame

    return islands.mapInPandas(run, ISLAND).withColumn("n_bins", F.array_max("bins") + 1)


def pack_items(items: DataFrame, window: int, block: int = BLOCK, islands: int = ISLANDS, epochs: int = EPOCHS) -> DataFrame:
    """(item, block, bin, fill): a bin for every row of (item, length), and how full it is.

    Needs lengths from 1 to ``window`` and items without repetition.
    """
    n_blocks = max(1, -(-items.count() // block))
    blocks = (items.groupBy(F.pmod(F.xxhash64("item"), F.lit(n_blocks)).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("item", F.col("length").cast("int").alias("length")))).alias("items"))
              .checkpoint())
    state = blocks.select("block", F.explode(F.sequence(F.lit(0), F.lit(islands - 1))).alias("island"),
                          F.col("items.length").alias("lengths"), F.lit(None).cast("array<int>").alias("bins"),
                          F.lit(None).cast("array<int>").alias("guest"))
    state = run_islands(state.repartition("block", "island"), window).checkpoint()
    fewest = F.ceil(F.aggregate("lengths", F.lit(0).cast("long"), lambda x, n: x + n) / window)
    for _ in range(epochs - 1):
        best = state.groupBy("block").agg(F.min("n_bins").alias("best"))
        state = state.join(best, "block")
        waiting = state.filter(F.col("best") > fewest)
        guests = waiting.select("block", ((F.col("island") + 1) % islands).alias("island"), F.col("bins").alias("guest"))
        again = waiting.drop("guest", "n_bins", "best").join(guests, ["block", "island"]).select(
            "block", "island", "lengths", "bins", "guest")
        done = state.filter(F.col("best") <= fewest).drop("best")
        state = done.unionByName(run_islands(again, window)).checkpoint()
    best = state.groupBy("block").agg(F.min_by("bins", F.struct("n_bins", "island")).alias("bins"))
    each = blocks.join(best, "block").select("block", F.explode(F.arrays_zip("items", "bins")).alias("x"))
    return each.select("x.items.item", "x.items.length", "block", F.col("x.bins").alias("bin"))


def place_pieces(pieces: DataFrame, window: int = 2048, block: int = BLOCK, islands: int = ISLANDS,
                 epochs: int = EPOCHS) -> DataFrame:
    """(item, sequence_id, offset) for pieces with ``item`` and ``length``: where each lies.

    ``pieces`` must be a written table, as it is read several times.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    narrow = pieces.select("item", "length")
    whole = narrow.filter(F.col("length") == window).select(
        "item", (-1 - F.col("item")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    packed = pack_items(narrow.filter(F.col("length") < window), window, block, islands, epochs).checkpoint()
    fill = packed.groupBy("block", "bin").agg(F.sum("length").alias("fill"))
    emptiest = fill.groupBy("block").agg(F.min_by("bin", F.struct("fill", "bin")).alias("bin")).withColumn("pooled", F.lit(True))
    packed = packed.join(emptiest, ["block", "bin"], "left")
    pooled = pack_items(packed.filter("pooled").select("item", "length"), window, block, islands, epochs)
    rounds = packed.filter("pooled IS NULL").drop("pooled").withColumn("late", F.lit(0)).unionByName(
        pooled.withColumn("late", F.lit(1)))
    sequence = F.shiftleft("block", 24) + F.shiftleft("bin", 1) + F.col("late")
    before = Window.partitionBy("sequence_id").orderBy("item").rowsBetween(Window.unboundedPreceding, -1)
    return rounds.withColumn("sequence_id", sequence).select(
        "item", "sequence_id", F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset")).unionByName(whole)


def pack_best_fit(docs: DataFrame, window: int = 2048, end_id: int = 0, tokenizer: str | None = None, keep_ids: bool = True,
                  block: int = BLOCK, islands: int = ISLANDS, epochs: int = EPOCHS) -> DataFrame:
    """One row per piece of a document: doc_id, piece, start, length, ids_crc32, sequence_id, offset, and the ids if wanted.

    Null and empty texts are the end id alone.  Rows with equal ids or texts are packed each for itself; other columns
    are not read, and an empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    pieces = token_pieces(docs, window, end_id, tokenizer, keep_ids).checkpoint()
    return pieces.join(place_pieces(pieces, window, block, islands, epochs), "item").drop("item")


def best_fit_pieces_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into as few sequences of 2048 ids as found and return where every piece lies."""
    return pack_best_fit(spark.read.parquet(f"{base_dir}/documents.parquet"), keep_ids=False)
