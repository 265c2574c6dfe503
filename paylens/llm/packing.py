"""Packing of token streams into training sequences by order-preserving dynamic programming.

Documents follow one another in input order, each closed by an end id.  A
sequence is a window of that stream.  Windows may end after a document (free),
after a sentence, or, at a higher price, at every 64th id.  Over these places
the cheapest series of cuts is found exactly: the cost is the padding of all
windows plus the price of their cuts.  As padding is linear in a window's
length, the best predecessor within one window's reach is the head of a
monotone queue, so the work is linear in the number of places.

The stream is solved block by block (about two million characters of whole
documents; a longer document is a block of its own), so tasks hold one block in
memory and can be repeated after a lost executor with the same result.  A null
or empty text is the end id alone.
"""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from paylens.llm.bpe import encoder, tokenizer_path
from paylens.llm.text_batches import text_slices

SENTENCE_PRICE = 8
FORCED_PRICE = 64
FORCED_STEP = 64
ENCODED = 500_000  # bytes of text encoded at once


def choose_cuts(places: np.ndarray, prices: np.ndarray, window: int) -> np.ndarray:
    """The ends of the cheapest windows over a stream that starts at 0 and ends at places[-1].

    ``places`` ascend, and no two neighbours (nor 0 and the first) lie more than ``window`` apart.
    """
    at, price = [0, *places.tolist()], [0, *prices.tolist()]
    before = [0] * len(at)
    queue = deque([(0, 0)])  # (cost + place, index), both ascending
    for j in range(1, len(at)):
        p = at[j]
        while at[queue[0][1]] < p - window:
            queue.popleft()
        key, before[j] = queue[0]
        key += window + price[j]  # the cost up to here plus this place
        while queue and queue[-1][0] >= key:
            queue.pop()
        queue.append((key, j))
    cuts, j = [], len(at) - 1
    while j:
        cuts.append(at[j])
        j = before[j]
    return np.array(cuts[::-1], np.int64)


def window_cuts(doc_ends: np.ndarray, sentence_ends: np.ndarray, window: int) -> np.ndarray:
    """Cuts for one block, given where its documents and sentences end."""
    forced = np.arange(FORCED_STEP, doc_ends[-1], FORCED_STEP)
    places = np.concatenate((doc_ends, sentence_ends, forced))
    prices = np.repeat([0, SENTENCE_PRICE, FORCED_PRICE], [len(doc_ends), len(sentence_ends), len(forced)])
    places, first = np.unique(places, return_index=True)  # the cheapest reason comes first
    return choose_cuts(places, prices[first], window)


def stream_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The blocks of a stream of documents, whatever size its batches have: a batch's last block runs on into the next."""
    last = None
    for batch in batches:
        if last is not None:
            batch, last = pa.concat_batches([last, batch]), None
        for block, _ in text_slices(iter([batch])):
            if last is not None:
                yield last
            last = block
    if last is not None:
        yield last


def pack_documents(docs: DataFrame, window: int = 2048, end_id: int = 1, tokenizer: str | None = None,
                   keep_ids: bool = True) -> DataFrame:
    """One row per piece of a document in a sequence.

    doc_id, start (ids of the document before it), length, ids_crc32 (of the ids as little-endian 32-bit
    integers), doc_tokens (with the end id), sequence_id, offset (in the sequence), and the ids if wanted.
    """
    path = tokenizer_path(tokenizer)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        e = encoder(path)
        closes = np.fromiter((t.removesuffix("</w>")[-1:] in (".", "!", "?") for t in e.token), bool, len(e.token))
        sequence = TaskContext.get().partitionId() << 40
        for batch in stream_blocks(batches):
            # encoding takes far more memory than the ids, so a block is encoded in parts
            parts = [e.encode_batch(texts) for _, texts in text_slices(iter([batch]), max_bytes=ENCODED)]
            ids = np.concatenate([i for i, _ in parts])
            bounds = np.concatenate(([0], np.cumsum(np.concatenate([np.diff(b) for _, b in parts]))))
            ids = np.insert(ids, bounds[1:], end_id).astype("<u4")
            doc_ends = bounds[1:] + np.arange(1, len(bounds))
            cuts = window_cuts(doc_ends, np.flatnonzero(closes[ids]) + 1, window)
            ends = np.union1d(cuts, doc_ends)
            starts = np.concatenate(([0], ends[:-1]))
            doc = np.searchsorted(doc_ends, starts, "right")
            seq = np.searchsorted(cuts, starts, "right")
            doc_start, seq_start = (np.concatenate(([0], x[:-1])) for x in (doc_ends, cuts))
            columns = {
                "doc_id": batch.column("doc_id").take(pa.array(doc)),
                "start": starts - doc_start[doc],
                "length": ends - starts,
                "ids_crc32": np.fromiter((zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)), np.int64, len(ends)),
                "doc_tokens": (doc_ends - doc_start)[doc],
                "sequence_id": sequence + seq,
                "offset": starts - seq_start[seq],
            }
            if keep_ids:
                columns["ids"] = pa.ListArray.from_arrays(
                    pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(ids.astype(np.int32)))
            sequence += len(cuts)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], [*columns])

    schema = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, "
              "offset long" + ", ids array<int>" * keep_ids)
    return docs.select("doc_id", "text").mapInArrow(pack, schema)


def packed_pieces_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 2048 ids and return where every piece lies."""
    return pack_documents(spark.read.parquet(f"{base_dir}/documents.parquet"), keep_ids=False)
