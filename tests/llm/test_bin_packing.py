"""Best-fit packing: ids equal to the tokenizers library, every id in one place, few sequences."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from odd_documents import no_docs, odd_docs
from paylens.llm.bin_packing import Packing, byte_encoding, byte_tokenizer_path, evolve, longest_first, pack_best_fit, pack_items

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_crossover_improves_on_best_fit():
    for seed in range(3):
        rng = np.random.default_rng(seed)
        lengths = rng.integers(500, 1100, 800)
        plain = Packing(lengths, 2048)
        plain.best_fit(longest_first(np.arange(800), lengths, rng))
        bins = evolve(lengths, 2048, seed, [], generations=400)
        fill = np.bincount(bins, lengths)
        assert 0 < fill.min() and fill.max() <= 2048 and len(fill) < len(plain.fill)
        assert evolve(lengths, 2048, seed, [bins]).max() <= bins.max()


def test_islands_keep_every_item(spark):
    lengths = np.random.default_rng(9).integers(200, 500, 300)
    items = spark.createDataFrame([(i, int(n)) for i, n in enumerate(lengths)], "item long, length long")
    out = pack_items(items, 1000, block=50, islands=3, epochs=3).toPandas()
    assert sorted(out["item"]) == list(range(300)) and out["block"].nunique() == 6
    assert (lengths[out["item"]] == out["length"]).all()
    fill = out.groupby(["block", "bin"])["length"].sum()
    assert fill.max() <= 1000 and len(fill) <= 130


@needs_tokenizer
def test_ids_equal_the_library():
    library = Tokenizer.from_file(byte_tokenizer_path(None))
    encoding = byte_encoding(byte_tokenizer_path(None))
    rng = np.random.default_rng(3)
    letters = list("aab'sdlmtrev 1½.,!\n\t  é漢😀ß'  ")
    texts = ["".join(rng.choice(letters, rng.integers(0, 40))) for _ in range(3000)]
    texts += ["a <|endoftext|>  b", "<|endoftext", " " * 300_000 + "x", "\n" * 300_000 + "x", "x" * 300_000]
    for text in texts:
        assert encoding.encode(text, allowed_special="all") == library.encode(text, add_special_tokens=False).ids


@needs_tokenizer
@pytest.mark.parametrize("window, block", [(2048, 4096), (16, 40), (1, 8)])
def test_every_id_lies_in_one_piece(spark, odd_docs, no_docs, window, block):
    docs = odd_docs.withColumn("item", F.lit(1)).filter("length(text) < 10000 OR text IS NULL" if window < 2048 else "true")
    library = Tokenizer.from_file(byte_tokenizer_path(None))
    texts = dict(docs.select("doc_id", "text").collect())
    pieces = pack_best_fit(docs, window, block=block).toPandas()
    assert set(pieces["doc_id"]) == set(texts)
    for doc, own in pieces.groupby("doc_id"):
        own = own.sort_values("piece")
        ids = library.encode(texts[doc] or "", add_special_tokens=False).ids + [0]
        assert [x for part in own["ids"] for x in part] == ids
        assert own["piece"].tolist() == [*range(len(own))] and own["start"].tolist() == [0, *own["length"].cumsum()[:-1]]
        assert set(own["length"][1:]) <= {window}
        assert all(zlib.crc32(np.array(i, "<u4").tobytes()) == c for i, c in zip(own["ids"], own["ids_crc32"]))
    for _, own in pieces.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= window
    assert pieces["sequence_id"].nunique() <= -(-pieces["length"].sum() // window) * 1.1 + 1
    assert pack_best_fit(no_docs).count() == 0
