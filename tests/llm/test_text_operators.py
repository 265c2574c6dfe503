"""Tokens, packing, line and document de-duplication, licenses, checked against plain versions."""

from __future__ import annotations

import hashlib
import os
import re
import zlib

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from corpus_pipeline import drop_near_duplicates, drop_repeated_lines
from odd_documents import no_docs, odd_docs
from paylens.llm.bpe import encode_documents, token_digests, tokenizer_path
from paylens.llm.licenses import FAMILIES, rules_of, scan_licenses
from paylens.llm.line_dedup import DEDUPLICATED_LINES_SQL, LineRuns, deduplicate_lines, line_hashes
from paylens.llm.ngram_join import _sets, link_documents, possible_families
from paylens.llm.packing import choose_cuts, pack_documents, stream_blocks

needs_tokenizer = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(None))


@needs_tokenizer
def test_ids_and_decoded_text_equal_the_library(odd_docs, library):
    texts = dict(odd_docs.select("doc_id", "text").collect())
    digests = {r.doc_id: r for r in token_digests(odd_docs).collect()}
    for r in encode_documents(odd_docs).collect():
        ids = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert (r.ids, r.decoded) == (ids, decoded)
        assert digests[r.doc_id].ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert digests[r.doc_id].decoded_sha256 == hashlib.sha256(decoded.encode()).hexdigest()


@needs_tokenizer
def test_every_id_lies_in_one_piece(odd_docs, no_docs, library):
    texts = dict(odd_docs.select("doc_id", "text").collect())
    pieces = pack_documents(odd_docs).toPandas()
    for doc, own in pieces.groupby("doc_id"):
        own = own.sort_values("start")
        ids = library.encode(texts[doc] or "", add_special_tokens=False).ids + [1]
        assert [x for part in own["ids"] for x in part] == ids
        assert set(own["doc_tokens"]) == {len(ids)}
        assert all(zlib.crc32(np.array(i, "<u4").tobytes()) == c for i, c in zip(own["ids"], own["ids_crc32"]))
    for _, own in pieces.groupby("sequence_id"):
        own = own.sort_values("offset")
        assert own["offset"].tolist() == [0, *own["length"].cumsum()[:-1]] and own["length"].sum() <= 2048
    assert pack_documents(no_docs).count() == 0


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(1)
    for _ in range(30):
        places = np.cumsum(rng.integers(1, 6, 12))
        prices = rng.integers(0, 4, 12)
        window, at = 8, [0, *places]
        cost = [0] + [10**9] * 12
        for j in range(1, 13):
            cost[j] = min(cost[i] + window - at[j] + at[i] for i in range(j) if at[j] - at[i] <= window) + prices[j - 1]
        cuts = choose_cuts(places, prices, window)
        got = sum(window - b + a + prices[list(places).index(b)] for a, b in zip([0, *cuts], cuts))
        assert got == cost[-1]


def test_common_lines_stay_in_the_last_document_only(spark, no_docs):
    shared, other = "This made-up line is shared by many documents", "Ein Satz mit Umlauten ÄÖÜ, der oft wiederkehrt"
    rows = [(i, f"own {i}\n {shared.upper() if i % 2 else shared}\t\n{shared}\n{other if i < 4 else ''}") for i in range(7)]
    docs = spark.createDataFrame([*rows, (7, None), (8, ""), (9, "\n\n")], "doc_id long, text string")
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    expected = sorted(con.execute(DEDUPLICATED_LINES_SQL).fetchall())
    for batches in (1, 5):
        out = deduplicate_lines(docs, batches).select(
            "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256))
        assert sorted(map(tuple, out.collect())) == expected
    assert deduplicate_lines(no_docs).count() == 0


def test_full_levels_are_merged(spark):
    runs = LineRuns(spark)
    for i in range(5):
        runs.add(line_hashes(spark.createDataFrame([(i, "y" * 50)], "doc_id long, text string")))
    assert [len(level) for level in runs.levels] == [1, 1]
    assert [r.last_doc for r in runs.common(5).collect()] == [4]


def test_document_links_equal_brute_force(odd_docs, no_docs):
    def shingles(text):
        w = re.findall(r"[^ \t-\r]+", (text or "").lower())
        return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()

    sets = {r.doc_id: shingles(r.text) for r in odd_docs.collect()}
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    out = {r.doc_id: (r.n_shingles, r.component_id) for r in link_documents(odd_docs).collect()}
    assert out == {i: (len(s), group[i]) for i, s in sets.items()}
    assert link_documents(no_docs).count() == 0


def test_a_shared_half_makes_no_family(spark):
    # made-up texts: 40 share one half and differ in the other, and two of them have a near copy
    shared = " ".join(f"s{j}" for j in range(200))
    texts = [" ".join(f"w{i}x{j}" for j in range(200)) + " " + shared for i in range(40)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[3] + " more", texts[8] + " more"])), "doc_id long, text string")
    classes = _sets(docs, 5, 80)
    assert possible_families(docs, classes, 5, 80).count() == 42
    families = possible_families(docs, classes, 5, 80, block=10).collect()
    assert {(r.rep, r.family, r.members) for r in families} == {(3, 3, 2), (40, 3, 2), (8, 8, 2), (41, 8, 2)}
    linked = {r.doc_id: r.component_id for r in link_documents(docs, block=10).collect()}
    assert linked == {i: i for i in range(40)} | {40: 3, 41: 8}


def test_links_across_blocks(spark):
    # made-up texts: each shares all but one passage with the next, so that one chain is longer than a block
    words = [f"w{j}" for j in range(600)]
    docs = spark.createDataFrame([(i, " ".join(words[10 * i:10 * i + 300])) for i in range(30)] + [(30, "apart")], "doc_id long, text string")
    assert {r.component_id for r in link_documents(docs, block=4).filter("doc_id < 30").collect()} == {0}


def test_a_common_line_outlives_near_copies_of_its_last_holder(spark):
    shared = "This made-up line is shared by many documents"
    own = [" ".join(f"w{i}x{j}" for j in range(60)) for i in range(6)]
    rows = [(i, f"{text}\n{shared}") for i, text in enumerate(own)] + [(6, f"{own[2]} more\n{shared}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.char_length("text").cast("long"))
    kept = drop_near_duplicates(spark, drop_repeated_lines(spark, docs, ""), "")
    assert {r.doc_id: shared in r.text for r in kept.collect()} == {0: False, 1: False, 3: False, 4: False, 5: False, 6: True}


def test_near_duplicates_reach_tasks_in_small_batches(spark, monkeypatch):
    # made-up texts: 12 MB in one partition, every third a near copy of the one before it
    docs = spark.range(0, 600, 1, 1).selectExpr(
        "id AS doc_id", "concat_ws(' ', transform(sequence(1, 2000), j -> concat('w', id - int(id % 3 = 2), 'x', j)), id) AS text")
    sizes = []

    def watched(rows):
        def measure(batches):
            for b in batches:
                yield pa.RecordBatch.from_arrays([pa.array([b.nbytes])], ["size"])

        sizes.extend(r.size for r in rows.mapInArrow(measure, "size long").collect())
        return link_documents(rows)

    monkeypatch.setattr(corpus_pipeline, "link_documents", watched)
    kept = {r.doc_id for r in drop_near_duplicates(spark, docs, "").select("doc_id").collect()}
    assert kept == {i for i in range(600) if i % 3 != 1}
    assert sum(sizes) > 10_000_000 and max(sizes) < 5_000_000


def test_blocks_do_not_depend_on_batches():
    table = pa.table({"doc_id": range(90), "text": [None if i % 9 == 4 else "x" * (i * 1777 % 300_000) for i in range(90)]})
    whole, parts = ([b.column("doc_id").to_pylist() for b in stream_blocks(iter(table.to_batches(n)))] for n in (90, 7))
    assert whole == parts and len(whole) > 3 and sum(whole, []) == [*range(90)]


def test_license_places_and_suppression(spark, odd_docs):
    docs = spark.createDataFrame([
        (1, "Under the MIT License. Again: under  the mit-license"), (2, "CC BY-NC-SA 4.0"),
        (3, "GNU Lesser General Public License, version 2.1"), (4, None)], "doc_id long, text string")
    out = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert (out[1].n_words, out[1].n_base, out[1].first_word, out[1].last_word, out[1].labels) == (9, 2, 0, 5, "mit")
    assert (out[2].base_labels, out[2].labels) == ("cc-by-nc", "cc-by-nc,cc-by-nc-sa-4.0")
    assert out[3].labels == "lgpl-2.1" and out[3].first_word is None
    assert (out[4].n_words, out[4].labels, out[4].score) == (0, "", 0.0)
    assert scan_licenses(odd_docs).count() == odd_docs.count()


def test_short_names_of_gnu_licenses(spark):
    names = {"LGPL-2.1": "lgpl-2.1", "AGPLv3": "agpl-3", "LGPL": "lgpl", "AGPL": "agpl", "GPLv2": "gpl-2"}
    docs = spark.createDataFrame(list(enumerate(names)), "doc_id long, text string")
    assert [r.labels for r in scan_licenses(docs).orderBy("doc_id").collect()] == list(names.values())


def shortest(parsed) -> str:
    """The shortest text that a parsed pattern matches, with the first of several ways."""
    text = ""
    for kind, value in parsed:
        kind = str(kind)
        if kind in ("LITERAL", "ANY"):
            text += chr(value) if value else "x"
        elif kind == "IN":
            text += chr(value[0][1])
        elif kind == "MAX_REPEAT":
            text += shortest(value[2]) * value[0]
        elif kind == "SUBPATTERN":
            text += shortest(value[3])
        elif kind == "BRANCH":
            text += shortest(value[1][0])
    return text


def test_every_license_rule_is_reached_by_its_own_wording(spark):
    rules = [r for k in FAMILIES for r in rules_of(k)]
    docs = spark.createDataFrame([(i, shortest(re._parser.parse(r.pattern))) for i, r in enumerate(rules)], "doc_id long, text string")
    found = {r.doc_id: r.labels.split(",") for r in scan_licenses(docs).collect()}
    assert [(r.label, r.pattern, found[i]) for i, r in enumerate(rules) if r.label not in found[i]] == []


def test_common_license_wordings(spark):
    names = {
        "Apache 2.0 license": "apache-2", "Apache-2.0": "apache-2", "Apache 2.0.54 server": "", "Apache License, v. 2.0": "apache-2",
        "SPDX-License-Identifier: EPL-2.0": "epl-2", "Microsoft Public License": "ms-pl",
        "Except as contained in this notice, the name of the X Consortium shall not be used": "x11",
        "Neither the name of the firm nor the names of its contributors may be used to endorse or promote products derived "
        "from this software": "bsd-3-clause"}
    docs = spark.createDataFrame(list(enumerate(names)), "doc_id long, text string")
    assert [r.labels for r in scan_licenses(docs).orderBy("doc_id").collect()] == list(names.values())
