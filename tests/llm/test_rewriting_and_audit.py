"""Fill-in-the-middle texts rebuilt exactly, and the filter audit against plain SQL."""

from __future__ import annotations

import hashlib
import re

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import assert_same, data_dir
from odd_documents import no_docs, odd_docs
from paylens.llm.fill_in_middle import CharacterIndex, check_markers, fill_in_middle, restored_text
from paylens.llm.filter_audit import FILTER_INTERACTIONS_SQL, filter_interactions, filter_orders


def test_places_convert_both_ways():
    text = "aé漢😀\nb" * 3 + "ß"
    index = CharacterIndex(np.frombuffer(text.encode(), np.uint8))
    chars = np.arange(len(text) + 1)
    places = np.array([len(text[:i].encode()) for i in chars])
    assert index.characters == len(text)
    assert index.to_bytes(chars).tolist() == places.tolist() and index.to_characters(places).tolist() == chars.tolist()


@pytest.mark.parametrize("unit, pattern", [("line", r"[^\n]*\n|[^\n]+"), ("character", r"(?s).")])
def test_parts_and_restored_texts(spark, odd_docs, no_docs, unit, pattern):
    more = spark.createDataFrame([(100 + i, t) for i, t in enumerate(
        ["é\nüb漢\n\n😀", "\n\n", "holds <S> itself", "tail <", "S>\nM>\n<"])], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(more)
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    out = fill_in_middle(docs, unit).withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    assert len(out) == len(texts)
    for r in out:
        text = texts[r.doc_id]
        pieces = re.findall(pattern, text)
        assert r.restored == text and r.n == len(pieces)
        if not text or "<S>" in text:
            assert (r.form, r.prefix_chars, r.output) == ("plain", None, text)
            continue
        digest = hashlib.sha256(f"7:{r.doc_id}".encode()).hexdigest()
        h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted(x % (len(pieces) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(p) for p in (pieces[:a], pieces[a:b], pieces[b:]))
        assert (r.prefix_chars, r.middle_chars) == (len(prefix), len(middle))
        expected = {"psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}
        assert r.output == expected["spm" if h[3] % 100 < 50 else "psm"]
    assert {r.form for r in fill_in_middle(docs, rate=0).collect()} == {"plain"}
    assert fill_in_middle(no_docs).count() == 0


def test_overlapping_markers_are_refused():
    check_markers(("<P>", "<S>", "<M>"))
    for markers in (("<P>", "<P>", "<M>"), ("ab", "bc", "x"), ("aa", "b", "c"), ("", "b", "c")):
        with pytest.raises(ValueError):
            check_markers(markers)


def audit_docs(spark):
    """Made-up texts that fail each filter alone, several or none, with copies in two languages."""
    clean = " ".join(f"word{i}" for i in range(250))
    texts = [clean, clean, "too few words", "same word " * 150, clean + " X" * 40, clean + " 5 %", None, "", "A" * 900,
             clean + " | " + "same " * 400, clean.upper(), "Ä  " * 300, clean]
    rows = [(i, t, [None, "en", "de"][i % 3], "k") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, part string")


def test_filter_audit_equals_sql(spark, no_docs):
    docs = audit_docs(spark)
    labels = spark.createDataFrame([(i, i % 2, int(i % 3 == 0), "x") for i in range(0, 13, 2)] + [(1, None, None, None)],
                                   "doc_id long, quality int, toxic int, part string")
    con = duckdb.connect()
    con.register("documents", docs.toPandas())
    con.register("labels", labels.toPandas().astype({"quality": "Int32", "toxic": "Int32"}))
    out = filter_interactions(docs, labels)
    assert out.count() == 3 * 120 * 5
    assert_same(out, con, FILTER_INTERACTIONS_SQL)
    assert filter_interactions(no_docs, labels).count() == 0


def test_filter_audit_of_stored_documents(spark):
    base = data_dir("sf0.001")
    con = duckdb.connect()
    for name in ("documents", "labels"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    assert_same(filter_interactions(*(spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "labels"))), con,
                FILTER_INTERACTIONS_SQL)


def test_orders_of_many_parts(spark):
    cells = spark.range(3500).select(F.col("id").cast("string").alias("part"), F.lit(1).alias("mask"), F.lit(2).alias("n"),
                                     F.lit(0).alias("good"), F.lit(0).alias("toxic"))
    assert filter_orders(cells).agg(F.count("*"), F.sum("removed")).first() == (3500 * 600, 3500 * 240)


def test_orders_need_few_tasks_on_many_partitions(spark):
    cells = spark.createDataFrame([("en", 1, 2, 0, 0)], "part string, mask int, n long, good long, toxic long")
    settings = {"spark.sql.shuffle.partitions": "50", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    context, tracker = spark.sparkContext, spark.sparkContext.statusTracker()
    context.setJobGroup("filter orders", "filter orders")
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        assert filter_orders(cells).count() == 600
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        for k, v in before.items():
            spark.conf.set(k, v)
    stages = {s for j in tracker.getJobIdsForGroup("filter orders") for s in tracker.getJobInfo(j).stageIds}
    tasks = sum(info.numTasks for s in stages if (info := tracker.getStageInfo(s)))
    assert 0 < tasks < 40 * 50, tasks
