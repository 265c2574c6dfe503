"""License scans and page texts on long and broken inputs, and their core steps against plain versions."""

from __future__ import annotations

import itertools
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from odd_documents import no_docs, odd_docs
from paylens.llm.html_text import content_side, extract_pages, main_text
from paylens.llm.licenses import BASE_PHRASES, running, scan_licenses, unsuppressed

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_base_phrases_equal_a_word_scan(spark, odd_docs, no_docs):
    rng = np.random.default_rng(8)
    bits = ["under the", "mit", "license", "Apache", "license version 2", "cc", "by", "nc", "é", "the", "2"]
    texts = [" ".join(rng.choice(bits, rng.integers(0, 60))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, labels string")
    for r in scan_licenses(docs).collect():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), texts[r.doc_id]))
        found = [(i, label) for phrase, label in BASE_PHRASES.items() for i in range(len(words))
                 if words[i:i + len(phrase.split())] == phrase.split()]
        places = [i for i, _ in found]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (
            len(words), len(found), min(places, default=None), max(places, default=None))
        assert r.base_labels == ",".join(sorted({label for _, label in found}))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(","))
    assert scan_licenses(no_docs).count() == 0


def test_detections_within_others_are_dropped(spark):
    rng = np.random.default_rng(9)
    rows = []
    for i in range(40):
        starts = rng.integers(0, 30, 600 if i == 0 else 12)
        rows.append((i, [(int(a), int(a + n), str(k), int(p), k) for k, (a, n, p) in enumerate(
            zip(starts, rng.integers(1, 9, len(starts)), rng.integers(0, 5, len(starts))))]))
    frame = spark.createDataFrame(rows, "i int, d array<struct<start: int, end: int, label: string, priority: int, rank: int>>")
    for r in frame.select("i", unsuppressed(F.col("d")).alias("kept")).collect():
        own = rows[r.i][1]
        def hides(y, x):
            inside = y[0] <= x[0] and y[1] >= x[1] and y[3] >= x[3]
            return inside and (y[:2] != x[:2] or y[3] > x[3] or y[4] < x[4])
        assert sorted(k.rank for k in r.kept) == [x[4] for x in own if not any(hides(y, x) for y in own if y != x)]


def test_running_results(spark):
    sizes = [0, 1, 255, 256, 257, 1000]
    frame = spark.createDataFrame([([*range(1, n + 1)],) for n in sizes], "x array<int>")
    out = frame.select(running(F.col("x"), F.lit(0), lambda a, b: a + b)).collect()
    assert [r[0] for r in out] == [np.cumsum(range(1, n + 1)).tolist() for n in sizes]


def test_many_license_mentions(spark):
    docs = spark.createDataFrame([(1, "licensed under the mit license ok " * 8000)], "doc_id long, text string")
    r = scan_licenses(docs).select("n_base", "labels", F.size("detections").alias("n")).first()
    assert (r.n_base, r.labels, r.n) == (8000, "mit", 8000)


@pytest.mark.parametrize("page", [
    "<a " * 100_000, '<a "> ' * 100_001, "<div>" * 100_000, "<div class=widget>" * 50_000 + "x" + "</span>" * 50_000,
    "<b>" * 50_000 + "<p>x</p>" * 20_000, "<!-- " * 100_000, "<svg>" + "<g>" * 50_000 + "<foreignObject><p>x</p>" * 5_000])
def test_broken_pages_take_linear_time(page):
    start = time.process_time()
    main_text(page)
    assert time.process_time() - start < 10  # quadratic work would take minutes


def test_cut_is_the_cheapest():
    rng = np.random.default_rng(10)
    for _ in range(60):
        n = int(rng.integers(2, 8))
        scores = rng.normal(size=n).tolist()
        edges = [(a, b, float(rng.random())) for a, b in itertools.combinations(range(n), 2) if rng.random() < 0.5]

        def cost(side):
            return (sum(s for s, content in zip(scores, side) if s > 0 and not content)
                    - sum(s for s, content in zip(scores, side) if s < 0 and content)
                    + sum(c for a, b, c in edges if side[a] != side[b]))

        assert cost(content_side(scores, edges)) == pytest.approx(min(map(cost, itertools.product((False, True), repeat=n))))


def test_pages_of_any_shape(spark):
    page = "<article><p>The same made-up words stand on two pages.</p></article>"
    pages = spark.createDataFrame([(1, "u", page, "x"), (2, "u", page, "x"), (3, None, "<p>" * 9, None)],
                                  "page_id long, url string, html string, text string")
    assert [r.text for r in extract_pages(pages).orderBy("page_id").collect()] == ["The same made-up words stand on two pages."] * 2 + [""]
    assert extract_pages(pages.limit(0)).count() == 0
