"""Learned classifiers on made-up texts, vector operators against brute force, and page texts."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from odd_documents import no_docs, odd_docs
from paylens.llm.html_text import extract_pages, main_text
from paylens.llm.language_id import fit_languages, identify_languages
from paylens.llm.toxicity import chain_marginals, fit_toxicity, score_toxicity
from paylens.llm.vector_dedup import link_vectors
from paylens.llm.vector_search import nearest_vectors_job, top_inner_products


@pytest.fixture(scope="module")
def vectors(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 8))
    rows = [(i, (centres[i % 30] + rng.normal(size=8) * 0.12).tolist()) for i in range(240)]
    rows += [(900, rows[0][1]), (901, rows[0][1]), (902, None), (903, [0.0] * 8), (904, [float("nan")] * 8), (905, [None] * 8)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>")


@pytest.mark.parametrize("sizes", [{}, {"rows_per_cell": 20, "block": 7}])
def test_vector_links_equal_brute_force(vectors, sizes):
    rows = {r.vec_id: r.embedding for r in vectors.collect() if r.vec_id < 902}
    ids, x = list(rows), np.array(list(rows.values()))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.95
    group = np.array(ids)
    for _ in ids:
        group = np.where(near, group[None, :], 10**9).min(1)
    out = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(vectors.withColumn("rep", F.lit(1)), **sizes).collect()}
    assert out == {i: (near[k].sum() - 1, group[k]) for k, i in enumerate(ids)} | {i: (0, i) for i in range(902, 906)}
    assert link_vectors(vectors.filter("vec_id < 0")).count() == 0


@pytest.mark.parametrize("sizes", [{}, {"candidate_block": 30, "query_block": 2}])
def test_search_equals_brute_force(vectors, sizes):
    rows = vectors.filter("vec_id < 902").select("vec_id", F.transform("embedding", lambda v: F.floor(v * 9).cast("int")).alias("v"))
    all_rows = {r.vec_id: np.array(r.v) for r in rows.collect()}
    expected = set()
    for q in (i for i in all_rows if i % 50 == 0):
        best = sorted((-int(all_rows[q] @ v), i) for i, v in all_rows.items() if i != q)[:5]
        expected |= {(q, k + 1, i, -s) for k, (s, i) in enumerate(best)}
    assert {tuple(r) for r in top_inner_products(rows.withColumn("block", F.lit("x")), F.col("vec_id") % 50 == 0, **sizes).collect()} == expected
    assert top_inner_products(rows.filter("vec_id < 0"), F.lit(True)).count() == 0


def test_scores_of_large_components_are_exact(spark, tmp_path):
    big = [[3.0e7, 1.5, -2.0], [2.9999998e7, 1.0, 7.0], [-3.0e7, 0.5, 1.0], [1.0, 2.0, 3.0], [1e30, 0.0, 0.0], None]
    rows = [(50 * i, v) for i, v in enumerate(big)]
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    whole = {i: [max(-2**63, min(2**63 - 1, int(np.floor(np.float64(np.float32(x)) * 256)))) for x in v] for i, v in rows if v}
    expected = set()
    for q, a in whole.items():
        scores = [(i, max(-2**63, min(2**63 - 1, sum(x * y for x, y in zip(a, b))))) for i, b in whole.items() if i != q]
        expected |= {(q, k + 1, i, s) for k, (i, s) in enumerate(sorted(scores, key=lambda x: (-x[1], x[0])))}
    assert {tuple(r) for r in nearest_vectors_job(spark, str(tmp_path)).collect()} == expected


def test_vectors_of_every_length_are_compared(spark):
    rows = spark.createDataFrame([(0, [1, 2]), (1, [1, 2]), (2, [3, 0]), (50, [1, 2, 3]), (51, [1, 2, 3])], "vec_id long, v array<int>")
    links = {r.vec_id: (r.n_links, r.component_id) for r in link_vectors(rows, vector="v").collect()}
    assert links == {0: (1, 0), 1: (1, 0), 2: (0, 2), 50: (1, 50), 51: (1, 50)}
    found = top_inner_products(rows, F.col("vec_id") % 50 == 0).collect()
    assert {tuple(r) for r in found} == {(0, 1, 1, 5), (0, 2, 2, 3), (50, 1, 51, 14)}


def test_languages_of_unseen_texts(spark, odd_docs, no_docs):
    words = {"en": "the and with house water right".split(), "de": "der und mit haus wasser recht".split()}
    rng = np.random.default_rng(4)
    rows = [(i, " ".join(rng.choice(words[lang], 12)), lang) for i, lang in enumerate(["en", "de"] * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = fit_languages(docs.filter("doc_id < 80"))
    out = {r.doc_id: r.lang_pred for r in identify_languages(docs.filter("doc_id >= 80"), model).collect()}
    assert out == {i: lang for i, _, lang in rows if i >= 80}
    odd = {r.doc_id: r for r in identify_languages(odd_docs, model).collect()}
    assert len(odd) == odd_docs.count() and odd[0].lang_pred == odd[1].lang_pred == "und"
    assert {r.lang_pred for r in identify_languages(odd_docs, fit_languages(no_docs)).collect()} == {"und"}


def test_toxic_words_are_found_in_unseen_texts(spark, odd_docs):
    # made-up insults among made-up words
    rng = np.random.default_rng(5)
    plain = [f"{a}{b}" for a in ("ta", "ri", "mo", "ku", "se") for b in ("len", "dor", "vik", "san", "pel")]
    rows = []
    for i in range(400):
        text = list(rng.choice(plain, 30))
        for _ in range(2 if i % 4 == 0 else 0):
            text.insert(int(rng.integers(30)), str(rng.choice(["grobnik", "snarfo"])))
        rows.append((i, "É " + " ".join(text) + ".", int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs.select("doc_id", "text").filter("doc_id < 300"), docs.select("doc_id", "toxic"))
    for r in score_toxicity(docs.filter("doc_id >= 300"), model).collect():
        text, toxic = rows[r.doc_id][1:]
        assert (r.score >= 0.7) == bool(toxic)
        assert {text[s.start:s.end] for s in r.spans} <= {"grobnik", "snarfo"} and bool(r.spans) == bool(toxic)
    assert all(0 <= r.score < 0.7 for r in score_toxicity(odd_docs, model).collect())
    long = "plain É words. " * 40_000 + "a grobnik and snarfo here, " + "tali dorvik " * 40_000 + "snarfo grobnik"
    found = score_toxicity(spark.createDataFrame([(1, long)], "doc_id long, text string"), model).first()
    assert found.score >= 0.7 and [long[s.start:s.end] for s in found.spans] == ["grobnik", "snarfo", "snarfo", "grobnik"]


def test_marginals_equal_all_labellings():
    rng = np.random.default_rng(6)
    sizes = [1, 4, 2]
    sentence = np.repeat(np.arange(3), sizes)
    unary, link = rng.normal(size=7), rng.normal(size=(2, 2))
    expected, uses = np.zeros(7), np.zeros((2, 2))
    for s in range(3):
        at = np.flatnonzero(sentence == s)
        labels = np.array([*itertools.product((0, 1), repeat=len(at))])
        weight = np.exp(labels @ unary[at] + link[labels[:, :-1], labels[:, 1:]].sum(1))
        weight /= weight.sum()
        expected[at] = weight @ labels
        for row, w in zip(labels, weight):
            np.add.at(uses, (row[:-1], row[1:]), w)
    chance, got = chain_marginals(unary, sentence, link)
    np.testing.assert_allclose(chance, expected)
    np.testing.assert_allclose(got, uses)


def test_main_text_leaves_boilerplate_out(spark):
    article = "<h1>Title &amp; more</h1><p>First  paragraph of <b>the</b> article.<p>Second one,<br>with a break."
    page = (f"<head><title>x</title></head><script>'</p>'</script><nav><a href=/>Home</a></nav><article>{article}</article>"
            "<div class='comments'><p>A reader wrote this.</div><aside>Also read</aside><form>Name</form><footer>&copy; me</footer>")
    expected = "Title & more\n\nFirst paragraph of the article.\n\nSecond one, with a break."
    assert main_text(page) == expected
    pages = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    assert {r.page_id: r.text for r in extract_pages(pages).collect()} == {1: expected, 2: "", 3: ""}


ARTICLE = "<h1>Title</h1><p>The first paragraph of this made-up article.</p><p>And the second one.</p>"
ARTICLE_TEXT = "Title\n\nThe first paragraph of this made-up article.\n\nAnd the second one."


@pytest.mark.parametrize("page", [
    f"<article><svg class=icon />{ARTICLE}</article>", f"<head><title>x</title><body>{ARTICLE}", f"<head><meta charset=utf-8>{ARTICLE}",
    f"<article><svg><path d='M0'/><text>icon</text></svg>{ARTICLE}</article>", f"<div><button>Press</div>{ARTICLE}",
    f"<svg><path d='M0'>{ARTICLE}", f"<article>{ARTICLE}<svg><foreignObject><p>icon</p></foreignObject></svg></article>"])
def test_parts_without_end_tags_leave_the_text(page):
    assert main_text(page) == ARTICLE_TEXT


@pytest.mark.parametrize("attributes", ["style='overflow:hidden'", "aria-hidden=false", "class='post has-sidebar'"])
def test_layout_names_are_no_boilerplate(attributes):
    assert main_text(f"<div {attributes}>{ARTICLE}</div>") == ARTICLE_TEXT


def test_names_around_the_article_do_not_count():
    other = "<article><p>Another reader wrote this made-up reply to it.</p></article>"
    page = f"<div class=widget><article class=search>{ARTICLE}</article></div><div class='comments-area'>{other}</div><div hidden>{ARTICLE}</div>"
    assert main_text(page) == ARTICLE_TEXT
