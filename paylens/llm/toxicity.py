"""Toxic spans and document scores from a linear-chain conditional random field.

Labels are known for whole documents, so tokens are labelled first: a word, or
a word beginning, that is found in toxic documents far more often than chance
allows marks its tokens toxic there.  On the sentences of a sample of labelled
documents a two-state field is then fitted (features: the word, its beginnings
of 4 to 6 bytes, its ending).  Forward-backward gives every token's chance of
being toxic; likely tokens are reported as spans with their offsets, and a
small logistic model turns the strongest token and the number of likely tokens
into the document's score.

The fit uses at most about ``SAMPLE_PER_CLASS`` documents of each class.
Scoring reads whole texts, long ones in parts whose tokens count together.  Null
and empty texts have no tokens and get the score of a text without toxic words.
Equal texts get equal scores, other columns are not read, and an empty table
gives an empty result; without labels of both kinds no text is toxic.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.text_batches import BYTE_CODE, joined_bytes, range_hashes, runs_of, text_slices

SAMPLE_PER_CLASS = 1500
FEATURES = 1 << 18
SENTENCE = 64  # a longer sentence is read in parts of this many words
REJECT = 0.7
PART = 250_000  # characters read at once, which bounds a task's memory
_GAP = re.compile(r"[\x00-@\[-`{-\x7f]")  # characters that belong to no word
_STOPS = np.zeros(256, bool)
_STOPS[[*b".!?\n"]] = True
_LETTER = np.zeros(256, bool)
_LETTER[97:123] = _LETTER[128:] = True


@dataclass
class Tokens:
    """The words of a list of texts: places in their joined bytes, hashed features, sentence and text numbers."""
    data: np.ndarray
    begins: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    sentence: np.ndarray
    text: np.ndarray


def read_tokens(texts: list[str]) -> Tokens:
    data, begins = joined_bytes(texts)
    starts, ends = runs_of(_LETTER[data])
    codes = BYTE_CODE[data]
    kinds = [(starts, ends)] + [(starts, np.minimum(starts + n, ends)) for n in (4, 5, 6)]
    kinds.append((np.maximum(ends - 3, starts), ends))
    salt = np.arange(1, len(kinds) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    features = np.stack([(range_hashes(codes, a, b) + s) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(46)
                         for (a, b), s in zip(kinds, salt)], 1).astype(np.int32)
    stops = np.concatenate(([0], np.cumsum(_STOPS[data])))[starts]
    place = np.arange(len(starts)) - np.searchsorted(stops, stops)
    new = np.ones(len(starts), bool)
    new[1:] = (stops[1:] != stops[:-1]) | (place[1:] % SENTENCE == 0)
    return Tokens(data, begins, starts, ends, features, np.cumsum(new) - 1, np.searchsorted(begins, starts, "right") - 1)


def chain_marginals(unary: np.ndarray, sentence: np.ndarray, link: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each token's chance of state 1 and, per link (00, 01, 10, 11), the expected number of uses.

    ``unary`` is state 1's log-weight over state 0's; ``link`` holds the log-weights of following states.
    """
    if not len(unary):
        return unary, np.zeros((2, 2))
    first = np.searchsorted(sentence, np.arange(sentence[-1] + 1))
    column = np.arange(len(unary)) - first[sentence]
    width = column.max() + 1
    lengths = np.bincount(sentence)
    order = np.argsort(-lengths, kind="stable")  # the sentences still running at a column come first
    row = np.empty(len(order), np.int64)
    row[order] = np.arange(len(order))
    running = np.searchsorted(-lengths[order], -np.arange(width), "left")
    weight = np.ones((width, len(order), 2))
    weight[column, row[sentence], 1] = np.exp(np.clip(unary, -30, 30))
    step = np.exp(link)
    forward = np.ones_like(weight)
    backward = np.ones_like(weight)
    uses = np.zeros((2, 2))
    for t in range(width):
        n = running[t]
        a = weight[t, :n] * (forward[t - 1, :n] @ step if t else 1.0)
        forward[t, :n] = a / a.sum(1, keepdims=True)
    for t in range(width - 2, -1, -1):
        n = running[t + 1]
        b = (weight[t + 1, :n] * backward[t + 1, :n])
        both = forward[t, :n, :, None] * step * b[:, None, :]
        uses += (both / both.sum((1, 2), keepdims=True)).sum(0)
        b = b @ step.T
        backward[t, :n] = b / b.sum(1, keepdims=True)
    both = forward * backward
    chance = both[..., 1] / both.sum(-1)
    return chance[column, row[sentence]], uses


@dataclass
class ToxicityModel:
    weights: np.ndarray = field(default_factory=lambda: np.zeros(FEATURES, np.float32))
    bias: float = -6.0
    link: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    score_weights: np.ndarray = field(default_factory=lambda: np.array([-4.0, 6.0, 1.0]))

    def tag(self, tokens: Tokens) -> np.ndarray:
        """Every token's chance of being toxic."""
        unary = self.weights[tokens.features].sum(1, dtype=np.float64) + self.bias
        return chain_marginals(unary, tokens.sentence, self.link)[0]

    def score(self, signals: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-signals @ self.score_weights))


def text_signals(text: np.ndarray, chance: np.ndarray, n_texts: int) -> np.ndarray:
    """Per text: 1, the highest chance of a token, and the log of the number of likely tokens."""
    top, many = np.zeros(n_texts), np.zeros(n_texts)
    np.maximum.at(top, text, chance)
    np.add.at(many, text, np.where(chance > 0.5, chance, 0))
    return np.stack((np.ones(n_texts), top, np.log1p(many)), 1)


def cut_long(texts: list[str], max_chars: int) -> Iterator[tuple[int, int, str]]:
    """(text number, start, part): whole texts, or parts of longer ones that end between two words."""
    for i, t in enumerate(texts):
        start = 0
        while len(t) - start > max_chars:
            gap = _GAP.search(t, start + max_chars - 1)
            if not gap:
                break
            yield i, start, t[start:gap.end()]
            start = gap.end()
        yield i, start, t[start:]


def in_parts(texts: list[str], max_chars: int = PART) -> Iterator[tuple[int, list[str]]]:
    """The texts in parts of bounded size, each with the number of its first text."""
    start = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t) > max_chars:
            yield start, texts[start:i]
            start, size = i, 0
        size += len(t)
    if texts:
        yield start, texts[start:]


def learning_tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features, text numbers and sentence numbers of all tokens, read part by part to bound memory."""
    features, text, sentence = [np.zeros((0, 5), np.int32)], [np.zeros(0, np.int32)], [np.zeros(0, np.int32)]
    sentences = 0
    for start, part in in_parts(texts):
        tokens = read_tokens(part)
        features.append(tokens.features)
        text.append((tokens.text + start).astype(np.int32))
        sentence.append((tokens.sentence + sentences).astype(np.int32))
        sentences += int(tokens.sentence[-1]) + 1 if len(tokens.sentence) else 0
    return np.concatenate(features), np.concatenate(text), np.concatenate(sentence)


def mark_tokens(features: np.ndarray, text: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Which tokens of toxic texts carry a word or beginning that toxic texts hold far beyond chance.

    It counts once after each preceding word, so that copies of a text don't make its own words suspect.
    """
    base = toxic[text].mean() if len(text) else 0.0
    marked = np.zeros(len(text), bool)
    if not 0 < base < 1:
        return marked
    previous = np.concatenate(([0], features[:-1, 0]))
    label = toxic[text].astype(np.int64)
    for k in range(4):
        seen = np.unique((label * FEATURES + previous) * FEATURES + features[:, k])
        f, hit = seen % FEATURES, seen // FEATURES // FEATURES == 1
        t = np.bincount(f[hit], minlength=FEATURES)
        n = np.bincount(f, minlength=FEATURES)
        share = np.clip(t / np.maximum(n, 1), 1e-9, 1 - 1e-9)
        surprise = t * np.log(share / base) + (n - t) * np.log((1 - share) / (1 - base))
        marked |= ((surprise > 12) & (share > 0.97))[features[:, k]]
    return marked & toxic[text]


def fit_toxicity(docs: DataFrame, labels: DataFrame, rounds: int = 50) -> ToxicityModel:
    """Fit on the texts of docs whose doc_id is labelled (doc_id, toxic); rows without label are left out.

    The sample is drawn among the labels, so only its texts leave their place.
    """
    known = (labels.filter("toxic IS NOT NULL").select("doc_id", "toxic").distinct()
             .join(docs.select("doc_id"), "doc_id", "left_semi"))
    sizes = {r.toxic: r.n for r in known.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    model = ToxicityModel()
    if set(sizes) != {0, 1}:
        return model
    share = F.when(F.col("toxic") == 1, SAMPLE_PER_CLASS / sizes[1]).otherwise(SAMPLE_PER_CLASS / sizes[0])
    drawn = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000 < share)
    # About SAMPLE_PER_CLASS ids of each class, whatever the size of the tables.
    sample = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").toPandas().sort_values("doc_id")
    toxic = sample["toxic"].to_numpy() == 1
    texts = [t or "" for t in sample["text"]]
    del sample
    features, text, sentence = learning_tokens(texts)
    marked = mark_tokens(features, text, toxic)
    # sentences with a marked token, and as many others from any text, hold what there is to learn
    some = np.zeros(sentence[-1] + 1 if len(sentence) else 0, bool)
    some[sentence[marked]] = True
    others = np.flatnonzero(~some)
    some[np.random.default_rng(3).choice(others, min(len(others), 10_000), replace=False)] = True
    keep = some[sentence]
    features, y = features[keep], marked[keep].astype(float)
    sentence = np.unique(sentence[keep], return_inverse=True)[1]
    together = np.concatenate((sentence[1:] == sentence[:-1], [False]))
    seen_links = np.bincount((2 * y[:-1] + y[1:]).astype(int)[together[:-1]], minlength=4).reshape(2, 2)
    weights, past, past_link = np.zeros(FEATURES), np.full(FEATURES, 1e-6), np.full((2, 2), 1e-6)
    bias, past_bias = model.bias, 1e-6
    for _ in range(rounds):  # gradient ascent with a step size for each weight
        chance, uses = chain_marginals(weights[features].sum(1) + bias, sentence, model.link)
        error = y - chance
        g = np.bincount(features.ravel(), np.repeat(error, features.shape[1]), FEATURES) - 0.01 * weights
        past += g * g
        weights += 0.5 * g / np.sqrt(past)
        g_link = seen_links - uses - 0.1 * model.link
        past_link += g_link ** 2
        model.link = model.link + 0.1 * g_link / np.sqrt(past_link)
        past_bias += error.sum() ** 2
        bias += 0.3 * error.sum() / np.sqrt(past_bias)
    model.weights, model.bias = weights.astype(np.float32), bias
    signals = [np.zeros((0, 3))]
    for _, part in in_parts(texts):
        tokens = read_tokens(part)
        signals.append(text_signals(tokens.text, model.tag(tokens), len(part)))
    x = np.concatenate(signals)
    for _ in range(50):  # Newton steps for the three document weights
        p = 1 / (1 + np.exp(-x @ model.score_weights))
        curve = (x * (p * (1 - p))[:, None]).T @ x + np.eye(3)
        model.score_weights = model.score_weights + np.linalg.solve(
            curve, x.T @ (toxic - p) - model.score_weights * [0, 1, 1])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, with_spans: bool = True) -> DataFrame:
    """(doc_id, score, spans): spans are the (start, end) character offsets of likely toxic words."""
    span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches, max_bytes=PART):
            owners, chances = [np.zeros(0, np.int64)], [np.zeros(0)]
            spans: list[list[dict[str, int]]] = [[] for _ in texts]
            pieces = [*cut_long(texts, PART)]
            for first, part in in_parts([p for _, _, p in pieces]):
                tokens = read_tokens(part)
                chance = model.tag(tokens)
                owner = np.array([i for i, _, _ in pieces[first:first + len(part)]], np.int64)
                owners.append(owner[tokens.text])
                chances.append(chance)
                if with_spans:
                    letters = np.concatenate(([0], np.cumsum((tokens.data & 0xC0) != 0x80)))
                    for k in np.flatnonzero(chance > 0.5):
                        t = tokens.text[k]
                        a, b = letters[[tokens.starts[k], tokens.ends[k]]] - letters[tokens.begins[t]] + pieces[first + t][1]
                        spans[owner[t]].append({"start": int(a), "end": int(b)})
            signals = text_signals(np.concatenate(owners), np.concatenate(chances), len(texts))
            columns = [batch.column("doc_id"), pa.array(model.score(signals))]
            if with_spans:
                columns.append(pa.array(spans, span))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "score", "spans"][:len(columns)])

    extra = ", spans array<struct<start: int, end: int>>" if with_spans else ""
    return docs.select("doc_id", "text").mapInArrow(score, "doc_id long, score double" + extra)


def is_held_out() -> Column:
    """The third of the documents that no toxicity model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def learnable_labels(labels: DataFrame) -> DataFrame:
    """The labels that a model may learn from."""
    return labels.filter(~is_held_out())


def toxicity_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document with a model that never saw the held-out third."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    model = fit_toxicity(docs, learnable_labels(spark.read.parquet(f"{base_dir}/labels.parquet")))
    return score_toxicity(docs, model, with_spans=False).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= REJECT).cast("int").alias("predicted"))
