"""Byte-pair encoding and decoding of whole texts by forced-boundary splitting.

No vocabulary token contains certain pairs of neighbouring symbols, so a merge
can never join them: between them lies a certain cut.  A word's last symbol
carries an end mark that only closes tokens, so every word end is such a cut
too.  Texts are split at all certain cuts, each distinct fragment is encoded
once with the merge rules, and the fragments' ids are put back in order.  All
steps work on whole batches as numpy arrays.

Reads tokenizer files of the kind whose words end in a marked symbol, with
lower-casing and white space dropped.  Fragments are told apart by 64-bit
hashes.  A null text counts as empty and has no ids.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Regex, normalizers, pre_tokenizers

from paylens.llm.text_batches import range_hashes, text_slices

NONE = np.iinfo(np.int32).max
LONG = 64  # symbols of a fragment beyond which a heap orders its merges
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
BEYOND_LATIN = regex.compile("[^\x00-\u024f\u2000-\u206f]")
LIBRARY_NORMALISER = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
SPACES, LETTER, NUMBER, OTHER = range(4)


def byte_alphabet() -> list[str]:
    """The printable character that stands for each byte in a vocabulary file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


def character_kinds(end: int) -> np.ndarray:
    """White space, letter, number or other, for every code point below ``end``, as the tokenizers library has it."""
    kinds = np.full(end, OTHER, np.uint8)
    points = np.arange(end)
    points = points[(points < 0xD800) | (points > 0xDFFF)]
    every = "".join(map(chr, points.tolist()))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACES, r"\s+")):
        split = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        for _, (a, b) in split.pre_tokenize_str(every):
            kinds[points[a:b]] = kind
    return kinds


class PairTable:
    """Merge rank and merged symbol of a pair of symbols, looked up for whole arrays."""

    def __init__(self, pairs: dict[tuple[int, int], tuple[int, int]], symbols: int):
        self.symbols = symbols
        keys = np.array([a * symbols + b for a, b in pairs], np.int64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.rank, self.merged = (np.array([v[i] for v in pairs.values()], np.int32)[order] for i in (0, 1))
        bits = 22
        self.shift = np.uint64(64 - bits)
        self.slot = np.full(1 << bits, -1, np.int32)
        at = self._slots(self.keys)
        self.slot[at] = np.arange(len(keys))
        self.crowded = np.zeros(1 << bits, bool)
        count = np.bincount(at, minlength=1 << bits)
        self.crowded[count > 1] = True

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Index of each pair's rule, or -1."""
        keys = left.astype(np.int64) * self.symbols + right
        at = self._slots(keys)
        found = self.slot[at]
        found = np.where((found >= 0) & (self.keys[found] == keys), found, -1)
        again = np.flatnonzero(self.crowded[at] & (found < 0))
        if len(again):
            i = np.minimum(np.searchsorted(self.keys, keys.flat[again]), len(self.keys) - 1)
            found.flat[again] = np.where(self.keys[i] == keys.flat[again], i, -1)
        return found


class Encoder:
    """Encodes and decodes lists of texts with one tokenizer file."""

    def __init__(self, path: str, cache_fragments: int = 1_000_000):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        vocab, merges = spec["model"]["vocab"], spec["model"]["merges"]
        end = spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = regex.compile("|".join(map(regex.escape, self.special)) or r"(?!)")
        letters = byte_alphabet()
        code = {c: i for i, c in enumerate(letters)}
        self.symbol_id = np.array([vocab[c] for c in letters] + [vocab[c + end] for c in letters], np.int32)
        pairs = {}
        for rank, (a, b) in enumerate(merges):
            pairs.setdefault((vocab[a], vocab[b]), (rank, vocab[a + b]))
        self.rules = PairTable(pairs, max(vocab.values()) + 1)
        self.inside = np.zeros((512, 512), bool)  # pairs of symbols that stand together inside some token
        for token in vocab:
            closed = token.endswith(end) and token != end
            raw = token[:-len(end)] if closed else token
            if raw and all(c in code for c in raw):
                s = [code[c] for c in raw]
                s[-1] += 256 * closed
                self.inside[s[:-1], s[1:]] = True
        self.token = np.full(max([*vocab.values(), *self.special.values()]) + 1, "", object)
        for table in (vocab, self.special):
            for t, i in table.items():
                self.token[i] = t
        self.kinds = character_kinds(0x3000)
        self.limit = cache_fragments
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)
        self.place = np.zeros(0, np.int64)
        self.length = np.zeros(0, np.int64)
        self.pool = np.zeros(0, np.int32)

    def _symbols(self, text: str) -> np.ndarray:
        """The text's bytes without white space, plus 256 where a word ends."""
        chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        if len(chars) and chars.max() >= len(self.kinds):
            self.kinds = character_kinds(0x110000)
        kind = self.kinds[chars]
        first = np.ones(len(chars), bool)
        first[1:] = (kind[1:] != kind[:-1]) | (kind[1:] == NUMBER)
        quotes = np.flatnonzero((chars == 39) & first)
        for c in CONTRACTIONS if len(quotes) else ():
            at = quotes[quotes + len(c) <= len(chars)]
            for j in range(1, len(c)):
                at = at[chars[at + j] == ord(c[j])]
            first[at + 1] = False
            after = at + len(c)
            first[after[after < len(chars)]] = True
        last = np.ones(len(chars), bool)
        last[:-1] = first[1:]
        width = 1 + (chars > 0x7F).astype(np.int64) + (chars > 0x7FF) + (chars > 0xFFFF)
        data = np.frombuffer(text.encode("utf-8"), np.uint8).astype(np.int16)
        data[np.cumsum(width)[last] - 1] += 256
        return data[np.repeat(kind != SPACES, width)]

    @staticmethod
    def normalise(text: str) -> str:
        """Composed characters, each lower-cased by itself."""
        if text.isascii():
            return text.lower()
        if BEYOND_LATIN.search(text):  # rules differ between Unicode versions: ask the library
            return LIBRARY_NORMALISER.normalize_str(text)
        return unicodedata.normalize("NFC", text).lower()

    def encode_batch(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and each text's bounds in them."""
        special = [i for i, t in enumerate(texts) if "<" in t and self.special_pattern.search(t)]
        if special:
            return self._with_special(texts, set(special))
        parts = [self._symbols(self.normalise(t)) for t in texts]
        sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        edges = np.concatenate(([0], np.cumsum(sizes)))
        symbols = np.concatenate([*parts, np.zeros(0, np.int16)])
        if not len(symbols):
            return np.zeros(0, np.int32), edges
        cut = np.concatenate(([True], ~self.inside[symbols[:-1], symbols[1:]], [True]))
        where = np.flatnonzero(cut)
        starts, ends = where[:-1], where[1:]
        found = self._encode_fragments(symbols, starts, ends)
        count, place = self.length[found], self.place[found]
        upto = np.concatenate(([0], np.cumsum(count)))
        ids = self.pool[np.arange(upto[-1]) - np.repeat(upto[:-1] - place, count)]
        return ids, upto[np.searchsorted(starts, edges)]

    def _with_special(self, texts: list[str], special: set[int]) -> tuple[np.ndarray, np.ndarray]:
        """Texts that name special tokens: their strings become single ids, the rest is encoded between them."""
        pieces, owner, fixed = [], [], []
        for i, t in enumerate(texts):
            at = 0
            for m in self.special_pattern.finditer(t) if i in special else ():
                pieces.append(t[at:m.start()]); owner.append(i); fixed.append(self.special[m[0]])
                at = m.end()
            pieces.append(t[at:]); owner.append(i); fixed.append(-1)
        masked = [self.special_pattern.sub("", p) for p in pieces]
        ids, bounds = self.encode_batch(masked)
        out: list[list[np.ndarray]] = [[] for _ in texts]
        for k, i in enumerate(owner):
            out[i].append(ids[bounds[k]:bounds[k + 1]])
            if fixed[k] >= 0:
                out[i].append(np.array([fixed[k]], np.int32))
        joined = [np.concatenate(x) for x in out]
        return np.concatenate(joined), np.concatenate(([0], np.cumsum([len(x) for x in joined])))

    def _encode_fragments(self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Each fragment's index in the table of encoded fragments, after adding those it lacks."""
        hashes = range_hashes((symbols.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93), starts, ends)
        distinct, example, inverse = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > self.limit:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        new = np.ones(len(distinct), bool)
        inside = at < len(self.known)
        new[inside] = self.known[at[inside]] != distinct[inside]
        if new.any():
            a, b = starts[example[new]], ends[example[new]]
            ids, count = self._merge_all(symbols, a, b)
            place = len(self.pool) + np.concatenate(([0], np.cumsum(count)[:-1]))
            self.pool = np.concatenate((self.pool, ids))
            self.known = np.insert(self.known, at[new], distinct[new])
            self.place = np.insert(self.place, at[new], place)
            self.length = np.insert(self.length, at[new], count)
            at = np.searchsorted(self.known, distinct)
        return at[inverse]

    def _merge_all(self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the given fragments one after another, and how many each has."""
        sizes = ends - starts
        count = np.zeros(len(sizes), np.int64)
        results, owners = [], []
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            if size > LONG:
                for r in rows:
                    ids = self._merge_long(self.symbol_id[symbols[starts[r]:ends[r]]].tolist())
                    count[r] = len(ids)
                    results.append(np.array(ids, np.int32)); owners.append(np.full(len(ids), r))
                continue
            grid = self.symbol_id[symbols[starts[rows, None] + np.arange(size)]]
            while grid.shape[1] > 1 and len(rows):
                rule = self.rules.find(grid[:, :-1], grid[:, 1:])
                rank = np.where(rule >= 0, self.rules.rank[rule], NONE)
                rank[(grid[:, 1:] < 0)] = NONE
                at = rank.argmin(1)
                best = np.take_along_axis(rank, at[:, None], 1)[:, 0]
                done = best == NONE
                if done.any():
                    left = grid[done]
                    keep = left >= 0
                    results.append(left[keep]); owners.append(np.repeat(rows[done], keep.sum(1)))
                    count[rows[done]] = keep.sum(1)
                    grid, rows, at, rule = grid[~done], rows[~done], at[~done], rule[~done]
                    if not len(rows):
                        break
                merged = self.rules.merged[np.take_along_axis(rule, at[:, None], 1)[:, 0]]
                take = np.arange(grid.shape[1] - 1)[None, :]
                grid_next = np.take_along_axis(grid, take + (take > at[:, None]), 1)
                grid_next[np.arange(len(rows)), at] = merged
                grid = grid_next
            if len(rows):
                results.append(grid[:, 0]); owners.append(rows)
                count[rows] = 1
        order = np.argsort(np.concatenate(owners), kind="stable")
        return np.concatenate(results)[order], count

    def _merge_long(self, ids: list[int]) -> list[int]:
        """The same merges for one long fragment, lowest rank first, from a heap."""
        after = [*range(1, len(ids)), -1]
        before = [*range(-1, len(ids) - 1)]
        rules = self.rules

        def rules_of(at: list[int]) -> list[tuple[int, int, int, int, int]]:
            a = np.array([ids[i] for i in at]); b = np.array([ids[after[i]] for i in at])
            found = rules.find(a, b)
            return [(int(rules.rank[r]), i, int(x), int(y), int(rules.merged[r]))
                    for r, i, x, y in zip(found, at, a, b) if r >= 0]

        heap = rules_of([*range(len(ids) - 1)])
        heapq.heapify(heap)
        while heap:
            _, i, a, b, merged = heapq.heappop(heap)
            j = after[i]
            if ids[i] != a or j < 0 or ids[j] != b:
                continue
            ids[i], ids[j] = merged, -1
            after[i] = after[j]
            if after[j] >= 0:
                before[after[j]] = i
            near = [k for k in (before[i], i) if k >= 0 and after[k] >= 0]
            for item in rules_of(near) if near else ():
                heapq.heappush(heap, item)
        return [x for x in ids if x >= 0]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' strings joined by spaces, as the tokenizer file names no decoder."""
        return " ".join(self.token[ids])


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, built once in each Python process."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def tokenizer_path(path: str | None) -> str:
    """The given file, else the word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """(doc_id, ids, decoded): every text's token ids and the text they decode to."""
    path = tokenizer_path(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        e = encoder(path)
        for batch, texts in text_slices(batches):
            ids, bounds = e.encode_batch(texts)
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"),
                pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32())),
                pa.array([e.decode(ids[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.string()),
            ], ["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids array<int>, decoded string")


def token_digests(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256): fingerprints of the encoded and decoded texts."""
    path = tokenizer_path(tokenizer)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        e = encoder(path)
        for batch, texts in text_slices(batches):
            ids, bounds = e.encode_batch(texts)
            each = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(np.diff(bounds), pa.int64()),
                pa.array([hashlib.sha256(x.astype("<u4").tobytes()).hexdigest() for x in each]),
                pa.array([hashlib.sha256(e.decode(x).encode()).hexdigest() for x in each]),
            ], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_digests_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode every document and return the fingerprints of both."""
    return token_digests(spark.read.parquet(f"{base_dir}/documents.parquet"))
