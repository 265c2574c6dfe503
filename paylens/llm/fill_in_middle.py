"""Fill-in-the-middle training texts: a document cut in three parts and put together in another order.

Two cuts, drawn from the document's id, split a text into prefix, middle and
suffix.  The output gives the prefix and suffix first and the middle last, each
behind its marker, so that a model trained on it learns to fill gaps.

Texts stay UTF-8 bytes throughout.  A sparse index of exceptions records only
where multibyte characters stand and how many bytes they have beyond one; a
search in it converts between byte and character places, and a text without
such characters needs no index at all.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
MARKERS = ("<P>", "<S>", "<M>")


class CharacterIndex:
    """Converts between byte and character places of one UTF-8 text."""

    def __init__(self, data: np.ndarray):
        self.bytes = len(data)
        self.at = np.flatnonzero(data >= 0xC0)  # first bytes of multibyte characters
        lead = data[self.at]
        width = 1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0)
        self.excess = np.concatenate(([0], np.cumsum(width)))
        self.character = self.at - self.excess[:-1]
        self.characters = self.bytes - int(self.excess[-1])

    def to_characters(self, places: np.ndarray) -> np.ndarray:
        """Characters before byte places, which must not lie inside a character."""
        return places - self.excess[np.searchsorted(self.at, places)]

    def to_bytes(self, places: np.ndarray) -> np.ndarray:
        """Bytes before character places."""
        return places + self.excess[np.searchsorted(self.character, places)]


def draws(doc_id: int | None, seed: str) -> list[int]:
    """Four 32-bit numbers from a hash of the seed and the document's id (nothing stands for a null id)."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4], "big") for i in range(0, 16, 4)]


def check_markers(markers: tuple[str, str, str]) -> None:
    """Refuse markers that could be found anywhere but where they were put."""
    for i, a in enumerate(markers):
        for j, b in enumerate(markers):
            if not a or (i != j and a in b) or any(a.endswith(b[:n]) for n in range(1, len(b))):
                raise ValueError(f"markers must not be empty or overlap: {a!r}, {b!r}")


def fill_in_middle(docs: DataFrame, unit: str = "line", rate: int = 100, suffix_first: int = 50, seed: str = "7",
                   markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output) for every document.

    ``unit`` says where a text may be cut: after every "line" or "character"; ``n`` is their number.  ``rate`` percent
    of the texts are cut, of these ``suffix_first`` percent have the suffix first.  Null texts count as empty; empty
    texts and those that hold a marker keep the form "plain", with null part lengths.  Equal ids get equal cuts,
    other columns are not read, and an empty table gives an empty result.
    """
    check_markers(markers)
    if unit not in ("line", "character"):
        raise ValueError(f"unknown unit: {unit}")
    prefix_mark, suffix_mark, middle_mark = found = [m.encode() for m in markers]

    def rewrite(doc_id: int | None, text: bytes) -> tuple[int, str, int | None, int | None, bytes]:
        data = np.frombuffer(text, np.uint8)
        index = None if text.isascii() else CharacterIndex(data)
        if unit == "line":
            ends = np.concatenate(([0], np.flatnonzero(data == 10) + 1))
            if ends[-1] < len(text):
                ends = np.append(ends, len(text))
            n = len(ends) - 1
        else:
            n = index.characters if index else len(text)
        h1, h2, h3, h4 = draws(doc_id, seed)
        if not text or any(m in text for m in found) or h3 % 100 >= rate:
            return n, PLAIN, None, None, text
        cuts = np.sort([h1 % (n + 1), h2 % (n + 1)])
        if unit == "line":
            cuts = ends[cuts]
            chars = index.to_characters(cuts) if index else cuts
        else:
            chars = cuts
            cuts = index.to_bytes(cuts) if index else cuts
        prefix, middle, suffix = text[:cuts[0]], text[cuts[0]:cuts[1]], text[cuts[1]:]
        form = SUFFIX_FIRST if h4 % 100 < suffix_first else PREFIX_FIRST
        first = [prefix_mark, prefix, suffix_mark, suffix]
        if form == SUFFIX_FIRST:
            first = first[2:] + first[:2]
        return n, form, int(chars[0]), int(chars[1] - chars[0]), b"".join([*first, middle_mark, middle])

    def rewrite_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows = [rewrite(i.as_py(), t.as_py() or b"") for i, t in zip(part["doc_id"], part["text"])]
                columns = [pa.array(c, k) for c, k in zip(
                    zip(*rows), (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()))]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], *columns], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        rewrite_all, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output binary",
    ).withColumn("output", F.col("output").cast("string"))


def restored_text(output: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The document's own text, from an output and its form alone."""
    prefix_mark, suffix_mark, middle_mark = map(F.lit, markers)

    def between(first_mark: Column, second_mark: Column) -> tuple[Column, Column, Column]:
        first = F.split_part(F.split_part(output, second_mark, F.lit(1)), first_mark, F.lit(2))
        rest = F.split_part(output, second_mark, F.lit(2))
        return first, F.split_part(rest, middle_mark, F.lit(1)), F.split_part(rest, middle_mark, F.lit(2))

    prefix, suffix, middle = between(prefix_mark, suffix_mark)
    late_suffix, late_prefix, late_middle = between(suffix_mark, prefix_mark)
    return (F.when(form == PREFIX_FIRST, F.concat(prefix, middle, suffix))
            .when(form == SUFFIX_FIRST, F.concat(late_prefix, late_middle, late_suffix)).otherwise(output))


def rewritten_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cut every document at line ends and return fingerprints of the output and of the text rebuilt from it."""
    out = fill_in_middle(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return out.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
