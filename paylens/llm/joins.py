"""Joins of wide tables with narrow lists of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.session import ensure_checkpoint_dir

BROADCAST_ROWS = 1_000_000  # narrow rows: some tens of MB


def narrow_side(rows: DataFrame) -> DataFrame:
    """The rows, written once, and marked for a broadcast only if a count shows that there are few.

    The other side of the join then keeps its texts where they are; beyond the limit both sides are shuffled.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    written = rows.checkpoint()
    return F.broadcast(written) if written.count() <= BROADCAST_ROWS else written


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The documents whose doc_id is not among ``ids``."""
    return docs.join(narrow_side(ids.select("doc_id")), "doc_id", "left_anti").select(docs.columns)
