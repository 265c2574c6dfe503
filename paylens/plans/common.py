"""Glue shared by the job entry points."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession

from paylens.sources.tables import Tables


def job_of(fn):
    """Entry point (spark, base_dir, **params) for a job written over a Tables bundle."""

    @functools.wraps(fn)
    def run(spark: SparkSession, base_dir: str, **params) -> DataFrame:
        return fn(Tables(spark, base_dir), **params)

    run.__name__ = f"{fn.__name__}_job"
    run.__qualname__ = run.__name__
    return run
