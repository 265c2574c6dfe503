"""Text and vector operators for preparing training corpora.

Each module holds one operator as a function over DataFrames, and a ``*_job``
that applies it to a folder of Parquet tables.
"""
