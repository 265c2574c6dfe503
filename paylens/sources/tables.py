"""Declared schemas of the source tables and a lazy table bundle.

Each table is one Parquet dataset named ``<name>.parquet`` under a base folder
(a file or a folder of part files).  A table that lacks a declared column is
refused, and reading with the declared schema means a file with different
column types fails at scan time instead of producing
silently wrong numbers, and lets Catalyst prune columns and push filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    "sales_order": (
        "order_id STRING, merchant_id BIGINT, status STRING, category_name STRING, "
        "product_show_name STRING, carrier_name STRING, product_name STRING, "
        "total_discount_price BIGINT, product_price BIGINT, product_discount_price BIGINT, "
        "commission BIGINT, create_time BIGINT, update_time BIGINT, payment_time BIGINT, "
        "complete_time BIGINT"
    ),
    "refund": "order_id STRING",
    "merchant": (
        "id BIGINT, m_name STRING, address STRING, city STRING, contact STRING, "
        "merchant_source INT, m_type INT, m_status INT, create_time BIGINT"
    ),
    "merchant_user": "uid BIGINT, merchant_id BIGINT, phone STRING, role INT",
    "outlet": "merchant_id BIGINT, category INT, create_time BIGINT",
    "staff": "staff_id BIGINT, merchant_id BIGINT, real_name STRING",
    "merchant_agent": "merchant_id BIGINT, agent_id BIGINT",
    "agent": "id BIGINT, name STRING, region INT",
    "topup_txn": (
        "txn_id BIGINT, uid BIGINT, to_uid BIGINT, type INT, status INT, topup_channel INT, "
        "bank_id INT, amount BIGINT, create_time TIMESTAMP_NTZ, update_time TIMESTAMP_NTZ"
    ),
    "bank_account": "account_id BIGINT, user_id BIGINT, status INT, create_time BIGINT",
    "wallet_order": (
        "order_id BIGINT, uid BIGINT, status INT, memo STRING, valid_time BIGINT, "
        "payment_valid_time BIGINT, topup_channel_id INT, payment_channel_id INT, "
        "topup_payable_amount BIGINT, payment_payable_amount BIGINT, payment_cash_amount BIGINT, "
        "currency_amount BIGINT, topup_coins_amount BIGINT, payment_coins_num BIGINT, "
        "item_id STRING, extra_data STRING"
    ),
    "login_log": "uid BIGINT, time BIGINT, action INT",
    "legacy_purchase": (
        "id BIGINT, product_id BIGINT, retailer_id BIGINT, base_price BIGINT, time_stamp TIMESTAMP_NTZ"
    ),
    "legacy_product": "id BIGINT, gl_code STRING, category STRING, name STRING",
    "legacy_retailer": (
        "id BIGINT, first_name STRING, last_name STRING, balance BIGINT, date_created TIMESTAMP_NTZ"
    ),
    "registration": "uid BIGINT, register_time BIGINT",
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, location: str | None = None) -> DataFrame:
    """Scan one source table with its declared schema.

    ``location`` overrides where the table lives: a Parquet path, or
    ``catalog:<db.table>`` for a table registered in the session catalog.
    """
    if location and location.startswith("catalog:"):
        wanted = [c.split()[0] for c in SCHEMAS[name].split(", ")]
        return spark.table(location[len("catalog:"):]).select(*wanted)
    path = location or table_path(base_dir, name)
    # With a given schema Spark fills absent columns with NULL, so they are looked for first.
    missing = {c.split()[0] for c in SCHEMAS[name].split(", ")} - set(spark.read.parquet(path).columns)
    if missing:
        raise ValueError(f"{path} lacks the columns {', '.join(sorted(missing))}")
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class Tables:
    """Lazy bundle of the source tables under one base folder.

    Attributes are DataFrames; each is read on first use and cached on the
    bundle object (the plan, not the data), so one job reuses one scan node
    and Spark can reuse the exchange when a table is read twice.  Tables
    default to ``<base_dir>/<name>.parquet``; ``locations`` maps a table to
    another path or to ``catalog:<db.table>``, so one job can span sources.
    """

    def __init__(self, spark: SparkSession, base_dir: str, overrides: dict[str, DataFrame] | None = None,
                 locations: dict[str, str] | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self._frames: dict[str, DataFrame] = dict(overrides or {})
        self._locations: dict[str, str] = dict(locations or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS and name not in self.__dict__.get("_frames", {}):
            raise AttributeError(name)
        frames = self.__dict__["_frames"]
        if name not in frames:
            frames[name] = read_table(self.spark, self.base_dir, name, self.__dict__["_locations"].get(name))
        return frames[name]

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy of the bundle with one table replaced (e.g. a cleaned version)."""
        t = Tables(self.spark, self.base_dir, self._frames, self._locations)
        t._frames[name] = df
        return t
