"""Loading raw feeds into clean, partitioned tables, and keyed top-up merges.

Raw files are read with the declared schema, so a file that lacks a column or
holds other types fails the load instead of loading wrong values.  Loads merge
into the stored table by order_id: orders of earlier files stay, a newer
version of an order replaces the stored one even when it belongs to another
partition, and a repeated load changes nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens import rules
from paylens.functions.timecols import epoch_day, ntz_day
from paylens.operators.wallet import PARTNER_PATH, json_scalar, json_valid
from paylens.session import table_location
from paylens.sources.tables import SCHEMAS, read_table
from paylens.streaming.upsert import DEFAULT_BUCKETS, key_bucket, merge_latest

SALES_ORDER_COLUMNS = [c.split()[0] for c in SCHEMAS["sales_order"].split(", ")]
WALLET_ORDER_COLUMNS = [c.split()[0] for c in SCHEMAS["wallet_order"].split(", ")]


def _source_tag(raw_dir: str) -> str:
    return hashlib.sha1(raw_dir.rstrip("/").encode()).hexdigest()[:12]


def ingest_sales_orders(spark: SparkSession, raw_dir: str, output: str | None = None,
                        quarantine: str | None = None) -> str:
    """Load sales_order into a clean table partitioned by local completion month.

    Rows with a NULL order_id or merchant_id go to the quarantine folder;
    the rest keep their stored values, once per order_id (the latest
    update_time wins), with local complete_date and payment_date added.
    """
    path = table_location(spark, "sales_order_clean", output, source=raw_dir)
    bad_path = quarantine or path + "_quarantine"
    raw = read_table(spark, raw_dir, "sales_order")
    rejected = F.col("order_id").isNull() | F.col("merchant_id").isNull()
    (raw.filter(rejected).withColumn("source", F.lit(_source_tag(raw_dir)))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source").parquet(bad_path))
    clean = (raw.filter(~rejected)
             .withColumn("complete_date", epoch_day("complete_time"))
             .withColumn("payment_date", epoch_day("payment_time"))
             .withColumn("complete_month", F.trunc("complete_date", "month")))
    merge_latest(clean, path, ["order_id"], [F.col("update_time"), F.col("complete_time"), F.col("payment_time")],
                 "complete_month", moves=True)
    return path


def read_sales_orders(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*SALES_ORDER_COLUMNS, "complete_date", "payment_date")


def sales_order_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load sales_order into the clean order table and return it."""
    return read_sales_orders(spark, ingest_sales_orders(spark, base_dir))


def ingest_wallet_orders(spark: SparkSession, raw_dir: str, output: str | None = None) -> str:
    """Load wallet_order into a clean table partitioned by local valid date.

    Adds the local dates, whether extra_data is valid JSON, and the partner
    reference parsed from it; invalid JSON rows are kept.  Of several versions
    of an order the latest payment time wins.
    """
    path = table_location(spark, "wallet_order_clean", output, source=raw_dir)
    raw = read_table(spark, raw_dir, "wallet_order")
    clean = (raw.withColumn("valid_date", epoch_day("valid_time"))
             .withColumn("payment_date", epoch_day("payment_valid_time"))
             .withColumn("extra_valid", json_valid("extra_data"))
             .withColumn("partner_reference_mct", json_scalar("extra_data", PARTNER_PATH)))
    merge_latest(clean, path, ["order_id"], [F.col("payment_valid_time"), F.col("valid_time"), F.col("status")],
                 "valid_date", moves=True)
    return path


def read_wallet_orders(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*WALLET_ORDER_COLUMNS, F.col("valid_date").cast("date"),
                                           "payment_date", "extra_valid", "partner_reference_mct")


def wallet_order_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load wallet_order into the clean wallet order table and return it."""
    return read_wallet_orders(spark, ingest_wallet_orders(spark, base_dir))


TOPUP_COLUMNS = [c.split()[0] for c in SCHEMAS["topup_txn"].split(", ")]


def topup_version():
    """Version order of a top-up row: later update_time (NULL oldest), then status, then amount."""
    return [F.col("update_time").isNotNull(), F.col("update_time"), F.col("status"), F.col("amount")]


def merge_topup_batch(batch: DataFrame, path: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Merge one batch of top-up records into the current table on txn_id."""
    rows = batch.select(*TOPUP_COLUMNS).withColumn("bucket", key_bucket("txn_id", buckets))
    merge_latest(rows, path, ["txn_id"], topup_version(), "bucket")


def read_topups(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.parquet(path).select(*TOPUP_COLUMNS)
            .withColumn("business_date", ntz_day("create_time", rules.TOPUP_CLOCK_SHIFT_H)))


LEGACY_PURCHASE_COLUMNS = [c.split()[0] for c in SCHEMAS["legacy_purchase"].split(", ")]
LEGACY_ADDED_COLUMNS = ["purchase_date", "gl_code", "category", "product_name", "first_name", "last_name", "is_chainstore"]
LEGACY_CLOCK_SHIFT_H = 7  # legacy purchases are stored as a UTC wall clock
CHAIN_NAME = "chainstore"


def ingest_legacy_purchases(spark: SparkSession, raw_dir: str, output: str | None = None) -> str:
    """Load legacy_purchase with its product and retailer into a clean table partitioned by local purchase month.

    Every purchase is kept, once per id; columns of an unknown product or
    retailer are NULL.  Repeated and further loads leave stored purchases as they are.
    """
    path = table_location(spark, "legacy_purchase_clean", output, source=raw_dir)
    products = read_table(spark, raw_dir, "legacy_product").select(
        F.col("id").alias("product_id"), "gl_code", "category", F.col("name").alias("product_name"))
    retailers = read_table(spark, raw_dir, "legacy_retailer").select(F.col("id").alias("retailer_id"), "first_name", "last_name")
    in_chain = [F.coalesce(F.lower(name).contains(CHAIN_NAME), F.lit(False)) for name in ("first_name", "last_name")]
    clean = (read_table(spark, raw_dir, "legacy_purchase").dropDuplicates(["id"])
             .join(products, "product_id", "left").join(retailers, "retailer_id", "left")
             .withColumn("is_chainstore", in_chain[0] | in_chain[1])
             .withColumn("purchase_date", ntz_day("time_stamp", LEGACY_CLOCK_SHIFT_H))
             .select(*LEGACY_PURCHASE_COLUMNS, *LEGACY_ADDED_COLUMNS, F.trunc("purchase_date", "month").alias("purchase_month")))
    merge_latest(clean, path, ["id"], [F.col("time_stamp")], "purchase_month")
    return path


def read_legacy_purchases(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*LEGACY_PURCHASE_COLUMNS, *LEGACY_ADDED_COLUMNS)


def legacy_purchase_ingest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load legacy purchases into their clean table and return it."""
    return read_legacy_purchases(spark, ingest_legacy_purchases(spark, base_dir))


LEGACY_PURCHASES_SQL = """
SELECT DISTINCT p.*, CAST(time_stamp + INTERVAL 7 HOUR AS DATE) AS purchase_date, gl_code, category, g.name AS product_name,
       first_name, last_name, coalesce(contains(lower(first_name), 'chainstore'), false)
                              OR coalesce(contains(lower(last_name), 'chainstore'), false) AS is_chainstore
FROM legacy_purchase p LEFT JOIN legacy_product g ON g.id = product_id LEFT JOIN legacy_retailer r ON r.id = retailer_id
"""
