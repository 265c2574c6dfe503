"""Streaming report jobs: daily merchant sales, first top-ups and purchases, logins, net bills.

Each job reads a feed with its declared schema, keeps its state in Spark's
state store (use the RocksDB provider on a cluster) and upserts the changed
keys of every micro-batch into a partitioned table.  The ``*_job`` entry
points drain the feed available now and return the stored table, so a
restart resumes from the checkpoint and never counts a row twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens import rules
from paylens.functions.timecols import epoch_day, idiv, month_start, ntz_day
from paylens.operators.orders import BILL_PRODUCTS, in_local_months, vnd
from paylens.operators.wallet import buyer_purchases
from paylens.sources.tables import SCHEMAS, table_path
from paylens.streaming.upsert import key_bucket, path_exists, stream_location, upsert_partitions


def read_feed(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A table's files as a stream: a folder of part files, or the single file in base_dir."""
    r = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    folder = table_path(base_dir, name)
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(folder)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return r.parquet(folder)
    return r.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def _run(updates: DataFrame, table: str, checkpoint: str, keys: list[str], partition_col: str,
         trigger: dict | None = None):
    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_partitions(batch, table, keys, partition_col)

    w = (updates.writeStream.outputMode("update").foreachBatch(sink)
         .option("checkpointLocation", checkpoint))
    w = w.trigger(**(trigger or {"availableNow": True}))
    return w.start()


def _drain(query) -> None:
    query.awaitTermination()


# -------------------------------------------------------- daily merchant sales

def merchant_daily_sales_updates(orders: DataFrame) -> DataFrame:
    """Completed orders once per order_id, aggregated per merchant and local completion day.

    The de-duplication state holds every order_id seen, so a repeated
    delivery is dropped however late it comes; a late completion updates its
    own (earlier) day.
    """
    done = (orders.filter((F.col("status") == rules.COMPLETED) & F.col("complete_time").isNotNull())
            .select("order_id", "merchant_id", "complete_time", "total_discount_price")
            .dropDuplicates(["order_id"]))
    return (done.groupBy("merchant_id", epoch_day("complete_time").alias("sale_date"))
            .agg(F.count(F.lit(1)).alias("orders"),
                 idiv(F.sum("total_discount_price"), rules.MERCHANT_MONEY_SCALE).alias("gross_vnd")))


def stream_merchant_daily_sales(spark: SparkSession, source_dir: str, output: str | None = None,
                                trigger: dict | None = None, max_files_per_trigger: int | None = None):
    table, ckpt = stream_location(spark, "merchant_daily_sales", source_dir, output)
    feed = read_feed(spark, source_dir, "sales_order", max_files_per_trigger)
    q = _run(merchant_daily_sales_updates(feed), table, ckpt,
             ["merchant_id", "sale_date"], "sale_date", trigger)
    return q, table


def read_merchant_daily_sales(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).select("merchant_id", F.col("sale_date").cast("date"), "orders", "gross_vnd")


def stream_merchant_daily_sales_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drain the order feed into the daily merchant sales table and return the table."""
    q, table = stream_merchant_daily_sales(spark, base_dir)
    _drain(q)
    return read_merchant_daily_sales(spark, table)


# ----------------------------------------------------------- first GIRO top-up

def first_giro_topup_updates(topups: DataFrame) -> DataFrame:
    giro = topups.filter((F.col("type") == rules.TOPUP_TYPE) & (F.col("status") == rules.TOPUP_SUCCESS)
                         & (F.col("topup_channel") == rules.GIRO_CHANNEL))
    first = F.min(F.struct("txn_id", "amount", "create_time", "bank_id"))
    return (giro.groupBy("uid").agg(first.alias("f"))
            .select("uid", F.col("f.txn_id").alias("first_txn_id"),
                    idiv(F.col("f.amount"), rules.MERCHANT_MONEY_SCALE).alias("first_amount"),
                    ntz_day(F.col("f.create_time"), rules.TOPUP_CLOCK_SHIFT_H).alias("first_day"),
                    F.col("f.bank_id").alias("bank_id"), key_bucket("uid").alias("bucket")))


def stream_first_giro_topup(spark: SparkSession, source_dir: str, output: str | None = None,
                            trigger: dict | None = None, max_files_per_trigger: int | None = None):
    table, ckpt = stream_location(spark, "first_giro_topup", source_dir, output)
    feed = read_feed(spark, source_dir, "topup_txn", max_files_per_trigger)
    q = _run(first_giro_topup_updates(feed), table, ckpt,
             ["uid"], "bucket", trigger)
    return q, table


def stream_first_giro_topup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drain the top-up feed into the first GIRO top-up table and return the table."""
    q, table = stream_first_giro_topup(spark, base_dir)
    _drain(q)
    return spark.read.parquet(table).select("uid", "first_txn_id", "first_amount", "first_day", "bank_id")


# ------------------------------------------------------ first wallet purchase

def first_purchase_updates(orders: DataFrame) -> DataFrame:
    """Earliest purchase per user; ties on valid_time go to the smallest order_id."""
    class _Bundle:
        wallet_order = orders
    first = F.min(F.struct("valid_time", "order_id"))
    return (buyer_purchases(_Bundle).groupBy("uid").agg(first.alias("f"))
            .select("uid", epoch_day(F.col("f.valid_time")).alias("first_buy_date"),
                    F.col("f.order_id").alias("first_order_id"), key_bucket("uid").alias("bucket")))


def stream_wallet_first_purchase(spark: SparkSession, source_dir: str, output: str | None = None,
                                 trigger: dict | None = None, max_files_per_trigger: int | None = None):
    table, ckpt = stream_location(spark, "wallet_first_purchase", source_dir, output)
    feed = read_feed(spark, source_dir, "wallet_order", max_files_per_trigger)
    q = _run(first_purchase_updates(feed), table, ckpt,
             ["uid"], "bucket", trigger)
    return q, table


def stream_wallet_first_purchase_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drain the wallet order feed into the first-purchase table and return the table."""
    q, table = stream_wallet_first_purchase(spark, base_dir)
    _drain(q)
    return spark.read.parquet(table).select("uid", "first_buy_date", "first_order_id")


# --------------------------------------------------------------- daily logins

def daily_login_updates(events: DataFrame) -> DataFrame:
    """Distinct users per local login day; state keeps each (user, day) seen."""
    logins = (events.filter(F.col("action") == rules.LOGIN_ACTION)
              .select("uid", epoch_day("time").alias("login_date"))
              .dropDuplicates(["uid", "login_date"]))
    return logins.groupBy("login_date").agg(F.count(F.lit(1)).alias("A1_login"))


def stream_wallet_daily_logins(spark: SparkSession, source_dir: str, output: str | None = None,
                               trigger: dict | None = None, max_files_per_trigger: int | None = None):
    table, ckpt = stream_location(spark, "wallet_daily_logins", source_dir, output)
    feed = read_feed(spark, source_dir, "login_log", max_files_per_trigger)
    q = _run(daily_login_updates(feed), table, ckpt,
             ["login_date"], "login_date", trigger)
    return q, table


def stream_wallet_daily_logins_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Drain the login feed into the daily distinct-login table and return the table."""
    q, table = stream_wallet_daily_logins(spark, base_dir)
    _drain(q)
    return spark.read.parquet(table).select(F.col("login_date").cast("date"), "A1_login")


# ------------------------------------------------------------- net bill counts

def bill_state_updates(orders: DataFrame, refunds: DataFrame, month=rules.DEFAULT_MONTH) -> DataFrame:
    """Per order_id: whether it is a bill of month M and whether a refund row has been seen.

    Orders and refunds are one keyed stream; the state per order_id keeps the
    two flags, so a refund arriving before or after its order is matched.
    Orders that are not bills of M are dropped before the state, but every
    refund id is kept because its order may still come.
    """
    m = month_start(month)
    product = F.lower(F.col("product_show_name"))
    bills = (orders.filter((F.col("status") == rules.COMPLETED) & in_local_months("complete_time", m)
                           & (vnd() >= rules.MIN_BILL_VND) & product.isin(*BILL_PRODUCTS))
             .select("order_id", "merchant_id", product.alias("product"),
                     F.lit(True).alias("is_bill"), F.lit(False).alias("refunded")))
    refs = refunds.select("order_id", F.lit(None).cast("bigint").alias("merchant_id"),
                          F.lit(None).cast("string").alias("product"),
                          F.lit(False).alias("is_bill"), F.lit(True).alias("refunded"))
    return (bills.unionByName(refs).groupBy("order_id")
            .agg(F.max("merchant_id").alias("merchant_id"), F.max("product").alias("product"),
                 F.max("is_bill").alias("is_bill"), F.max("refunded").alias("refunded"))
            .withColumn("bucket", key_bucket("order_id")))


def stream_net_bill_counts(spark: SparkSession, source_dir: str, month=rules.DEFAULT_MONTH,
                           output: str | None = None, trigger: dict | None = None,
                           max_files_per_trigger: int | None = None):
    """Keep the per-order bill state table and the per-merchant count table current.

    After each micro-batch's order states are upserted, the counts of the
    (merchant, product) pairs it touched are recomputed from the order-state
    table and upserted, so a refund retracts its bill's count.
    """
    base, ckpt = stream_location(spark, f"net_bill_counts_{month_start(month):%Y%m}", source_dir, output)
    state_table, counts_table = base + "/orders", base + "/counts"
    updates = bill_state_updates(read_feed(spark, source_dir, "sales_order", max_files_per_trigger),
                                 read_feed(spark, source_dir, "refund", max_files_per_trigger), month)

    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_partitions(batch, state_table, ["order_id"], "bucket")
        touched = batch.filter(F.col("is_bill")).select("merchant_id", "product").distinct()
        state = spark.read.parquet(state_table)
        counts = (state.filter(F.col("is_bill")).join(touched, ["merchant_id", "product"], "left_semi")
                  .groupBy("merchant_id", "product")
                  .agg(F.count(F.when(~F.col("refunded"), F.lit(1))).alias("bills")))
        counts = touched.join(counts, ["merchant_id", "product"], "left").fillna(0, ["bills"])
        upsert_partitions(counts.withColumn("bucket", key_bucket("merchant_id")), counts_table,
                          ["merchant_id", "product"], "bucket")

    w = (updates.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", ckpt)
         .trigger(**(trigger or {"availableNow": True})))
    return w.start(), counts_table


def read_net_bill_counts(spark: SparkSession, table: str) -> DataFrame:
    """Current counts; pairs whose bills were all refunded are kept as 0 and hidden here."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], "merchant_id BIGINT, product STRING, bills BIGINT")
    return (spark.read.parquet(table).filter(F.col("bills") > 0)
            .select("merchant_id", "product", F.col("bills").cast("long")))


def stream_net_bill_counts_job(spark: SparkSession, base_dir: str, month=rules.DEFAULT_MONTH) -> DataFrame:
    """Drain the order and refund feeds into the net bill count table of month M and return it."""
    q, table = stream_net_bill_counts(spark, base_dir, month)
    _drain(q)
    return read_net_bill_counts(spark, table)
