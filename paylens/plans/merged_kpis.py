"""Daily report over current merchant sales plus a legacy retail source.

The legacy source is three tables: purchases (id, product_id, retailer_id,
time_stamp as a UTC wall clock, base_price in VND), products (id, gl_code,
category, name) and retailers (id, first_name, last_name, balance,
date_created as a UTC wall clock).  Legacy segments are defined by ledger
code, category and name patterns; chain retailers are recognised by their
names.  Both branches are reduced to one row per day before the union and
the final per-day sum, so the merge costs nothing at scale.

By default the report reproduces the published figures, including the
folded finance and telco totals that add each parent to its children and
the legacy Viettel value matched on 'Vina'; ``corrected=True`` fixes both
and requires the BILL code for the NPC/SPC/CPC electricity categories.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens import rules
from paylens.functions.labels import SEGMENTS
from paylens.functions.timecols import add_months, as_date, idiv, month_start, ntz_lit
from paylens.plans.merchant_kpis import (
    network_orders, new_merchants_daily, segment_daily_wide, topup_channel_mix,
)
from paylens.operators.orders import in_local_days
from paylens.operators.rolling import rolling_distinct
from paylens.session import ensure_checkpoint_dir
from paylens.sources.tables import Tables
from paylens.functions.timecols import epoch_day

LEGACY_USD = 23_000
CHAIN_SALES_PATTERN = "chainstore"
CHAIN_RETAILER_PATTERN = "chainstore|chuỗi"
OTHER_PRODUCT_CODES = ("GCA", "MCD", "OTH", "dummy")


def legacy_segment_predicates(corrected: bool = False) -> dict[str, tuple[Column, Column]]:
    """Legacy segment -> (count predicate, value predicate), in report order."""
    gl, cat, name = F.col("gl_code"), F.col("category"), F.col("name")
    bill = gl == "BILL"
    fin = bill & (cat == "CREDIT")
    elec = (bill & ((cat == "ELECTRICITY") | cat.rlike("NPC|SPC|CPC"))) if corrected else \
        ((bill & (cat == "ELECTRICITY")) | cat.rlike("NPC|SPC|CPC"))
    telco = gl == "TELC"
    viettel = telco & cat.rlike("Viettel")
    viettel_value = viettel if corrected else telco & cat.rlike("Vina")
    preds = {
        "gppc": gl == "GPPC",
        "gppc_chainstore": gl == "GPPC",
        "fin": fin,
        "home": fin & name.rlike("Home"),
        "fe": fin & name.rlike("FE"),
        "acs_ocb": fin & name.rlike("ACS|OCB"),
        "otherfin": fin & ~name.rlike("ACS|OCB|Home|FE"),
        "elec": elec,
        "water": bill & (cat == "WATER"),
        "otherbills": bill & ~cat.rlike("WATER|ELECTRICITY|CREDIT|NPC|SPC|CPC"),
        "telco": telco,
        "mobi": telco & cat.rlike("Mobi"),
        "vina": telco & cat.rlike("Vina"),
        "viettel": viettel,
        "othertelco": telco & ~cat.rlike("Viettel|Vina|Mobi"),
        "othergames": gl == "GAME",
        "ViViet": gl == "TOPUP",
        "otherproducts": gl.isin(*OTHER_PRODUCT_CODES),
    }
    return {s: (p, viettel_value if s == "viettel" else p) for s, p in preds.items()}


def _gtv_name(s: str) -> str:
    return "chainstore_gppc_gtv" if s == "gppc_chainstore" else f"{s}_gtv"


def _name_matches(pattern: str) -> Column:
    return F.lower(F.col("first_name")).rlike(pattern) | F.lower(F.col("last_name")).rlike(pattern)


def _legacy_day(ts: str = "time_stamp") -> Column:
    return F.timestamp_add("HOUR", F.lit(7), F.col(ts)).cast("date")


def _legacy_days(ts: str, start: dt.date, end: dt.date) -> Column:
    """Local days start .. end as a raw range on a UTC wall clock, usable by the scan."""
    lo = dt.datetime.combine(start, dt.time()) - dt.timedelta(hours=7)
    hi = dt.datetime.combine(end + dt.timedelta(days=1), dt.time()) - dt.timedelta(hours=7)
    return (F.col(ts) >= ntz_lit(lo)) & (F.col(ts) < ntz_lit(hi))


def legacy_segment_metrics(purchase: DataFrame, product: DataFrame, retailer: DataFrame,
                           start, end, corrected: bool = False) -> DataFrame:
    """Per local day: legacy chain purchases and value in USD, overall and per segment."""
    s, e = as_date(start), as_date(end)
    p = (purchase.filter(_legacy_days("time_stamp", s, e))
         .select("id", "product_id", "retailer_id", "time_stamp", "base_price").dropDuplicates(["id"])
         .withColumn("valid_date", _legacy_day()))
    chains = retailer.filter(_name_matches(CHAIN_SALES_PATTERN)).select(F.col("id").alias("retailer_id"))
    prods = product.select(F.col("id").alias("product_id"), "gl_code", "category", "name")
    rows = p.join(chains, "retailer_id", "left_semi").join(prods, "product_id", "left")
    price = F.col("base_price")

    def usd(c: Column) -> Column:
        return idiv(c, LEGACY_USD)

    preds = legacy_segment_predicates(corrected)
    aggs = [F.count("id").alias("txn"), usd(F.sum(price)).alias("gross_gtv")]
    aggs += [F.count(F.when(preds[s][0], F.lit(1))).alias(f"{s}_txn") for s in SEGMENTS]
    aggs += [usd(F.sum(F.when(preds[s][1], price))).alias(_gtv_name(s)) for s in SEGMENTS]
    return rows.groupBy("valid_date").agg(*aggs)


def legacy_retailer_activity(purchase: DataFrame, retailer: DataFrame, start, end) -> DataFrame:
    """Per local day: new chain retailers with a positive balance, and active chain retailers.

    The 7- and 30-day actives repeat the one-day figure, as the published report has them.
    """
    s, e = as_date(start), as_date(end)
    chains = retailer.filter(_name_matches(CHAIN_RETAILER_PATTERN))
    new = (chains.filter((F.col("balance") > 0) & _legacy_days("date_created", s, e))
           .select("id", _legacy_day("date_created").alias("valid_date"))
           .groupBy("valid_date").agg(F.count_distinct("id").alias("new_retailers")))
    active = (purchase.filter(_legacy_days("time_stamp", s, e))
              .select("retailer_id", _legacy_day().alias("valid_date"))
              .join(chains.select(F.col("id").alias("retailer_id")), "retailer_id", "left_semi")
              .groupBy("valid_date").agg(F.count_distinct("retailer_id").alias("a1_w_txn")))
    return (active.join(new, "valid_date", "full")
            .select("valid_date", F.coalesce("new_retailers", F.lit(0)).cast("long").alias("new_retailers"),
                    *(F.coalesce("a1_w_txn", F.lit(0)).cast("long").alias(c)
                      for c in ("a1_w_txn", "a7_w_txn", "a30_w_txn"))))


CHANNEL_COLUMNS = ["channel_gtv_GIRO", "channel_gtv_Bank_transfer", "channel_gtv_Cash_collection",
                   "channel_txn_GIRO", "channel_txn_Bank_transfer", "channel_txn_Cash_collection"]
BRANCH_COLUMNS = (["txn", "gross_gtv"] + [f"{s}_txn" for s in SEGMENTS] + [_gtv_name(s) for s in SEGMENTS]
                  + ["new_merchants", "a1_w_txn"] + CHANNEL_COLUMNS)


def _fold(parts: list[str]) -> Column:
    """Row-wise a + b + ...: NULL when any part is NULL, as the published report adds them."""
    return reduce(lambda a, b: a + b, [F.col(p) for p in parts])


def merge_sources(current: DataFrame, legacy: DataFrame, corrected: bool = False) -> DataFrame:
    """Zero-pad both branches to one column set, union them (distinct), and sum per day with folds."""
    def pad(df: DataFrame) -> DataFrame:
        have = set(df.columns)
        return df.select("valid_date", *[(F.col(c) if c in have else F.lit(0)).cast("long").alias(c)
                                         for c in BRANCH_COLUMNS])

    both = pad(current).unionByName(pad(legacy)).distinct()
    if corrected:
        fin_t, fin_g = ["fin_txn"], ["fin_gtv"]
        tel_t, tel_g = ["telco_txn"], ["telco_gtv"]
    else:
        fin_t = ["fin_txn", "home_txn", "fe_txn", "acs_ocb_txn", "otherfin_txn"]
        fin_g = ["fin_gtv", "home_gtv", "fe_gtv", "acs_ocb_gtv", "otherfin_gtv"]
        tel_t = ["telco_txn", "mobi_txn", "vina_txn", "viettel_txn", "othertelco_txn"]
        tel_g = ["telco_gtv", "mobi_gtv", "vina_gtv", "viettel_gtv", "othertelco_gtv"]
    out = [
        ("txn", ["txn"]), ("gross_gtv", ["gross_gtv"]),
        ("gppc_txn", ["gppc_txn"]), ("gppc_chainstore_txn", ["gppc_chainstore_txn"]),
        ("fin_txn", fin_t), ("otherbills_txn", ["otherbills_txn", "water_txn", "elec_txn"]),
        ("telco_txn", tel_t), ("othergames_txn", ["othergames_txn"]), ("ViViet_txn", ["ViViet_txn"]),
        ("otherproducts_txn", ["otherproducts_txn"]),
        ("gppc_gtv", ["gppc_gtv"]), ("chainstore_gppc_gtv", ["chainstore_gppc_gtv"]),
        ("fin_gtv", fin_g), ("otherbills_gtv", ["otherbills_gtv", "water_gtv", "elec_gtv"]),
        ("telco_gtv", tel_g), ("othergames_gtv", ["othergames_gtv"]), ("ViViet_gtv", ["ViViet_gtv"]),
        ("otherproducts_gtv", ["otherproducts_gtv"]),
        ("new_merchants", ["new_merchants"]),
    ] + [(c, [c]) for c in CHANNEL_COLUMNS] + [("a1_w_txn", ["a1_w_txn"])]
    g = both.groupBy("valid_date").agg(*[F.sum(_fold(parts)).alias(name) for name, parts in out])
    return g.select(F.month("valid_date").alias("month"), F.dayofmonth("valid_date").alias("day"),
                    "valid_date", *[name for name, _ in out])


def current_sales_branch(t, start: dt.date, end: dt.date) -> DataFrame:
    """Current-source sales measures as the merged report counts them.

    Segments count Completed orders only and the merchant status test is
    skipped for orders and one-day actives.
    """
    orders = network_orders(t, statuses=(rules.COMPLETED,), day_range=(start, end), require_active=False)
    wide = segment_daily_wide(orders)
    ev = (t.sales_order.filter((F.col("status") == rules.COMPLETED) & (F.col("carrier_name") != rules.VI_VIET)
                               & in_local_days("payment_time", start, end))
          # One row per merchant and day before the join, so a busy merchant stays small in it.
          .select("merchant_id", epoch_day("payment_time").alias("day")).distinct()
          .join(t.merchant.filter((F.col("merchant_source") == rules.NETWORK_SOURCE)
                                  & (F.col("m_type") != rules.CHAIN_STORE_TYPE))
                .select(F.col("id").alias("merchant_id")), "merchant_id", "left_semi"))
    act = rolling_distinct(ev, "merchant_id", "day", start, end, (1,), ["a1_w_txn"]).withColumnRenamed("d", "valid_date")
    return wide.join(act, "valid_date", "left")


def with_merchants_and_topups(t, sales: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Daily sales measures with new merchants and top-ups as in the daily network report."""
    for block in (new_merchants_daily(t).select("valid_date", "new_merchants"), topup_channel_mix(t, (start, end))):
        sales = sales.join(block, "valid_date", "left")
    return sales


def current_branch(t, start: dt.date, end: dt.date) -> DataFrame:
    """All current-source measures of the merged report."""
    return with_merchants_and_topups(t, current_sales_branch(t, start, end), start, end)


def report_range(as_of) -> tuple[dt.date, dt.date]:
    d = as_date(as_of)
    return month_start(add_months(d, -2)), d - dt.timedelta(days=1)


def legacy_branch(purchase: DataFrame, product: DataFrame, retailer: DataFrame, spine: DataFrame,
                  start: dt.date, end: dt.date, corrected: bool = False) -> DataFrame:
    """Legacy measures on the current report's days; legacy actives are its one-day actives."""
    seg = legacy_segment_metrics(purchase, product, retailer, start, end, corrected)
    act = legacy_retailer_activity(purchase, retailer, start, end).select("valid_date", "a1_w_txn")
    return seg.join(spine, "valid_date", "left_semi").join(act, "valid_date", "left")


def merged_daily_kpis(t, purchase: DataFrame, product: DataFrame, retailer: DataFrame,
                      as_of=rules.DEFAULT_AS_OF, corrected: bool = False) -> DataFrame:
    """Twenty-nine-column daily report over current and legacy sources, one row per day."""
    start, end = report_range(as_of)
    ensure_checkpoint_dir(t.spark)
    sales = current_sales_branch(t, start, end).checkpoint()  # a row a day, whose dates the legacy branch needs too
    leg = legacy_branch(purchase, product, retailer, sales.select("valid_date"), start, end, corrected)
    return merge_sources(with_merchants_and_topups(t, sales, start, end), leg, corrected)


def legacy_segment_metrics_job(spark: SparkSession, base_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """Segment metrics of the legacy source over the report's days."""
    t = Tables(spark, base_dir)
    return legacy_segment_metrics(t.legacy_purchase, t.legacy_product, t.legacy_retailer, *report_range(as_of))


def legacy_retailer_activity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """New and active chain retailers on every day of the legacy source."""
    t = Tables(spark, base_dir)
    return legacy_retailer_activity(t.legacy_purchase, t.legacy_retailer, dt.date(1970, 1, 2), dt.date(9999, 1, 1))


def legacy_source_merge_job(spark: SparkSession, base_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """The current sales block (segments and actives) merged with the legacy block."""
    t = Tables(spark, base_dir)
    start, end = report_range(as_of)
    ensure_checkpoint_dir(spark)
    cur = current_sales_branch(t, start, end).checkpoint()
    leg = legacy_branch(t.legacy_purchase, t.legacy_product, t.legacy_retailer, cur.select("valid_date"), start, end)
    return merge_sources(cur, leg)


def merged_daily_kpis_job(spark: SparkSession, base_dir: str, as_of=rules.DEFAULT_AS_OF) -> DataFrame:
    """The merged daily report over the tables in one folder."""
    t = Tables(spark, base_dir)
    return merged_daily_kpis(t, t.legacy_purchase, t.legacy_product, t.legacy_retailer, as_of)


#: Chain retailers of the legacy source: new ones with a balance, and those with a purchase, on each local day.
LEGACY_RETAILER_ACTIVITY_SQL = """
WITH chains AS (
  SELECT * FROM legacy_retailer
  WHERE regexp_matches(lower(first_name), 'chainstore|chuỗi') OR regexp_matches(lower(last_name), 'chainstore|chuỗi')),
new AS (
  SELECT CAST(date_created + INTERVAL 7 HOUR AS DATE) AS valid_date, count(DISTINCT id) AS n
  FROM chains WHERE balance > 0 AND date_created IS NOT NULL GROUP BY 1),
active AS (
  SELECT CAST(time_stamp + INTERVAL 7 HOUR AS DATE) AS valid_date, count(DISTINCT retailer_id) AS n
  FROM legacy_purchase WHERE time_stamp IS NOT NULL AND retailer_id IN (SELECT id FROM chains) GROUP BY 1)
SELECT valid_date, coalesce(new.n, 0) AS new_retailers, coalesce(active.n, 0) AS a1_w_txn,
       coalesce(active.n, 0) AS a7_w_txn, coalesce(active.n, 0) AS a30_w_txn
FROM active FULL JOIN new USING (valid_date)
"""
