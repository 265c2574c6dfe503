"""Monthly merchant incentive programmes.

Every programme aggregates the order or top-up facts to one row per merchant
(or user) first and only then joins the small merchant dimensions, so the
large shuffle is a partial-aggregated one and joins see one row per merchant.
Dimension joins are left to adaptive execution, which broadcasts a side only
once its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens import rules
from paylens.functions.timecols import (
    add_months, as_date, epoch_day, epoch_month, idiv, local_midnight_epoch, month_start,
    ntz_bounds, ntz_shift_hours,
)
from paylens.operators.bonus import scheduled_bonus, step_bonus, tier_class
from paylens.operators.merchants import (
    PROFILE_COLUMNS, latest_outlet_category, merchant_profile, network_merchants, owner_name,
)
from paylens.operators.orders import (
    in_local_months, monthly_pivot, net_bill_orders, programme_months, unique_orders, vnd,
)
from paylens.operators.topups import first_day_giro_total, first_giro_topup, linked_topup_total
from paylens.plans.common import job_of


def _profile(t, exclude_chains=True) -> DataFrame:
    return merchant_profile(t, exclude_chains=exclude_chains)


# ------------------------------------------------------------------ bill growth

BILL_GROWTH_CLASSES = [(1, 1, 10), (2, 10, 20), (3, 20, 30)]
BILL_GROWTH_SCHEDULES = {1: (5, 10_000, 20_000), 2: (10, 20_000, 40_000), 3: (20, 40_000, 40_000)}


def bill_growth_bonus(t, month=rules.DEFAULT_MONTH) -> DataFrame:
    """Tiered bonus on the growth of bill payments over the better prior month."""
    months = programme_months(month)
    bills = unique_orders(
        t.sales_order.filter((F.col("status") == rules.COMPLETED) & (F.col("category_name") == "Utilities")
                             & (vnd() >= rules.MIN_BILL_VND))
        .select("merchant_id", "order_id", "complete_time"))
    counts = monthly_pivot(bills, "merchant_id", "complete_time", None, months,
                           ["bill_prevm", "bill_lam", "bill_thm"], how="count")
    calc = F.greatest("bill_prevm", "bill_lam")
    scored = (counts.withColumn("calculated_bill", calc)
              .withColumn("class", tier_class(F.col("calculated_bill"), BILL_GROWTH_CLASSES))
              .withColumn("x", F.greatest(F.col("bill_thm") - F.col("calculated_bill"), F.lit(0)))
              .withColumn("bonus", scheduled_bonus(F.col("class"), F.col("x"), BILL_GROWTH_SCHEDULES)))
    out = scored.join(_profile(t), "merchant_id")
    return out.select(*PROFILE_COLUMNS, "region_name", "bill_prevm", "bill_lam", "calculated_bill",
                      "bill_thm", "class", "bonus").distinct()


# ------------------------------------------------------------- game-card growth

GAME_GROWTH_CLASSES = [(1, 2_000_000, 10_000_000), (2, 10_000_000, 20_000_000),
                       (3, 20_000_000, 50_000_000), (4, 50_000_000, None)]
GAME_GROWTH_GATES = {1: 5_000_000, 2: 10_000_000, 3: 20_000_000, 4: 50_000_000}
# The top class steps by 500M although it opens at 50M growth, as published.
GAME_GROWTH_SCHEDULES = {1: (5_000_000, 30_000, 60_000), 2: (10_000_000, 50_000, 100_000),
                         3: (20_000_000, 100_000, 200_000), 4: (500_000_000, 200_000, 400_000)}


def _game_revenue_pivot(orders: DataFrame, months, names, garena_only_col=None) -> DataFrame:
    """Per merchant: (sum of amounts of Garena orders per month) div 10^5, 0 if none."""
    mcol = epoch_month("complete_time")
    aggs = []
    for m, name in zip(months, names):
        hit = mcol == F.lit(m)
        if garena_only_col is not None:
            hit = hit & garena_only_col
        aggs.append(F.coalesce(idiv(F.sum(F.when(hit, F.col("total_discount_price"))),
                                    rules.MERCHANT_MONEY_SCALE), F.lit(0)).alias(name))
    return aggs


def _game_card_orders(t) -> DataFrame:
    """Completed game-card (Garena) orders once per order_id, shared by the game programmes."""
    return unique_orders(
        t.sales_order.filter((F.col("status") == rules.COMPLETED) & (F.col("carrier_name") == rules.GARENA))
        .select("merchant_id", "order_id", "complete_time", "total_discount_price"))


def game_growth_bonus(t, month=rules.DEFAULT_MONTH, corrected: bool = False) -> DataFrame:
    """Tiered bonus on game-card revenue growth over the better prior month."""
    schedules = dict(GAME_GROWTH_SCHEDULES)
    if corrected:
        schedules[4] = (rules.GAME_TOP_CLASS_STEP_CORRECTED,) + schedules[4][1:]
    months = programme_months(month)
    names = ["gppc_prevm", "gppc_lam", "gppc_thm"]
    orders = _game_card_orders(t)
    rev = orders.groupBy("merchant_id").agg(*_game_revenue_pivot(orders, months, names))
    scored = (rev.withColumn("calculated_gppc", F.greatest("gppc_prevm", "gppc_lam"))
              .withColumn("extra_rev", F.col("gppc_thm") - F.col("calculated_gppc"))
              .withColumn("class", tier_class(F.col("calculated_gppc"), GAME_GROWTH_CLASSES))
              .withColumn("bonus", scheduled_bonus(F.col("class"), F.col("extra_rev"),
                                                   schedules, GAME_GROWTH_GATES)))
    out = scored.join(_profile(t), "merchant_id")
    return out.select(*PROFILE_COLUMNS, "region_name", "agent_id", "agent_name", "gppc_prevm", "gppc_lam",
                      "calculated_gppc", "gppc_thm", "extra_rev", "class", "bonus").distinct()


# ---------------------------------------------------------- game-card retention

RETENTION_MIN_DAYS = 26
RETENTION_CLASSES = [(5, 50_000_000), (4, 20_000_000), (3, 10_000_000), (2, 5_000_000), (1, 2_000_000)]
RETENTION_REWARDS = {1: 2, 2: 4, 3: 6, 4: 10, 5: 20}


def game_retention_bonus(t, month=rules.DEFAULT_MONTH) -> DataFrame:
    """Reward for holding game-card revenue while selling on 26+ days of the month."""
    months = programme_months(month)
    names = ["gppc_prevm", "gppc_lam", "gppc_thm"]
    orders = unique_orders(
        t.sales_order.filter((F.col("status") == rules.COMPLETED) & (F.col("carrier_name") != rules.VI_VIET))
        .select("merchant_id", "order_id", "complete_time", "total_discount_price", "carrier_name"))
    day = epoch_day("complete_time")
    in_m = F.trunc(day, "month") == F.lit(months[2])
    per = orders.groupBy("merchant_id").agg(
        F.count_distinct(F.when(in_m, day)).alias("count_sales_day"),
        *_game_revenue_pivot(orders, months, names, F.col("carrier_name") == rules.GARENA))
    cls = None
    for k, lo in RETENTION_CLASSES:
        cond = F.col("calculated_gppc") >= lo
        cls = F.when(cond, F.lit(k)) if cls is None else cls.when(cond, F.lit(k))
    cls = F.when(F.col("count_sales_day") >= RETENTION_MIN_DAYS, cls.otherwise(0)).otherwise(0).cast("int")
    reward = None
    for k, v in RETENTION_REWARDS.items():
        cond = F.col("class") == k
        reward = F.when(cond, F.lit(v)) if reward is None else reward.when(cond, F.lit(v))
    scored = (per.withColumn("calculated_gppc", F.greatest("gppc_prevm", "gppc_lam"))
              .withColumn("extra_rev", F.col("gppc_thm") - F.col("calculated_gppc"))
              .withColumn("class", cls)
              .withColumn("bonus", F.when(F.col("extra_rev") >= 0, reward.otherwise(0))
                          .otherwise(0).cast("int")))
    prof = _profile(t).withColumnRenamed("merchant_contact", "merchant_mobile")
    out = (scored.join(prof, "merchant_id")
           .join(owner_name(t.staff).withColumnRenamed("owner_name", "merchant_owner_name"),
                 "merchant_id", "left"))
    return out.select("merchant_id", "uid", "merchant_name", "merchant_mobile", "merchant_address",
                      "merchant_city", "count_sales_day", "gppc_prevm", "gppc_lam", "calculated_gppc",
                      "gppc_thm", "class", "extra_rev", "agent_id", "agent_name", "region_name", "bonus",
                      "merchant_owner_name").distinct()


# ------------------------------------------------------------------ reactivation

REACTIVATION_MAX_PREV_REV = 2_000_000
REACTIVATION_MIN_TOPUP = 2_000_000
REACTIVATION_CAP = 100_000.0


def reactivation_bonus(t, month=rules.DEFAULT_MONTH, corrected: bool = False) -> DataFrame:
    """Rebate for dormant outlet-category-1 merchants who top up again from a linked bank."""
    m = month_start(month)
    prev = add_months(m, -1)
    before_m = local_midnight_epoch(m)
    merchants = (network_merchants(t.merchant)
                 .filter(F.col("create_time") < before_m)
                 .select(F.col("id").alias("merchant_id"))
                 .join(latest_outlet_category(t.outlet).filter(F.col("category") == 1)
                       .select("merchant_id"), "merchant_id", "left_semi"))
    orders = _game_card_orders(t).filter(in_local_months("complete_time", prev, 2))
    mcol = epoch_month("complete_time")
    rev = orders.groupBy("merchant_id").agg(
        idiv(F.sum(F.when(mcol == F.lit(prev), F.col("total_discount_price"))), rules.MERCHANT_MONEY_SCALE).alias("rev_lam"),
        idiv(F.sum(F.when(mcol == F.lit(m), F.col("total_discount_price"))), rules.MERCHANT_MONEY_SCALE).alias("rev_thm"))
    topups = linked_topup_total(t, m, corrected).withColumnRenamed("top_up_amt", "top_up_amt_thm")
    base = (merchants.join(rev, "merchant_id", "left")
            .select("merchant_id", F.coalesce("rev_lam", F.lit(0)).alias("rev_lam"),
                    F.coalesce("rev_thm", F.lit(0)).alias("rev_thm")))
    prof = _profile(t).join(base, "merchant_id")
    out = (prof.join(topups, "uid", "left")
           .withColumn("top_up_amt_thm", F.coalesce("top_up_amt_thm", F.lit(0)).cast("long")))
    rebate = F.round((F.col("rev_thm") * 5).cast("decimal(38,0)") / F.lit(1000), 1).cast("double")
    gate = (F.col("rev_lam") <= REACTIVATION_MAX_PREV_REV) & (F.col("top_up_amt_thm") >= REACTIVATION_MIN_TOPUP)
    out = out.withColumn("bonus", F.when(gate, F.least(rebate, F.lit(REACTIVATION_CAP))).otherwise(F.lit(0.0)))
    return out.select(*PROFILE_COLUMNS, "region_name", "agent_id", "agent_name", "rev_lam", "rev_thm",
                      "top_up_amt_thm", "bonus").distinct()


# ----------------------------------------------------------------- bill bonuses

def _month_bills(t, month, product: str) -> DataFrame:
    """Net bills of one product in M, cut from the net bills of all three bill products.

    The three bill programmes share one scan, de-duplication and refund anti
    join; when they run in one plan (the ledger) Spark reuses that exchange.
    """
    return net_bill_orders(t, month).filter(F.col("product") == product)


def _bill_profile(t) -> DataFrame:
    return _profile(t).filter(~F.col("merchant_id").isin(*rules.BILL_BONUS_BLOCKLIST))


CREDIT_SCHEDULE = (30, 90_000, 1_000_000)


def credit_bill_bonus(t, month=rules.DEFAULT_MONTH) -> DataFrame:
    """Per-lender bonus on loan repayments, with a 'group - count - bonus' breakdown."""
    bills = _month_bills(t, month, "financial services")
    group = (F.when(F.col("carrier_name") == "FE Credit", "FE Credit")
             .when(F.col("carrier_name") == "Home Credit", "Home Credit").otherwise("Others"))
    per_group = (bills.groupBy("merchant_id", group.alias("grp")).agg(F.count(F.lit(1)).alias("n"))
                 .withColumn("b", step_bonus(F.col("n"), *CREDIT_SCHEDULE)))
    # At most three groups per merchant, so the collected list is bounded.
    per_merchant = per_group.groupBy("merchant_id").agg(
        F.sort_array(F.collect_list(F.concat_ws(" - ", "grp", F.col("n").cast("string"),
                                                F.col("b").cast("string")))).alias("product_txn_bonus_detail"),
        F.sum("b").cast("long").alias("total_bonus"))
    prof = _bill_profile(t).select(*PROFILE_COLUMNS, "region_name").distinct()
    return prof.join(per_merchant, "merchant_id").select(
        *PROFILE_COLUMNS, "region_name", "product_txn_bonus_detail", "total_bonus")


def _city_bill_bonus(t, month, product, rate_cards, default) -> DataFrame:
    counts = (_month_bills(t, month, product)
              .groupBy("merchant_id").agg(F.count(F.lit(1)).alias("count_order")))
    prof = _bill_profile(t).select(*PROFILE_COLUMNS, "region_name").distinct()
    out = prof.join(counts, "merchant_id")
    bonus = None
    for cities, sched in rate_cards:
        cond = F.col("merchant_city").isin(*cities)
        val = step_bonus(F.col("count_order"), *sched)
        bonus = F.when(cond, val) if bonus is None else bonus.when(cond, val)
    bonus = bonus.otherwise(step_bonus(F.col("count_order"), *default)).cast("long")
    return out.select(*PROFILE_COLUMNS, "region_name", "count_order", bonus.alias("bonus"))


def electricity_bill_bonus(t, month=rules.DEFAULT_MONTH) -> DataFrame:
    """Bonus per block of 30 electricity bills; a higher rate in the three big cities."""
    return _city_bill_bonus(t, month, "electricity",
                            [(rules.BIG_CITIES, (30, 75_000, 1_500_000))], (30, 60_000, 1_000_000))


def water_bill_bonus(t, month=rules.DEFAULT_MONTH) -> DataFrame:
    """Bonus per block of water bills with three city rate cards."""
    return _city_bill_bonus(t, month, "water",
                            [(rules.BIG_CITIES, (30, 60_000, 2_000_000)),
                             (rules.WATER_PROVINCES, (10, 20_000, 1_000_000))],
                            (20, 40_000, 2_000_000))


# ---------------------------------------------------------------- first top-up

FIRST_TOPUP_DAY_SUM_BANKS = (5, 8)
FIRST_TOPUP_TIERS = [(5_000_000, 200_000), (2_000_000, 100_000)]
FIRST_TOPUP_BARRED_OUTLET = 6


def first_topup_bonus(t, month=rules.DEFAULT_MONTH, corrected: bool = False) -> DataFrame:
    """Bonus on the first GIRO top-up of owners who linked a bank in the month.

    The amount is the lowest-txn_id top-up for most banks; for banks 5 and 8
    it is the total of the first local day, counted once per status-2 link
    the user made in the month (the programme counts it that way).  The day
    total wins when a user has both.
    """
    m = month_start(month)
    links = (t.bank_account.filter((F.col("status") == rules.LINKED_STATUS)
                                   & in_local_months("create_time", m))
             .groupBy(F.col("user_id").alias("uid")).agg(F.count(F.lit(1)).alias("month_links")))
    single = (first_giro_topup(t.topup_txn, m, bank_filter=~F.col("bank_id").isin(*FIRST_TOPUP_DAY_SUM_BANKS))
              .join(links, "uid", "left_semi").select("uid", F.col("first_amount").alias("single_amt")))
    day = (first_day_giro_total(t.topup_txn, m, bank_filter=F.col("bank_id").isin(*FIRST_TOPUP_DAY_SUM_BANKS))
           .join(links, "uid")
           .select("uid", (F.col("first_day_amount")
                           * (F.lit(1) if corrected else F.col("month_links"))).alias("day_amt")))
    amounts = (single.join(day, "uid", "full")
               .select("uid", F.coalesce("day_amt", "single_amt").alias("first_topup_amt")))
    bonus = F.when(F.col("first_topup_amt") >= FIRST_TOPUP_TIERS[0][0], FIRST_TOPUP_TIERS[0][1])
    for lo, pay in FIRST_TOPUP_TIERS[1:]:
        bonus = bonus.when(F.col("first_topup_amt") >= lo, pay)
    allowed = (latest_outlet_category(t.outlet)
               .filter(F.col("category") != FIRST_TOPUP_BARRED_OUTLET).select("merchant_id"))
    prof = _profile(t).join(allowed, "merchant_id", "left_semi")
    out = prof.join(amounts, "uid")
    return out.select(*PROFILE_COLUMNS, "region_name", "first_topup_amt",
                      bonus.otherwise(0).cast("long").alias("bonus")).distinct()


# ---------------------------------------------------------------- funded sales

FUNDED_CLASSES = {1: (5_000_000, 20_000_000), 2: (20_000_000, 50_000_000), 3: (50_000_000, None)}
FUNDED_SCHEDULES = {1: (10_000_000, 50_000, 100_000), 2: (30_000_000, 100_000, 100_000),
                    3: (50_000_000, 200_000, 200_000)}


def funded_sales_monthly(t, as_of=rules.DEFAULT_AS_OF,
                         link_cutoff=rules.FUNDED_SALES_LINK_CUTOFF) -> DataFrame:
    """Per merchant and month (M-2 .. M, M = month before as_of's month): sales, GIRO, funded part.

    Merchants need both sides somewhere in history; values for the three
    months are zero-filled.
    """
    m = add_months(month_start(as_of), -1)
    months = programme_months(m)
    sales_orders = unique_orders(
        t.sales_order.filter((F.col("status") == rules.COMPLETED) & (F.col("category_name") != "E-wallet"))
        .select("merchant_id", "order_id", "complete_time", "total_discount_price"))
    smonth = epoch_month("complete_time")
    sales = sales_orders.groupBy("merchant_id").agg(*[
        F.coalesce(idiv(F.sum(F.when(smonth == F.lit(mm), F.col("total_discount_price"))),
                        rules.MERCHANT_MONEY_SCALE), F.lit(0)).alias(f"s{i}") for i, mm in enumerate(months)])
    cutoff = local_midnight_epoch(as_date(link_cutoff))
    early_linkers = (t.bank_account.groupBy("user_id").agg(F.min("create_time").alias("first_link"))
                     .filter(F.col("first_link") < cutoff).select(F.col("user_id").alias("uid")))
    gmonth = F.trunc(ntz_shift_hours("create_time", rules.TOPUP_CLOCK_SHIFT_H).cast("date"), "month")
    # Summed per payer and credited user before the payers are checked, so a busy payer stays small in the join.
    giro_sums = (t.topup_txn.filter((F.col("type") == rules.TOPUP_TYPE) & (F.col("status") == rules.TOPUP_SUCCESS)
                                    & (F.col("topup_channel") == rules.GIRO_CHANNEL))
                 .groupBy("uid", "to_uid").agg(*[
                     F.sum(F.when(gmonth == F.lit(mm), F.col("amount")).otherwise(0)).alias(f"g{i}")
                     for i, mm in enumerate(months)])
                 .join(early_linkers, "uid", "left_semi"))
    per_user = giro_sums.groupBy("to_uid").agg(*[F.sum(f"g{i}").alias(f"g{i}") for i in range(3)])
    owner_map = (t.merchant_user.filter(F.col("role") == rules.OWNER_ROLE)
                 .select(F.col("uid").alias("to_uid"), "merchant_id"))
    giro = (per_user.join(owner_map, "to_uid").groupBy("merchant_id")
            .agg(*[idiv(F.sum(f"g{i}"), rules.MERCHANT_MONEY_SCALE).alias(f"g{i}") for i in range(3)]))
    both = sales.join(giro, "merchant_id")
    rows = []
    for i, mm in enumerate(months):
        rows.append(F.struct(F.lit(mm).alias("month"), F.col(f"s{i}").alias("sales_vnd"),
                             F.col(f"g{i}").alias("giro_vnd")))
    long = both.select("merchant_id", F.explode(F.array(*rows)).alias("r")).select("merchant_id", "r.*")
    return long.withColumn("funded_vnd", F.least("sales_vnd", "giro_vnd"))


def funded_sales_bonus(t, as_of=rules.DEFAULT_AS_OF, link_cutoff=rules.FUNDED_SALES_LINK_CUTOFF) -> DataFrame:
    """Bonus on growth of GIRO-funded sales over the better of the two prior months."""
    m = add_months(month_start(as_of), -1)
    months = programme_months(m)
    monthly = funded_sales_monthly(t, as_of, link_cutoff)
    wide = monthly.groupBy("merchant_id").agg(*[
        F.first(F.when(F.col("month") == F.lit(mm), F.col(c)), ignorenulls=True).alias(f"{c}_{i}")
        for i, mm in enumerate(months) for c in ("sales_vnd", "giro_vnd", "funded_vnd")])
    hist = F.greatest("funded_vnd_0", "funded_vnd_1")
    scored = (wide.select(
        "merchant_id",
        F.col("sales_vnd_0").alias("sales_prevm"), F.col("giro_vnd_0").alias("giro_amt_prevm"),
        F.col("sales_vnd_1").alias("sales_lam"), F.col("giro_vnd_1").alias("giro_amt_lam"),
        hist.alias("calculated_sales_history"),
        F.col("sales_vnd_2").alias("sales_thm"), F.col("giro_vnd_2").alias("giro_amt_thm"),
        F.col("funded_vnd_2").alias("calculated_sales_thm"))
        .withColumn("delta", F.col("calculated_sales_thm") - F.col("calculated_sales_history")))
    cls = tier_class(F.col("calculated_sales_history"), [(k, lo, hi) for k, (lo, hi) in FUNDED_CLASSES.items()])
    x = F.greatest(F.col("delta"), F.lit(0))
    scored = scored.withColumn("bonus", scheduled_bonus(cls, x, FUNDED_SCHEDULES))
    prof = _profile(t, exclude_chains=False).select(*PROFILE_COLUMNS, "region_name").distinct()
    out = prof.join(scored, "merchant_id")
    return out.select(*PROFILE_COLUMNS, "sales_prevm", "giro_amt_prevm", "sales_lam", "giro_amt_lam",
                      "calculated_sales_history", "sales_thm", "giro_amt_thm", "calculated_sales_thm",
                      "delta", "region_name", "bonus")


bill_growth_bonus_job = job_of(bill_growth_bonus)
game_growth_bonus_job = job_of(game_growth_bonus)
game_retention_bonus_job = job_of(game_retention_bonus)
reactivation_bonus_job = job_of(reactivation_bonus)
credit_bill_bonus_job = job_of(credit_bill_bonus)
electricity_bill_bonus_job = job_of(electricity_bill_bonus)
water_bill_bonus_job = job_of(water_bill_bonus)
first_topup_bonus_job = job_of(first_topup_bonus)
funded_sales_monthly_job = job_of(funded_sales_monthly)
funded_sales_bonus_job = job_of(funded_sales_bonus)


# Reference SQL (DuckDB dialect) of the programmes for month 2020-10, over
# views named after the source tables; the tests use it as an oracle.

_PROFILE_SQL = """
p AS (SELECT DISTINCT m.id AS merchant_id, u.uid, m.m_name AS merchant_name, u.phone AS merchant_phone,
             m.address AS merchant_address, m.city AS merchant_city, m.contact AS merchant_mobile,
             ma.agent_id, a.name AS agent_name,
             CASE WHEN a.region = 2 THEN 'North' WHEN a.region = 3 THEN 'Central' ELSE 'South' END AS region_name
      FROM merchant m JOIN merchant_user u ON u.merchant_id = m.id AND u.role = 1
      LEFT JOIN merchant_agent ma ON ma.merchant_id = m.id LEFT JOIN agent a ON a.id = ma.agent_id
      WHERE m.merchant_source = 60000 AND m.m_type <> 3)
"""

_MONTH_OF = "CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor((complete_time + 25200) / 86400) AS INTEGER)) AS DATE)"

BILL_GROWTH_BONUS_SQL = f"""
WITH {_PROFILE_SQL},
o AS (SELECT DISTINCT order_id, merchant_id, {_MONTH_OF} AS m FROM sales_order
      WHERE status = 'Completed' AND category_name = 'Utilities' AND total_discount_price // 100000 >= 20000),
c AS (SELECT merchant_id, count(*) FILTER (WHERE m = DATE '2020-08-01') AS bill_prevm,
             count(*) FILTER (WHERE m = DATE '2020-09-01') AS bill_lam,
             count(*) FILTER (WHERE m = DATE '2020-10-01') AS bill_thm FROM o GROUP BY 1),
s AS (SELECT *, greatest(bill_prevm, bill_lam) AS calculated_bill FROM c),
k AS (SELECT *, CASE WHEN calculated_bill >= 1 AND calculated_bill < 10 THEN 1
                     WHEN calculated_bill >= 10 AND calculated_bill < 20 THEN 2
                     WHEN calculated_bill >= 20 AND calculated_bill < 30 THEN 3 ELSE 0 END AS class,
             greatest(bill_thm - calculated_bill, 0) AS x FROM s)
SELECT DISTINCT p.merchant_id, p.uid, p.merchant_name, p.merchant_phone, p.merchant_address, p.merchant_city,
       p.region_name, bill_prevm, bill_lam, calculated_bill, bill_thm, CAST(class AS INTEGER) AS class,
       CAST(CASE class WHEN 1 THEN least(floor(x / 5) * 10000, 20000) WHEN 2 THEN least(floor(x / 10) * 20000, 40000)
            WHEN 3 THEN least(floor(x / 20) * 40000, 40000) ELSE 0 END AS BIGINT) AS bonus
FROM k JOIN p ON p.merchant_id = k.merchant_id
"""

GAME_GROWTH_BONUS_SQL = f"""
WITH {_PROFILE_SQL},
o AS (SELECT DISTINCT order_id, merchant_id, total_discount_price, {_MONTH_OF} AS m FROM sales_order
      WHERE status = 'Completed' AND carrier_name = 'Garena'),
c AS (SELECT merchant_id,
             coalesce(sum(total_discount_price) FILTER (WHERE m = DATE '2020-08-01') // 100000, 0) AS gppc_prevm,
             coalesce(sum(total_discount_price) FILTER (WHERE m = DATE '2020-09-01') // 100000, 0) AS gppc_lam,
             coalesce(sum(total_discount_price) FILTER (WHERE m = DATE '2020-10-01') // 100000, 0) AS gppc_thm
      FROM o GROUP BY 1),
s AS (SELECT *, greatest(gppc_prevm, gppc_lam) AS calculated_gppc, gppc_thm - greatest(gppc_prevm, gppc_lam) AS extra_rev FROM c),
k AS (SELECT *, CASE WHEN calculated_gppc >= 2000000 AND calculated_gppc < 10000000 THEN 1
                     WHEN calculated_gppc >= 10000000 AND calculated_gppc < 20000000 THEN 2
                     WHEN calculated_gppc >= 20000000 AND calculated_gppc < 50000000 THEN 3
                     WHEN calculated_gppc >= 50000000 THEN 4 ELSE 0 END AS class FROM s)
SELECT DISTINCT p.merchant_id, p.uid, p.merchant_name, p.merchant_phone, p.merchant_address, p.merchant_city,
       p.region_name, p.agent_id, p.agent_name, gppc_prevm, gppc_lam, calculated_gppc, gppc_thm, extra_rev,
       CAST(class AS INTEGER) AS class,
       CAST(CASE WHEN class = 1 AND extra_rev >= 5000000 THEN least((extra_rev // 5000000) * 30000, 60000)
                 WHEN class = 2 AND extra_rev >= 10000000 THEN least((extra_rev // 10000000) * 50000, 100000)
                 WHEN class = 3 AND extra_rev >= 20000000 THEN least((extra_rev // 20000000) * 100000, 200000)
                 WHEN class = 4 AND extra_rev >= 50000000 THEN least((extra_rev // 500000000) * 200000, 400000)
                 ELSE 0 END AS BIGINT) AS bonus
FROM k JOIN p ON p.merchant_id = k.merchant_id
"""

GAME_RETENTION_BONUS_SQL = f"""
WITH {_PROFILE_SQL},
o AS (SELECT DISTINCT order_id, merchant_id, carrier_name, total_discount_price, complete_time, {_MONTH_OF} AS m
      FROM sales_order WHERE status = 'Completed' AND carrier_name <> 'Ví Việt'),
c AS (SELECT merchant_id,
             count(DISTINCT floor((complete_time + 25200) / 86400)) FILTER (WHERE m = DATE '2020-10-01') AS count_sales_day,
             coalesce(sum(total_discount_price) FILTER (WHERE m = DATE '2020-08-01' AND carrier_name = 'Garena') // 100000, 0) AS gppc_prevm,
             coalesce(sum(total_discount_price) FILTER (WHERE m = DATE '2020-09-01' AND carrier_name = 'Garena') // 100000, 0) AS gppc_lam,
             coalesce(sum(total_discount_price) FILTER (WHERE m = DATE '2020-10-01' AND carrier_name = 'Garena') // 100000, 0) AS gppc_thm
      FROM o GROUP BY 1),
s AS (SELECT *, greatest(gppc_prevm, gppc_lam) AS calculated_gppc, gppc_thm - greatest(gppc_prevm, gppc_lam) AS extra_rev FROM c),
k AS (SELECT *, CASE WHEN count_sales_day < 26 THEN 0 WHEN calculated_gppc >= 50000000 THEN 5
                     WHEN calculated_gppc >= 20000000 THEN 4 WHEN calculated_gppc >= 10000000 THEN 3
                     WHEN calculated_gppc >= 5000000 THEN 2 WHEN calculated_gppc >= 2000000 THEN 1 ELSE 0 END AS class FROM s),
n AS (SELECT s.merchant_id, s.real_name AS merchant_owner_name FROM staff s
      WHERE s.staff_id = (SELECT min(staff_id) FROM staff x WHERE x.merchant_id = s.merchant_id))
SELECT DISTINCT p.merchant_id, p.uid, p.merchant_name, p.merchant_mobile, p.merchant_address, p.merchant_city,
       count_sales_day, gppc_prevm, gppc_lam, calculated_gppc, gppc_thm, CAST(class AS INTEGER) AS class, extra_rev,
       p.agent_id, p.agent_name, p.region_name,
       CAST(CASE WHEN extra_rev >= 0 THEN CASE class WHEN 1 THEN 2 WHEN 2 THEN 4 WHEN 3 THEN 6 WHEN 4 THEN 10
            WHEN 5 THEN 20 ELSE 0 END ELSE 0 END AS INTEGER) AS bonus, n.merchant_owner_name
FROM k JOIN p ON p.merchant_id = k.merchant_id LEFT JOIN n ON n.merchant_id = k.merchant_id
"""

REACTIVATION_BONUS_SQL = f"""
WITH {_PROFILE_SQL},
oc AS (SELECT merchant_id, max(category) AS category FROM outlet o
       WHERE create_time = (SELECT max(create_time) FROM outlet x WHERE x.merchant_id = o.merchant_id)
       GROUP BY 1),
mm AS (SELECT m.id AS merchant_id FROM merchant m JOIN oc ON oc.merchant_id = m.id AND oc.category = 1
       WHERE m.merchant_source = 60000 AND m.m_type <> 3
         AND m.create_time < epoch(TIMESTAMP '2020-10-01 00:00:00') - 25200),
o AS (SELECT DISTINCT order_id, merchant_id, total_discount_price, {_MONTH_OF} AS m FROM sales_order
      WHERE status = 'Completed' AND carrier_name = 'Garena'),
r AS (SELECT merchant_id,
             coalesce(sum(total_discount_price) FILTER (WHERE m = DATE '2020-09-01') // 100000, 0) AS rev_lam,
             coalesce(sum(total_discount_price) FILTER (WHERE m = DATE '2020-10-01') // 100000, 0) AS rev_thm
      FROM o GROUP BY 1),
tp AS (SELECT t.uid, sum(t.amount) // 100000 AS amt
       FROM topup_txn t JOIN bank_account b ON b.user_id = t.uid AND b.status IN (2, 3)
       WHERE t.type IN (1, 5) AND t.status = 4 AND t.create_time - INTERVAL 1 HOUR >= TIMESTAMP '2020-10-01'
         AND t.create_time - INTERVAL 1 HOUR < TIMESTAMP '2020-11-01' GROUP BY 1),
j AS (SELECT p.*, coalesce(r.rev_lam, 0) AS rev_lam, coalesce(r.rev_thm, 0) AS rev_thm,
             coalesce(tp.amt, 0) AS top_up_amt_thm
      FROM mm JOIN p ON p.merchant_id = mm.merchant_id LEFT JOIN r ON r.merchant_id = mm.merchant_id
      LEFT JOIN tp ON tp.uid = p.uid)
SELECT DISTINCT merchant_id, uid, merchant_name, merchant_phone, merchant_address, merchant_city, region_name,
       agent_id, agent_name, rev_lam, rev_thm, top_up_amt_thm,
       CASE WHEN rev_lam <= 2000000 AND top_up_amt_thm >= 2000000
            THEN least(round(CAST(rev_thm AS DECIMAL(38, 3)) * 0.005, 1), 100000) ELSE 0 END::DOUBLE AS bonus
FROM j
"""

_BILLS_SQL = """
b AS (SELECT DISTINCT order_id, merchant_id, carrier_name FROM sales_order
      WHERE status = 'Completed' AND lower(product_show_name) = '{product}'
        AND total_discount_price // 100000 >= 20000
        AND complete_time >= epoch(TIMESTAMP '2020-10-01 00:00:00') - 25200
        AND complete_time < epoch(TIMESTAMP '2020-11-01 00:00:00') - 25200
        AND order_id NOT IN (SELECT order_id FROM refund)),
q AS (SELECT * FROM p WHERE merchant_id NOT IN (2000005, 2000006, 2000015, 2000014, 2016945, 2013241,
                                                 2000017, 2014288, 2020316, 2000008, 2000004))
"""

CREDIT_BILL_BONUS_SQL = f"""
WITH {_PROFILE_SQL}, {_BILLS_SQL.format(product='financial services')},
g AS (SELECT merchant_id, CASE WHEN carrier_name = 'FE Credit' THEN 'FE Credit'
                               WHEN carrier_name = 'Home Credit' THEN 'Home Credit' ELSE 'Others' END AS grp,
             count(*) AS n FROM b GROUP BY 1, 2),
gb AS (SELECT *, CAST(least(floor(n / 30) * 90000, 1000000) AS BIGINT) AS bonus FROM g),
a AS (SELECT merchant_id, list_sort(list(grp || ' - ' || n || ' - ' || bonus)) AS product_txn_bonus_detail,
             CAST(sum(bonus) AS BIGINT) AS total_bonus FROM gb GROUP BY 1),
pr AS (SELECT DISTINCT merchant_id, uid, merchant_name, merchant_phone, merchant_address, merchant_city, region_name FROM q)
SELECT pr.*, a.product_txn_bonus_detail, a.total_bonus FROM pr JOIN a ON a.merchant_id = pr.merchant_id
"""

ELECTRICITY_BILL_BONUS_SQL = f"""
WITH {_PROFILE_SQL}, {_BILLS_SQL.format(product='electricity')},
c AS (SELECT merchant_id, count(*) AS count_order FROM b GROUP BY 1)
SELECT DISTINCT q.merchant_id, q.uid, q.merchant_name, q.merchant_phone, q.merchant_address, q.merchant_city,
       q.region_name, c.count_order,
       CAST(CASE WHEN q.merchant_city IN ('TP Hồ Chí Minh', 'Hà Nội', 'Hà Tây')
                 THEN least(floor(count_order / 30) * 75000, 1500000)
                 ELSE least(floor(count_order / 30) * 60000, 1000000) END AS BIGINT) AS bonus
FROM q JOIN c ON c.merchant_id = q.merchant_id
"""

WATER_BILL_BONUS_SQL = f"""
WITH {_PROFILE_SQL}, {_BILLS_SQL.format(product='water')},
c AS (SELECT merchant_id, count(*) AS count_order FROM b GROUP BY 1)
SELECT DISTINCT q.merchant_id, q.uid, q.merchant_name, q.merchant_phone, q.merchant_address, q.merchant_city,
       q.region_name, c.count_order,
       CAST(CASE WHEN q.merchant_city IN ('TP Hồ Chí Minh', 'Hà Nội', 'Hà Tây')
                 THEN least(floor(count_order / 30) * 60000, 2000000)
                 WHEN q.merchant_city IN ('Kiên Giang', 'Tiền Giang', 'Nghệ An', 'Bắc Giang', 'Quảng Trị',
                                          'Ninh Bình', 'Cần Thơ', 'Bạc Liêu', 'Hải Phòng', 'Khánh Hòa')
                 THEN least(floor(count_order / 10) * 20000, 1000000)
                 ELSE least(floor(count_order / 20) * 40000, 2000000) END AS BIGINT) AS bonus
FROM q JOIN c ON c.merchant_id = q.merchant_id
"""

_FUNDED_SQL = """
s AS (SELECT merchant_id,
             coalesce(sum(total_discount_price) FILTER (WHERE m = DATE '2020-08-01') // 100000, 0) AS s0,
             coalesce(sum(total_discount_price) FILTER (WHERE m = DATE '2020-09-01') // 100000, 0) AS s1,
             coalesce(sum(total_discount_price) FILTER (WHERE m = DATE '2020-10-01') // 100000, 0) AS s2
      FROM (SELECT DISTINCT order_id, merchant_id, total_discount_price,
                   CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor((complete_time + 25200) / 86400) AS INTEGER)) AS DATE) AS m
            FROM sales_order WHERE status = 'Completed' AND category_name <> 'E-wallet')
      GROUP BY 1),
early AS (SELECT user_id FROM bank_account GROUP BY 1
          HAVING min(create_time) < epoch(TIMESTAMP '2020-10-01 00:00:00') - 25200),
gt AS (SELECT u.merchant_id, date_trunc('month', CAST(t.create_time - INTERVAL 1 HOUR AS DATE)) AS m, t.amount
       FROM topup_txn t JOIN merchant_user u ON u.uid = t.to_uid AND u.role = 1
       WHERE t.type = 1 AND t.status = 4 AND t.topup_channel = 1 AND t.uid IN (SELECT user_id FROM early)),
g AS (SELECT merchant_id,
             coalesce(sum(amount) FILTER (WHERE m = DATE '2020-08-01') // 100000, 0) AS g0,
             coalesce(sum(amount) FILTER (WHERE m = DATE '2020-09-01') // 100000, 0) AS g1,
             coalesce(sum(amount) FILTER (WHERE m = DATE '2020-10-01') // 100000, 0) AS g2
      FROM gt GROUP BY 1),
b AS (SELECT s.merchant_id, s0, s1, s2, g0, g1, g2 FROM s JOIN g ON g.merchant_id = s.merchant_id)
"""

FUNDED_SALES_MONTHLY_SQL = f"""
WITH {_FUNDED_SQL}
SELECT merchant_id, DATE '2020-08-01' AS month, s0 AS sales_vnd, g0 AS giro_vnd, least(s0, g0) AS funded_vnd FROM b
UNION ALL SELECT merchant_id, DATE '2020-09-01', s1, g1, least(s1, g1) FROM b
UNION ALL SELECT merchant_id, DATE '2020-10-01', s2, g2, least(s2, g2) FROM b
"""

FUNDED_SALES_BONUS_SQL = f"""
WITH {_FUNDED_SQL},
pp AS (SELECT DISTINCT m.id AS merchant_id, u.uid, m.m_name AS merchant_name, u.phone AS merchant_phone,
              m.address AS merchant_address, m.city AS merchant_city,
              CASE WHEN a.region = 2 THEN 'North' WHEN a.region = 3 THEN 'Central' ELSE 'South' END AS region_name
       FROM merchant m JOIN merchant_user u ON u.merchant_id = m.id AND u.role = 1
       LEFT JOIN merchant_agent ma ON ma.merchant_id = m.id LEFT JOIN agent a ON a.id = ma.agent_id
       WHERE m.merchant_source = 60000),
f AS (SELECT *, greatest(least(s0, g0), least(s1, g1)) AS hist, least(s2, g2) AS thm FROM b)
SELECT pp.merchant_id, pp.uid, pp.merchant_name, pp.merchant_phone, pp.merchant_address, pp.merchant_city,
       s0 AS sales_prevm, g0 AS giro_amt_prevm, s1 AS sales_lam, g1 AS giro_amt_lam, hist AS calculated_sales_history,
       s2 AS sales_thm, g2 AS giro_amt_thm, thm AS calculated_sales_thm, thm - hist AS delta, pp.region_name,
       CAST(CASE WHEN hist >= 5000000 AND hist < 20000000 THEN least(greatest(thm - hist, 0) // 10000000 * 50000, 100000)
                 WHEN hist >= 20000000 AND hist < 50000000 THEN least(greatest(thm - hist, 0) // 30000000 * 100000, 100000)
                 WHEN hist >= 50000000 THEN least(greatest(thm - hist, 0) // 50000000 * 200000, 200000)
                 ELSE 0 END AS BIGINT) AS bonus
FROM f JOIN pp ON pp.merchant_id = f.merchant_id
"""
