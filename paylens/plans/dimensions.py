"""Building-block jobs: per-merchant and per-user facts shared by the programmes.

These are the reusable pieces the incentive and report jobs are assembled
from (profiles, outlet categories, bank-link state, monthly bill counts,
first top-ups).  Each is exposed as its own job so analysts can inspect the
intermediate result a payout was computed from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens import rules
from paylens.functions.timecols import epoch_month, idiv
from paylens.operators import merchants as M
from paylens.operators import orders as O
from paylens.operators import topups as T
from paylens.plans.common import job_of


def net_bill_counts(t, month=rules.DEFAULT_MONTH) -> DataFrame:
    """Completed, unrefunded bills of at least 20,000 VND per merchant and bill product in M."""
    return O.net_bill_counts(t, month)


def active_sales_days(t, month=rules.DEFAULT_MONTH) -> DataFrame:
    """Distinct local days in M with a completed non-wallet sale, per merchant."""
    return O.active_sales_days(t, month)


def latest_outlet_category(t) -> DataFrame:
    """Category of each merchant's newest outlet."""
    return M.latest_outlet_category(t.outlet)


def merchant_owner_name(t) -> DataFrame:
    """Name on each merchant's earliest staff record."""
    return M.owner_name(t.staff)


def bank_link_state(t) -> DataFrame:
    """Current link state and first successful link time per user."""
    return M.bank_link_state(t.bank_account)


def merchant_profile(t, exclude_chains: bool = True) -> DataFrame:
    """Owner profile with contact details and sales region, one row per merchant, owner and region."""
    return (M.merchant_profile(t, exclude_chains=exclude_chains)
            .select(*M.PROFILE_COLUMNS, "region_name").distinct())


def linked_topup_total(t, month=rules.DEFAULT_MONTH) -> DataFrame:
    """Monthly top-ups of users holding linked or changed bank links."""
    return T.linked_topup_total(t, month)


def first_giro_topup(t, month=rules.DEFAULT_MONTH) -> DataFrame:
    """Each user's first successful GIRO top-up in M."""
    return T.first_giro_topup(t.topup_txn, month)


def first_day_giro_total(t, month=rules.DEFAULT_MONTH) -> DataFrame:
    """Each user's first local GIRO day in M and that day's total."""
    return T.first_day_giro_total(t.topup_txn, month)


def giro_link_cohort(t, month=rules.DEFAULT_MONTH) -> DataFrame:
    """Users linking a bank in M with their first GIRO top-up of M."""
    return T.giro_link_cohort(t, month)


def merchant_month_sales(t) -> DataFrame:
    """Completed orders and value in VND per merchant, local month and category.

    Partial aggregation runs before the exchange on (merchant, month,
    category); a hot merchant contributes one partial row per task and key.
    """
    o = O.unique_orders(
        t.sales_order.filter((F.col("status") == rules.COMPLETED) & F.col("complete_time").isNotNull())
        .select("order_id", "merchant_id", "category_name", "complete_time", "total_discount_price"))
    return (o.groupBy("merchant_id", epoch_month("complete_time").alias("month"), "category_name")
            .agg(F.count(F.lit(1)).alias("orders"),
                 idiv(F.sum("total_discount_price"), rules.MERCHANT_MONEY_SCALE).alias("gross_vnd")))


net_bill_counts_job = job_of(net_bill_counts)
active_sales_days_job = job_of(active_sales_days)
latest_outlet_category_job = job_of(latest_outlet_category)
merchant_owner_name_job = job_of(merchant_owner_name)
bank_link_state_job = job_of(bank_link_state)
merchant_profile_job = job_of(merchant_profile)
linked_topup_total_job = job_of(linked_topup_total)
first_giro_topup_job = job_of(first_giro_topup)
first_day_giro_total_job = job_of(first_day_giro_total)
giro_link_cohort_job = job_of(giro_link_cohort)
merchant_month_sales_job = job_of(merchant_month_sales)


# Reference SQL (DuckDB dialect) over views named after the source tables,
# stating what each building block returns; used by the tests as an oracle.

NET_BILL_COUNTS_SQL = """
SELECT merchant_id, lower(product_show_name) AS product, count(DISTINCT order_id) AS bills
FROM sales_order
WHERE status = 'Completed' AND total_discount_price // 100000 >= 20000
  AND complete_time >= epoch(TIMESTAMP '2020-10-01 00:00:00') - 25200
  AND complete_time < epoch(TIMESTAMP '2020-11-01 00:00:00') - 25200
  AND lower(product_show_name) IN ('electricity', 'water', 'financial services')
  AND order_id NOT IN (SELECT order_id FROM refund)
GROUP BY 1, 2
"""

ACTIVE_SALES_DAYS_SQL = """
SELECT merchant_id,
       count(DISTINCT CASE WHEN complete_time >= epoch(TIMESTAMP '2020-10-01 00:00:00') - 25200
                            AND complete_time < epoch(TIMESTAMP '2020-11-01 00:00:00') - 25200
                           THEN floor((complete_time + 25200) / 86400) END) AS count_sales_day
FROM sales_order WHERE status = 'Completed' AND carrier_name <> 'Ví Việt'
GROUP BY 1
"""

LATEST_OUTLET_CATEGORY_SQL = """
WITH m AS (SELECT merchant_id, max(create_time) AS latest_create_time FROM outlet
           WHERE create_time IS NOT NULL GROUP BY 1)
SELECT m.merchant_id, (SELECT max(o.category) FROM outlet o WHERE o.merchant_id = m.merchant_id
                       AND o.create_time = m.latest_create_time) AS category, m.latest_create_time
FROM m
"""

MERCHANT_OWNER_NAME_SQL = """
SELECT s.merchant_id, s.real_name AS owner_name FROM staff s
WHERE s.staff_id = (SELECT min(staff_id) FROM staff x WHERE x.merchant_id = s.merchant_id)
"""

BANK_LINK_STATE_SQL = """
WITH r AS (SELECT user_id, status, row_number() OVER (PARTITION BY user_id
             ORDER BY create_time DESC NULLS LAST, account_id DESC) AS rn
           FROM bank_account WHERE status NOT IN (1, 5)),
u AS (SELECT user_id, min(create_time) FILTER (WHERE status = 2) AS first_link_time, count(*) AS links
      FROM bank_account GROUP BY 1)
SELECT u.user_id, r.status AS latest_status, coalesce(r.status = 2, false) AS is_linked,
       u.first_link_time, u.links
FROM u LEFT JOIN r ON r.user_id = u.user_id AND r.rn = 1
"""

MERCHANT_PROFILE_SQL = """
SELECT DISTINCT m.id AS merchant_id, u.uid, m.m_name AS merchant_name, u.phone AS merchant_phone,
       m.address AS merchant_address, m.city AS merchant_city,
       CASE WHEN a.region = 2 THEN 'North' WHEN a.region = 3 THEN 'Central' ELSE 'South' END AS region_name
FROM merchant m
JOIN merchant_user u ON u.merchant_id = m.id AND u.role = 1
LEFT JOIN merchant_agent ma ON ma.merchant_id = m.id
LEFT JOIN agent a ON a.id = ma.agent_id
WHERE m.merchant_source = 60000 AND m.m_type <> 3
"""

LINKED_TOPUP_TOTAL_SQL = """
SELECT t.uid, sum(t.amount) // 100000 AS top_up_amt
FROM topup_txn t JOIN bank_account b ON b.user_id = t.uid AND b.status IN (2, 3)
WHERE t.type IN (1, 5) AND t.status = 4
  AND t.create_time - INTERVAL 1 HOUR >= TIMESTAMP '2020-10-01' AND t.create_time - INTERVAL 1 HOUR < TIMESTAMP '2020-11-01'
GROUP BY 1
"""

FIRST_GIRO_TOPUP_SQL = """
WITH g AS (SELECT * FROM topup_txn WHERE type = 1 AND status = 4 AND topup_channel = 1
             AND create_time - INTERVAL 1 HOUR >= TIMESTAMP '2020-10-01'
             AND create_time - INTERVAL 1 HOUR < TIMESTAMP '2020-11-01'),
f AS (SELECT uid, min(txn_id) AS first_txn_id FROM g GROUP BY 1)
SELECT f.uid, f.first_txn_id, g.amount // 100000 AS first_amount, g.bank_id
FROM f JOIN g ON g.txn_id = f.first_txn_id
"""

FIRST_DAY_GIRO_TOTAL_SQL = """
WITH g AS (SELECT uid, CAST(create_time - INTERVAL 1 HOUR AS DATE) AS day, amount // 100000 AS vnd
           FROM topup_txn WHERE type = 1 AND status = 4 AND topup_channel = 1
             AND create_time - INTERVAL 1 HOUR >= TIMESTAMP '2020-10-01'
             AND create_time - INTERVAL 1 HOUR < TIMESTAMP '2020-11-01'),
f AS (SELECT uid, min(day) AS first_day FROM g GROUP BY 1)
SELECT f.uid, f.first_day, sum(g.vnd) AS first_day_amount, count(*) AS first_day_txns
FROM f JOIN g ON g.uid = f.uid AND g.day = f.first_day GROUP BY 1, 2
"""

GIRO_LINK_COHORT_SQL = """
WITH c AS (SELECT user_id, min(create_time) AS link_time, count(*) AS links FROM bank_account
           WHERE status = 2 AND create_time >= epoch(TIMESTAMP '2020-10-01 00:00:00') - 25200
             AND create_time < epoch(TIMESTAMP '2020-11-01 00:00:00') - 25200 GROUP BY 1),
g AS (SELECT * FROM topup_txn WHERE type = 1 AND status = 4 AND topup_channel = 1
        AND create_time - INTERVAL 1 HOUR >= TIMESTAMP '2020-10-01'
        AND create_time - INTERVAL 1 HOUR < TIMESTAMP '2020-11-01'),
f AS (SELECT uid, min(txn_id) AS first_txn_id FROM g GROUP BY 1)
SELECT c.user_id, c.link_time, c.links, f.first_txn_id, g.amount // 100000 AS first_amount
FROM c LEFT JOIN f ON f.uid = c.user_id LEFT JOIN g ON g.txn_id = f.first_txn_id
"""

MERCHANT_MONTH_SALES_SQL = """
WITH o AS (SELECT DISTINCT order_id, merchant_id, category_name, complete_time, total_discount_price
           FROM sales_order WHERE status = 'Completed' AND complete_time IS NOT NULL)
SELECT merchant_id,
       CAST(date_trunc('month', DATE '1970-01-01' + CAST(floor((complete_time + 25200) / 86400) AS INTEGER)) AS DATE) AS month,
       category_name, count(*) AS orders, sum(total_discount_price) // 100000 AS gross_vnd
FROM o GROUP BY 1, 2, 3
"""
