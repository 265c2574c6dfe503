"""Building-block jobs against their reference SQL on real and odd tables."""

import pytest

from conftest import assert_same, data_dir, duck
from paylens.plans import dimensions as D
from paylens.sources.tables import Tables

CASES = [
    (D.net_bill_counts, D.NET_BILL_COUNTS_SQL),
    (D.active_sales_days, D.ACTIVE_SALES_DAYS_SQL),
    (D.latest_outlet_category, D.LATEST_OUTLET_CATEGORY_SQL),
    (D.merchant_owner_name, D.MERCHANT_OWNER_NAME_SQL),
    (D.bank_link_state, D.BANK_LINK_STATE_SQL),
    (D.merchant_profile, D.MERCHANT_PROFILE_SQL),
    (D.linked_topup_total, D.LINKED_TOPUP_TOTAL_SQL),
    (D.first_giro_topup, D.FIRST_GIRO_TOPUP_SQL),
    (D.first_day_giro_total, D.FIRST_DAY_GIRO_TOTAL_SQL),
    (D.giro_link_cohort, D.GIRO_LINK_COHORT_SQL),
    (D.merchant_month_sales, D.MERCHANT_MONTH_SALES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, fn, sql):
    base = data_dir(folder)
    assert_same(fn(Tables(spark, base)), duck(base), sql)
