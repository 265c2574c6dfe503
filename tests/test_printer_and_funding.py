"""Funded-sales and printer-rebate jobs against their reference SQL."""

import pytest

from conftest import assert_same, data_dir, duck
from paylens.plans import incentives as I
from paylens.plans import printer as P
from paylens.sources.tables import Tables

CASES = [
    (I.funded_sales_monthly, I.FUNDED_SALES_MONTHLY_SQL),
    (I.funded_sales_bonus, I.FUNDED_SALES_BONUS_SQL),
    (P.first_printer_order, P.FIRST_PRINTER_ORDER_SQL),
    (P.printer_period_revenue, P.PRINTER_PERIOD_REVENUE_SQL),
    (P.printer_streak_flags, P.PRINTER_STREAK_FLAGS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, fn, sql):
    base = data_dir(folder)
    assert_same(fn(Tables(spark, base)), duck(base), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_milestones_are_monotone(spark, folder):
    rows = P.printer_streak_flags(Tables(spark, data_dir(folder))).collect()
    assert rows
    for r in rows:
        flags = [r[f"eli_{30 * k}"] for k in range(1, 6)]
        for k in range(1, 5):
            assert not (flags[k] == "Yes" and flags[k - 1] == "No")
