"""Incentive programmes against their reference SQL on real and odd tables."""

import pytest

from conftest import assert_same, data_dir, duck
from paylens.plans import incentives as I
from paylens.sources.tables import Tables

CASES = [
    (I.bill_growth_bonus, I.BILL_GROWTH_BONUS_SQL),
    (I.game_growth_bonus, I.GAME_GROWTH_BONUS_SQL),
    (I.game_retention_bonus, I.GAME_RETENTION_BONUS_SQL),
    (I.reactivation_bonus, I.REACTIVATION_BONUS_SQL),
    (I.credit_bill_bonus, I.CREDIT_BILL_BONUS_SQL),
    (I.electricity_bill_bonus, I.ELECTRICITY_BILL_BONUS_SQL),
    (I.water_bill_bonus, I.WATER_BILL_BONUS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, fn, sql):
    base = data_dir(folder)
    assert_same(fn(Tables(spark, base)), duck(base), sql)
