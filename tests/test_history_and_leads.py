"""Link history, service leads, forecasts and activation against plain SQL and hand-made cases."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import assert_same, data_dir, duck
from paylens.functions.timecols import epoch_day
from paylens.operators.asof import latest_before
from paylens.plans import activation, bank_links, forecast, recommendations
from paylens.sources.tables import SCHEMAS, Tables

CASES = [
    (bank_links.topup_link_at_time, bank_links.TOPUP_LINK_AT_TIME_SQL),
    (bank_links.linked_merchants_over_time, bank_links.LINKED_MERCHANTS_OVER_TIME_SQL),
    (recommendations.service_recommendations, recommendations.SERVICE_RECOMMENDATIONS_SQL),
    (activation.wallet_activation_funnel, activation.WALLET_ACTIVATION_FUNNEL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, fn, sql):
    base = data_dir(folder)
    assert_same(fn(Tables(spark, base)), duck(base), sql)


@pytest.mark.parametrize("bucket_s", [1, 10, 86400])
def test_latest_earlier_row(spark, bucket_s):
    left = spark.createDataFrame([(1, 5, "a"), (1, 10, "b"), (1, 10, "b"), (1, 99, "c"), (2, 50, "d"), (3, 1, "e"), (None, 9, "f")],
                                 "k int, t long, name string")
    right = spark.createDataFrame([(1, 10, 7), (1, 10, 8), (1, None, 9), (1, 12, 1), (2, 51, 2), (None, 1, 3), (4, 1, 4)],
                                  "k int, t long, id int")
    out = latest_before(left, right, "k", "t", "id", bucket_s).select("name", "latest.id").collect()
    assert sorted(map(tuple, out)) == [("a", 9), ("b", 8), ("b", 8), ("c", 1), ("d", None), ("e", None), ("f", None)]


def orders(spark, rows):
    """Order rows from (order_id, merchant_id, carrier_name, day, price in VND, status)."""
    def epoch(day):
        return None if day is None else int((dt.date.fromisoformat(day) - dt.date(1970, 1, 1)).total_seconds()) - 25200
    frame = spark.createDataFrame(
        [(str(i), m, c, epoch(d), None if p is None else p * 100_000, s) for i, m, c, d, p, s in rows],
        "order_id string, merchant_id long, carrier_name string, complete_time long, total_discount_price long, status string")
    for column in SCHEMAS["sales_order"].split(", "):
        name, kind = column.split()
        if name not in frame.columns:
            frame = frame.withColumn(name, F.lit(None).cast(kind))
    return frame


def test_leads_follow_similar_merchants(spark):
    day, done = "2020-10-05", "Completed"
    sells = {1: "ABC", 2: "AB", 3: "AB", 4: "A", 5: "D", 6: "BD"}
    rows = [(f"{m}{s}", m, s, day, 1, done) for m, services in sells.items() for s in services]
    rows += [rows[0], ("9", 1, "A", day, 1, done), ("10", 4, "D", "2020-11-01", 1, done), ("11", 4, "D", day, 1, "completed"),
             ("12", 4, None, day, 1, done), ("13", 4, "D", None, 1, done)]
    out = recommendations.service_recommendations(Tables(spark, "", {"sales_order": orders(spark, rows)})).collect()
    assert {(r.merchant_id, r.position): (r.service, round(r.score, 4), r.because_of) for r in out} == {
        (1, 1): ("D", 0.25, "B"), (2, 1): ("C", 0.25, "A"), (2, 2): ("D", 0.25, "B"), (3, 1): ("C", 0.25, "A"),
        (3, 2): ("D", 0.25, "B"), (4, 1): ("B", 0.75, "A"), (4, 2): ("C", 0.25, "A"), (5, 1): ("B", 0.5, "D"),
        (6, 1): ("A", 0.75, "B"), (6, 2): ("C", 0.25, "B")}


def test_forecast_beats_last_week(spark):
    t = Tables(spark, data_dir("sf0.01"))
    out = forecast.merchant_sales_forecast(t, "2020-10-28")
    true = forecast.weekly_sales(t, "2020-11-04").select("merchant_id", (F.col("weeks")[0] / 100_000).alias("true"))
    r = out.join(true, "merchant_id").agg(
        F.avg(F.abs(F.col("forecast_vnd") - F.col("true"))), F.avg(F.abs(F.col("last_week_vnd") - F.col("true"))),
        F.min("forecast_vnd"), F.count("forecast_vnd"), F.count("*")).first()
    assert r[0] < r[1] and r[2] >= 0 and r[3] == r[4] > 0
    earlier = t.with_table("sales_order", t.sales_order.filter(epoch_day("complete_time") < F.lit("2020-10-28").cast("date")))
    assert out.exceptAll(forecast.merchant_sales_forecast(earlier, "2020-10-28")).count() == 0


def test_weeks_end_before_the_run_date(spark):
    rows = [("1", 1, "A", "2020-11-10", 70, "Completed"), ("1", 1, "A", "2020-11-10", 70, "Completed"), ("2", 1, "A", "2020-11-04", 7, "Completed"),
            ("3", 1, "A", "2020-11-03", 500, "Completed"), ("4", 1, "A", "2020-11-11", 9, "Completed"), ("5", 2, "A", "2020-01-01", 9, "Completed"),
            ("6", 3, "A", "2020-11-11", 9, "Completed"), ("7", 4, "A", "2020-11-10", 9, "Failed"), ("8", 5, "A", "2020-11-10", None, "Completed")]
    out = forecast.merchant_sales_forecast(Tables(spark, "", {"sales_order": orders(spark, rows)})).collect()
    assert {r.merchant_id: r.last_week_vnd for r in out} == {1: 77.0, 2: 0.0, 5: 0.0}
    assert forecast.merchant_sales_forecast(Tables(spark, "", {"sales_order": orders(spark, rows[5:6]).limit(0)})).count() == 0
