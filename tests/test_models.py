"""Learned reports, checked by held-out accuracy and by the k-means law (sf0.1)."""

import os

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Observation
from pyspark.sql import functions as F

from orderstar.plans import kpis, models
from orderstar.plans.warehouse import Warehouse
from tests.small_warehouse import small_warehouse


@pytest.fixture(scope="module")
def sf01(data_dir):
    return os.path.join(data_dir, "sf0.1")


def test_delivery_risk_beats_chance(spark, sf01):
    scores = models.delivery_risk_model(spark, sf01)
    labels = Warehouse.open(spark, sf01).fact_orders.select(
        "source", "orderid", (1 - F.col("delivered")).cast("double").alias("label"))
    rows = scores.join(labels, ["source", "orderid"])
    assert rows.where((F.col("p_not_delivered") < 0) | (F.col("p_not_delivered") > 1)).count() == 0
    assert rows.count() == scores.count()
    if rows.where("label = 1").count() >= 500:
        auc = BinaryClassificationEvaluator(rawPredictionCol="p_not_delivered", labelCol="label").evaluate(rows)
        assert auc >= 0.60


def test_forecast_error(spark, sf01):
    fc = models.monthly_revenue_forecast(spark, sf01)
    assert [r.month for r in fc.orderBy("month").collect()] == [f"2026-{m:02d}" for m in range(7, 13)]
    actual = kpis.kpi_by_month(spark, sf01)
    r = fc.join(actual, "month").select(
        F.avg(F.abs(F.col("forecast_revenue") - F.col("total_revenue")) / F.col("total_revenue")).alias("mape"),
        F.min("total_orders").alias("fewest"), F.min("forecast_revenue").alias("low")).first()
    assert r.low >= 0
    if r.fewest >= 1000:
        assert r.mape <= 0.15


def test_segments_follow_nearest_centroid(spark, sf01):
    seg = models.customer_segments_kmeans(spark, sf01)
    cols = ["z_recency", "z_frequency", "z_monetary"]
    cent = {r.segment: [r[c] for c in cols] for r in seg.groupBy("segment").agg(*[F.avg(c).alias(c) for c in cols])
            .collect()}
    assert sorted(cent) == [0, 1, 2, 3, 4]
    for row in seg.collect():
        dist = {s: sum((row[c] - cent[s][i]) ** 2 for i, c in enumerate(cols)) for s in cent}
        best = min(dist.values())
        assert dist[row.segment] <= best + 1e-9


def _feature_rows(spark):
    """Features of 80 orders made up for the tests; half of the year to score."""
    return spark.range(80).selectExpr(
        "if(id % 2 = 0, 'sql', 'access') AS source", "cast(id AS string) AS orderid",
        "cast(if(id < 40, '2025-03-01', '2026-03-01') AS timestamp_ntz) AS date", "cast(id % 3 = 0 AS double) AS label",
        "if(id % 3 = 0, 'France', 'Norway') AS country", "'Spain' AS ship_country", "cast(id % 7 AS double) AS log_revenue",
        "cast(id % 5 AS double) AS log_freight", "1D AS line_count", "3D AS month", "cast(id % 6 AS double) AS weekday")


def test_risk_scores_in_a_session_that_observed_a_write(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
    assert seen.get["rows"] == 3
    scores = models.risk_scores(_feature_rows(spark)).collect()
    assert sorted(int(r.orderid) for r in scores) == list(range(40, 80))
    assert all(0 <= r.p_not_delivered <= 1 for r in scores)


def test_risk_model_derives_its_features_once(spark):
    rows = spark.sparkContext.accumulator(0)

    def counted(parts):
        for part in parts:
            rows.add(len(part))
            yield part

    features = _feature_rows(spark)
    models.risk_scores(features.mapInPandas(counted, features.schema)).collect()
    assert rows.value == 80


def test_segments_need_no_fact_keys(spark, monkeypatch):
    wh = small_warehouse(spark)
    monkeypatch.setattr(Warehouse, "open", lambda *_: wh)
    found = models.customer_segments_kmeans(spark, "").collect()
    assert len(found) == 3 and len({r.segment for r in found}) == 3
    assert "_facts" not in wh.__dict__
