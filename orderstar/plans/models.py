"""Learned reports: delivery risk, a revenue forecast and customer segments (Spark ML)."""

from __future__ import annotations

import math
import uuid

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderstar.functions.numbers import TOTAL, line_revenue
from orderstar.plans.customers import order_summary, rfm_scores
from orderstar.plans.kpis import month_kpis
from orderstar.plans.warehouse import Warehouse
from orderstar.session import ensure_checkpoint_dir


# --- delivery risk ----------------------------------------------------------------

def _label(col: str) -> F.Column:
    """Category text for the indexer; null and blank become one 'unknown' level."""
    return F.coalesce(F.nullif(F.col(col), F.lit("")), F.lit("unknown"))


def order_features(wh: Warehouse) -> DataFrame:
    """Features known when an order is placed; nothing about shipping or export time.

    One pass over the lines gives revenue and line count, and references lead straight to the members' countries.
    """
    lines = wh.lines.groupBy("source", "orderid").agg(
        F.sum(line_revenue("price", "quantity")).cast(TOTAL).alias("revenue"), F.count(F.lit(1)).alias("line_count"))
    countries = wh.customer_crosswalk.join(wh.dim_customers.select("customer_key", "country"), "customer_key").select(
        "source", F.col("customerid").alias("c_ref"), "country")
    employees = wh.employees.select("source", F.col("employeeid").alias("e_ref"))
    orders = wh.orders.where(F.col("date").isNotNull()).select(
        "source", "orderid", "date", "delivered", "freight", "ship_country", "c_ref", "e_ref")
    rows = (orders.join(countries, ["source", "c_ref"]).join(employees, ["source", "e_ref"], "left_semi")
            .join(lines, ["source", "orderid"], "left"))
    return rows.select(
        "source", "orderid", "date", (1 - F.col("delivered")).cast("double").alias("label"),
        _label("country").alias("country"), _label("ship_country").alias("ship_country"),
        F.log1p(F.greatest(F.col("revenue").cast("double"), F.lit(0.0))).alias("log_revenue"),
        F.log1p(F.greatest(F.col("freight").cast("double"), F.lit(0.0))).alias("log_freight"),
        F.coalesce("line_count", F.lit(0)).cast("double").alias("line_count"),
        F.month("date").cast("double").alias("month"), F.dayofweek("date").cast("double").alias("weekday"))


def risk_scores(features: DataFrame, split: str = "2026-01-01", until: str = "2027-01-01") -> DataFrame:
    """Train a logistic model on orders before ``split``; score orders in [split, until).

    The features are written once to the checkpoint folder, as every stage of the model reads them again. The trained
    model is stored there too and read back without its training summary: that one refers to the session, which tasks
    cannot take along.
    """
    folder = ensure_checkpoint_dir(features.sparkSession)
    features = features.checkpoint()
    train = features.where(F.col("date") < F.lit(split).cast("timestamp_ntz"))
    score = features.where((F.col("date") >= F.lit(split).cast("timestamp_ntz"))
                           & (F.col("date") < F.lit(until).cast("timestamp_ntz")))
    stages = [StringIndexer(inputCols=["source", "country", "ship_country"],
                            outputCols=["source_i", "country_i", "ship_i"], handleInvalid="keep"),
              OneHotEncoder(inputCols=["source_i", "country_i", "ship_i"],
                            outputCols=["source_v", "country_v", "ship_v"], handleInvalid="keep"),
              VectorAssembler(inputCols=["source_v", "country_v", "ship_v", "log_revenue", "log_freight",
                                         "line_count", "month", "weekday"], outputCol="raw_features"),
              StandardScaler(inputCol="raw_features", outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01)]
    stored = f"{folder}/delivery-risk-{uuid.uuid4().hex}"
    Pipeline(stages=stages).fit(train).save(stored)
    scored = PipelineModel.load(stored).transform(score)
    return scored.select("source", "orderid", vector_to_array("probability")[1].cast("double").alias("p_not_delivered"))


def delivery_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each 2026 order never ships, learned from earlier orders."""
    return risk_scores(order_features(Warehouse.open(spark, source_dir)))


# --- revenue forecast ---------------------------------------------------------------

def revenue_forecast(monthly: DataFrame, last_known: str = "2026-06", horizon: int = 6,
                     half_life: float = 12.0) -> DataFrame:
    """Trend and yearly season over all known months, extended ``horizon`` months.

    Every month up to ``last_known`` counts; its weight halves with each ``half_life`` months of age, so the
    forecast follows the recent level. The model sees one row per month, so the fit is bounded by the calendar span.
    """
    spark = monthly.sparkSession
    last_t = int(last_known[:4]) * 12 + int(last_known[5:7]) - 1
    age = F.lit(last_t) - F.col("t")
    season = F.col("t") % 12 * (2 * math.pi / 12)
    features = VectorAssembler(inputCols=["trend", "season_sin", "season_cos"], outputCol="features")

    def prepared(months: DataFrame) -> DataFrame:
        return features.transform(months.select("*", (-age).cast("double").alias("trend"), F.sin(season).alias("season_sin"),
                                                F.cos(season).alias("season_cos"), F.pow(F.lit(0.5), age / half_life).alias("weight")))

    number = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 6, 2).cast("int") - 1
    known = monthly.where(F.col("month") <= last_known).select(number.alias("t"), F.col("total_revenue").cast("double").alias("label"))
    model = LinearRegression(featuresCol="features", labelCol="label", weightCol="weight").fit(prepared(known))
    future = spark.range(1, horizon + 1).select((F.lit(last_t) + F.col("id")).alias("t"))
    month = F.format_string("%04d-%02d", (F.col("t") / 12).cast("int"), (F.col("t") % 12 + 1).cast("int"))
    return model.transform(prepared(future)).select(
        month.alias("month"), F.greatest(F.col("prediction"), F.lit(0.0)).alias("forecast_revenue"))


def monthly_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Forecast monthly revenue for July–December 2026 from the months before."""
    return revenue_forecast(month_kpis(Warehouse.open(spark, source_dir).kept_orders))


# --- customer segments --------------------------------------------------------------

def standardize(df: DataFrame, cols: list[str], prefix: str = "z_") -> DataFrame:
    """(x − mean) / population standard deviation; 0 where the deviation is 0."""
    stats = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
                   *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols]).first()
    out = df
    for c in cols:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        z = F.lit(0.0) if not s else (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
        out = out.withColumn(prefix + c, z)
    return out


def _nearest(centroids: list[list[float]], cols: list[str]) -> F.Column:
    """Index of the nearest centroid; ties go to the smaller index."""
    dists = [sum((F.col(c) - F.lit(v)) ** 2 for c, v in zip(cols, cen)) for cen in centroids]
    best = F.lit(0)
    best_d = dists[0]
    for i in range(1, len(dists)):
        better = dists[i] < best_d
        best = F.when(better, F.lit(i)).otherwise(best)
        best_d = F.when(better, dists[i]).otherwise(best_d)
    return best


def segments(points: DataFrame, cols: list[str], k: int = 5, seed: int = 7) -> DataFrame:
    """k-means (Spark ML), refined until no point moves to another segment.

    Only the ``k`` centroids travel to the driver between rounds; the points stay distributed. Centroids are means of
    decimals, which do not depend on the order of summation, and a set of centroids seen before ends the search, so it
    always ends. Each empty segment restarts at a point of its own, the ones farthest from their centroids; with fewer
    than ``k`` different points some segments stay empty.
    """
    ensure_checkpoint_dir(points.sparkSession)
    points = points.checkpoint()
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(points)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(vec)
    centroids = [tuple(map(float, c)) for c in model.clusterCenters()]
    centroids += [centroids[-1]] * (k - len(centroids))
    seen = set()
    while tuple(centroids) not in seen:
        seen.add(tuple(centroids))
        assigned = points.withColumn("segment", _nearest(centroids, cols))
        means = {r[0]: tuple(map(float, r[1:])) for r in assigned.groupBy("segment").agg(
            *[F.avg(F.col(c).cast("decimal(30,15)")) for c in cols]).collect()}
        empty = [s for s in range(k) if s not in means]
        if empty:
            off = F.least(*[sum((F.col(c) - v) ** 2 for c, v in zip(cols, cen)) for cen in means.values()], F.lit(math.inf))
            far = assigned.select(off.alias("off"), *cols).where("off > 1e-12").distinct().orderBy(F.desc("off"), *cols)
            means |= {s: tuple(r[1:]) for s, r in zip(empty, far.limit(len(empty)).collect())}
        centroids = [means.get(s, centroids[s]) for s in range(k)]
    return points.withColumn("segment", _nearest(centroids, cols))


def customer_segments(rfm: DataFrame, k: int = 5) -> DataFrame:
    z = standardize(rfm, ["recency_days", "frequency", "monetary"])
    z = z.select("customer_key", F.col("z_recency_days").alias("z_recency"), F.col("z_frequency"),
                 F.col("z_monetary"))
    out = segments(z, ["z_recency", "z_frequency", "z_monetary"], k)
    return out.select("customer_key", "z_recency", "z_frequency", "z_monetary", F.col("segment").cast("int"))


def customer_segments_kmeans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five customer segments by standardized recency, frequency and monetary value."""
    rfm = rfm_scores(order_summary(Warehouse.open(spark, source_dir).keyed_orders()))
    return customer_segments(rfm)
