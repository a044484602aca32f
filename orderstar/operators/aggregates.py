"""Aggregation building blocks: KPI measures, group mode, ranks and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from orderstar.functions.numbers import TOTAL


def kpi_measures() -> list[Column]:
    """Orders, delivered (sum of the flag) and revenue of a group."""
    return [F.count(F.lit(1)).alias("total_orders"),
            F.coalesce(F.sum("delivered"), F.lit(0)).cast("bigint").alias("delivered"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast(TOTAL).alias("total_revenue")]


def with_not_delivered(df: DataFrame) -> DataFrame:
    return df.withColumn("not_delivered", (F.col("total_orders") - F.col("delivered")).cast("bigint"))


def kpis_by(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """KPI measures per group: total_orders, delivered, total_revenue, not_delivered."""
    return with_not_delivered(df.groupBy(*keys).agg(*kpi_measures()))


def present(col: str) -> Column:
    """Group key filter: drop null and empty keys, as the reports do."""
    return F.col(col).isNotNull() & (F.col(col) != "")


def load_figures(date_col: str | None = None) -> list[Column]:
    """Row count and first and last calendar year of a load (years null without dates)."""
    year = F.year(date_col) if date_col else F.lit(None).cast("int")
    return [F.count(F.lit(1)).alias("rows"), F.min(year).alias("first_year"), F.max(year).alias("last_year")]


def load_summary(df: DataFrame, date_col: str | None = None) -> DataFrame:
    """The figures of a load as a row."""
    return df.agg(*load_figures(date_col))


def watch_load(df: DataFrame, date_col: str | None = None) -> tuple[DataFrame, Observation]:
    """The same rows, and the figures of their load, which the job that writes them gathers on its way.

    Write the returned frame once, then read ``.get``; the written table isn't read again.
    """
    seen = Observation()
    return df.observe(seen, *load_figures(date_col)), seen


def group_mode(col: str, default: str = "mixed") -> Column:
    """Most frequent non-null value; a tie takes the smallest; ``default`` when all are null."""
    return F.coalesce(F.mode(col, deterministic=True), F.lit(default))


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in a total ``order``, with their 1-based position.

    ``orderBy`` + ``limit`` plans as ``TakeOrderedAndProject``: each partition
    keeps only its own top ``k`` before anything moves.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], k: int, order: Sequence[Column],
                    rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group; the limit runs on both sides of the shuffle."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w).cast("int")).where(F.col(rank_name) <= k)


def competition_rank(partition: Sequence[str], value: str) -> Column:
    """1 + the number of rows of the partition with a strictly larger value."""
    w = Window.partitionBy(*partition).orderBy(F.col(value).desc()) if partition else \
        Window.orderBy(F.col(value).desc())
    return F.rank().over(w).cast("int")
