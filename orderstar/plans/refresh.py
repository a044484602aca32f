"""The nightly refresh: every layer, in order, resumable, published atomically.

A run writes all its layers into its own run folder, named after the input's
fingerprint, and records each finished step. Started again after a stop, it
skips the finished steps and overwrites the unfinished one. Only when every
step is done does the ``CURRENT`` pointer move to the new run, so readers
never see a mix of old and new layers.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from orderstar.plans import jobs
from orderstar.plans.dashboard import order_view, write_chart_datasets
from orderstar.plans.kpis import global_kpis
from orderstar.plans.warehouse import read_star, star_join
from orderstar.session import OUTPUT_DIR_CONF, layer_path, output_root, source_tag
from orderstar.sources.snapshot import extract_access_snapshot, extract_erp_snapshot
from orderstar.sources.tables import folder_fingerprint, path_exists, read_text, touch


def _dashboards(spark: SparkSession, source_dir: str) -> DataFrame:
    fact, dim_c, dim_e = read_star(spark, source_dir)
    return write_chart_datasets(order_view(star_join(fact, dim_c, dim_e)),
                                layer_path(spark, source_dir, "dashboard", "").rstrip("/"))


STEPS = [
    ("extract_erp_snapshot", extract_erp_snapshot),
    ("extract_access_snapshot", extract_access_snapshot),
    ("stage_access_customers", jobs.stage_access_customers),
    ("stage_access_employees", jobs.stage_access_employees),
    ("stage_access_orders", jobs.stage_access_orders),
    ("build_warehouse", jobs.build_warehouse),
    ("kpi_report", jobs.kpi_report),
    ("dashboard_datasets", _dashboards),
]


KPI_SCHEMA = ("total_orders bigint, total_revenue decimal(38,4), delivered bigint, not_delivered bigint, "
              "delivery_rate double")


def refresh_root(spark: SparkSession, source_dir: str) -> str:
    return f"{output_root(spark)}/{source_tag(source_dir)}/refresh"


def current_run(spark: SparkSession, source_dir: str) -> str | None:
    """Output root of the last completed run, or None."""
    return read_text(spark, f"{refresh_root(spark, source_dir)}/CURRENT")


def nightly_refresh(spark: SparkSession, source_dir: str, stop_after: str | None = None) -> DataFrame:
    """Run every step into this input's run folder, then publish it.

    ``stop_after`` ends the run after the named step, leaving it unpublished,
    as a stop would; the next call resumes with the following step.
    """
    root = refresh_root(spark, source_dir)
    run_id = hashlib.sha1(repr(folder_fingerprint(spark, source_dir)).encode("utf-8")).hexdigest()[:16]
    run_root = f"{root}/runs/{run_id}"
    previous = spark.conf.get(OUTPUT_DIR_CONF, None)
    spark.conf.set(OUTPUT_DIR_CONF, run_root)
    try:
        for name, step in STEPS:
            marker = f"{run_root}/_steps/{name}"
            if not path_exists(spark, marker):
                report = step(spark, source_dir)
                if "error" in report.columns:
                    failed = [r.table_name for r in report.where("error is not null").collect()]
                    if failed:
                        raise RuntimeError(f"{name} failed for {failed}; run the refresh again to retry")
                touch(spark, marker, name)
            if name == stop_after:
                return spark.createDataFrame([], KPI_SCHEMA)
        fact = read_star(spark, source_dir)[0]
        touch(spark, f"{root}/CURRENT", run_root)
        return global_kpis(fact)
    finally:
        if previous is None:
            spark.conf.unset(OUTPUT_DIR_CONF)
        else:
            spark.conf.set(OUTPUT_DIR_CONF, previous)
