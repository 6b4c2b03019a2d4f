"""The whole refresh run: load new export files, store the readings, export the analyses, rebuild the dashboard.

Every step replaces or skips what an earlier run already did: files in the
load ledger are not loaded again, the stored readings table and each export
folder are rewritten whole, so a run stopped midway is finished by running
it again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tidewatch.plans.export import dashboard_payload, export_results_csv, run_together, write_payload
from tidewatch.sources.csv_export import load_export_folder
from tidewatch.sources.store import store_readings_by_month


def insights_refresh(spark: SparkSession, landing: str, root: str) -> DataFrame:
    """Run the refresh for the export files in ``landing``, keeping all outputs under ``root``.

    Returns one row per exported analysis (``result_name``, ``row_count``)
    and one for the dashboard document.
    """
    loaded = load_export_folder(spark, landing, os.path.join(root, "loaded"))
    stored = store_readings_by_month(loaded.readings().select("ds", "y", "unique_id"), os.path.join(root, "readings"))
    readings = stored.select("ds", "y", "unique_id")
    counts, _ = run_together(spark, [
        lambda: export_results_csv(readings, os.path.join(root, "export")),
        lambda: write_payload(dashboard_payload(readings), os.path.join(root, "dashboard")),
    ])
    done = spark.createDataFrame([("dashboard_payload", 1)], "result_name string, row_count bigint")
    return counts.unionByName(done)
