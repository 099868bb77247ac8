"""Test that hot keys are spread across tasks with ``forceOptimizeSkewedJoin`` disabled.

Task metrics come from the Spark event log so that intermediate writes and streaming micro-batches
are included. This requires a dedicated Spark session, and therefore a separate process.
"""

import json
import time
from collections import defaultdict
from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import pytest

from boardwright import jobs
from boardwright.session import build_session
from boardwright.sources.schemas import SCHEMAS
from boardwright.sources.tables import create_empty_df
from tests.conftest import FAST_JIT_OPTIONS
from tests.tables import manifest

# Jobs that join row-level data rather than aggregates, mapped to their options.
JOBS = {
    "product_pairs": {},
    "top_products_by_country": {},
    "revenue_reconciliation": {},
    "revenue_cube": {},
    "category_revenue_growth": {},
    "build_sales_fact": {},
    "approx_trailing_products": {},
    "studio_column_lineage": {},
    "deploy_registered_folders": {},
    "stream_preview_lifecycle": {"batches": 1},
    "stream_deployments": {"batches": 1},
}
NUM_ROWS = 90_000

LARGE_SCALE_SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.files.minPartitionNum": "16",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def build_skewed_tables(spark):
    """Build tables where one order, product, branch and share each cover a third of the rows."""
    ids_df = spark.range(NUM_ROWS, numPartitions=8)
    timestamp_sql = "TIMESTAMP_NTZ '2024-01-01'"
    shares_df = ids_df.selectExpr(
        "'share:' || id AS url", "'s' AS schema_name", "'t' AS table_name"
    )
    reports_df = ids_df.selectExpr(
        "string(id) AS id",
        """'useRows(`select c from "a"."s"."t"`)' AS content""",
        "array(struct('share:' || if(id % 3 = 0, 0, id) AS url, 'a' AS alias)) required_resources",
    )
    return {
        "studio_reports": reports_df.unionByName(
            create_empty_df(spark, SCHEMAS["studio_reports"]), True
        ),
        "share_tables": shares_df,
        "share_columns": shares_df.selectExpr(
            "*", "'c' AS column_name", "1 AS position"
        ),
        "order_details": ids_df.selectExpr(
            "if(id % 3 = 0, 0, id) AS order_id",
            "if(id % 3 = 1, 0, id) AS product_id",
            "id AS unit_price",
            "1 AS quantity",
            "0 AS discount",
            f"{timestamp_sql} AS loaded_at",
        ),
        "sales_orders": ids_df.selectExpr(
            "id AS order_id",
            f"{timestamp_sql} AS order_date",
            "id % 7 AS ship_country",
            f"{timestamp_sql} AS loaded_at",
        ),
        "products": ids_df.selectExpr(
            "id AS product_id", "id % 5 category_id", "'' product_name"
        ),
        "categories": spark.range(5).selectExpr(
            "id AS category_id", "id AS category_name"
        ),
        "repo_events": ids_df.selectExpr(
            "id AS event_id",
            "if(id % 1000 = 0, 'branch_delete', 'pull_request') AS event_type",
            "if(id % 3 = 0, 'bot', 'fix-' || id) AS branch",
            "'main' AS base_branch",
            "array('reports/' || id % 2 || '/notes.md') AS changed_paths",
            f"timestampadd(SECOND, id, {timestamp_sql}) AS occurred_at",
            f"{timestamp_sql} AS received_at",
        ),
        "report_files": spark.createDataFrame(
            [("reports/0/report_metadata.json", "bot", manifest())],
            SCHEMAS["report_files"],
        ),
        "report_registry": create_empty_df(spark, SCHEMAS["report_registry"]),
        "path_filters": spark.sql("SELECT '0' AS name, 'reports/0/**' AS pattern"),
    }


def run_jobs(log_folder: str) -> dict[str, float]:
    """Run the jobs sequentially and return each job's end time."""
    session_conf = {
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": log_folder,
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
        "spark.driver.memory": "3g",
    }
    end_times = {}
    with build_session("local[*]", LARGE_SCALE_SPARK_CONF | session_conf) as spark:
        spark.sparkContext.setLogLevel("OFF")
        for name, options in JOBS.items():
            result_df = getattr(jobs, name)(
                spark, build_skewed_tables(spark), **options
            )
            result_df.write.format("noop").mode("append").save()
            end_times[name] = time.time()
    return end_times


@pytest.fixture(scope="module")
def rows_read(tmp_path_factory):
    """Return the number of shuffle records read by each task, keyed by job and stage."""
    log_folder = tmp_path_factory.mktemp("events")
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        end_times = pool.submit(run_jobs, str(log_folder)).result()
    record_counts = defaultdict(lambda: defaultdict(list))
    with next(Path(log_folder).glob("local-*")).open() as log:
        for event in (
            json.loads(line) for line in log if "SparkListenerTaskEnd" in line[:40]
        ):
            launch_time = event["Task Info"]["Launch Time"] / 1000
            job = next(
                job for job, end_time in end_times.items() if launch_time < end_time
            )
            metrics = event.get("Task Metrics", {}).get("Shuffle Read Metrics", {})
            record_counts[job][event["Stage ID"]].append(
                metrics.get("Total Records Read", 0)
            )
    return record_counts


@pytest.mark.parametrize("name", JOBS)
def test_hot_key_rows_are_spread_across_tasks(rows_read, name):
    assert max(map(sum, rows_read[name].values())) >= NUM_ROWS / 2
    # Lineage joins two rows per report: one for its table and one for its column.
    hot_key_rows = NUM_ROWS / 3 * (2 if name == "studio_column_lineage" else 1)
    max_reads = {
        stage: max(task_reads) for stage, task_reads in rows_read[name].items()
    }
    assert {
        stage: count
        for stage, count in max_reads.items()
        if count > 0.75 * hot_key_rows
    } == {}
