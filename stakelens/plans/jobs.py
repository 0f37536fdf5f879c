"""Entry points of the jobs that rebuild the dashboard and the reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stakelens.functions.utc import DEFAULT_AS_OF
from stakelens.plans.rebuild import publish_dashboard, rebuild
from stakelens.plans.refresh import load_feeds, refresh
from stakelens.plans.reports import parse_report_names, write_reports
from stakelens.session import new_scratch_path
from stakelens.sources.database import Database
from stakelens.sources.schemas import (
    DOUBLE,
    FEED_TABLES,
    LONG,
    STRING,
    WHOLE_TOTAL,
    build_schema,
)
from stakelens.sources.tables import create_report_df
from stakelens.sources.warehouse import Warehouse


def materialize_marts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    strict: bool = False,
) -> DataFrame:
    """Rebuild the four staging and nine dashboard tables and check key uniqueness; return their row counts."""
    results = rebuild(Warehouse.at(spark, output_dir, seed_dir=data_dir), as_of, strict)
    summary_rows = [(name, result.count) for name, result in results.items()]
    return create_report_df(
        spark, summary_rows, build_schema(table_name=STRING, row_count=LONG)
    )


def refresh_dashboard(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    run_id: str | None = None,
    database_url: str | None = None,
) -> DataFrame:
    """Load all landed data and rebuild the dashboard; return each table's row count and control total.

    An interrupted run is safe to retry. With the same ``run_id`` it skips tables already written.
    If a JDBC ``database_url`` is given, the nine tables are also published to that database.
    """
    warehouse = Warehouse.at(spark, output_dir, seed_dir=data_dir)
    results = refresh(warehouse.for_run(run_id) if run_id else warehouse, as_of)
    if database_url:
        publish_dashboard(Database(spark, database_url), results)
    summary_rows = [
        (name, result.count, result.metrics["control_total"])
        for name, result in results.items()
    ]
    return create_report_df(
        spark,
        summary_rows,
        build_schema(table_name=STRING, row_count=LONG, control_total=DOUBLE),
    )


def refresh_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    report_names: str | None = None,
    skip_loads: bool = False,
) -> DataFrame:
    """Load the landed feeds and rebuild the reports and checks; return each one's row count and control total.

    An interrupted run is safe to retry. With ``skip_loads`` the reports read previously loaded data.
    """
    selected_reports = parse_report_names(report_names)
    warehouse = Warehouse.at(
        spark, output_dir or new_scratch_path(spark, "warehouse"), seed_dir=data_dir
    )
    if not skip_loads:
        warehouse.require("feed_responses", *FEED_TABLES)
        load_feeds(warehouse, as_of)
    results = write_reports(warehouse, selected_reports, as_of)
    summary_rows = [
        (name, result.count, result.metrics["control_total"])
        for name, result in results.items()
    ]
    return create_report_df(
        spark,
        summary_rows,
        build_schema(report=STRING, row_count=LONG, control_total=WHOLE_TOTAL),
    )
