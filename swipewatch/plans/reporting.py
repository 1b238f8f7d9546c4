"""Reporting jobs that query the warehouse."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch import rules
from swipewatch.ml.explanation import IMPORTANCE
from swipewatch.operators import dashboard, fraud_reports, model_reports, star
from swipewatch.session import run_concurrently
from swipewatch.sources.csv_files import read_csv
from swipewatch.sources.tables import read_table, read_tables, table_path, write_table
from swipewatch.sources.warehouse import FACT, PREDICTIONS
from swipewatch.sources.workspace import output_dir, materialise_to_parquet

# The full calendar range and the only winter shopping season within it.
SUMMARY_PERIODS = (
    (rules.CALENDAR.start, rules.CALENDAR.end),
    (date(2019, 11, 15), date(2020, 2, 29)),
)


def executive_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall KPIs in one row: volume, amount, fraud count, loss, rate and mean score."""
    return fraud_reports.kpis(read_table(spark, data_dir, FACT))


def fraud_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud counts and losses by customer province."""
    fact, customers = read_tables(spark, data_dir, FACT, "dim_customer")
    return fraud_reports.by_customer_attribute(fact, customers, "province_code")


def fraud_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud counts and losses by customer age group."""
    fact, customers = read_tables(spark, data_dir, FACT, "dim_customer")
    return fraud_reports.by_customer_attribute(fact, customers, "age_group")


def province_summary_between(
    spark: SparkSession,
    data_dir: str,
    periods: Sequence[tuple[date, date]] = SUMMARY_PERIODS,
) -> DataFrame:
    """Summarise fraud by province for each inclusive (start, end) date range."""
    fact = read_table(spark, data_dir, FACT, with_month=True)
    customers = read_table(spark, data_dir, "dim_customer")
    summaries = (
        fraud_reports.province_summary(fact, customers, start, end)
        for start, end in periods
    )
    return reduce(DataFrame.unionByName, summaries).orderBy(
        "start_date", "end_date", F.desc("fraud_count")
    )


def fraud_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud by hour of day."""
    return fraud_reports.by_hour(read_table(spark, data_dir, FACT))


def fraud_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by merchant category."""
    return fraud_reports.by_category(
        *read_tables(spark, data_dir, FACT, "dim_merchant")
    )


def fraud_by_alert_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud counts and losses by alert type."""
    return fraud_reports.by_alert_type(read_table(spark, data_dir, FACT))


def high_risk_customers(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """List the customers with the most fraud, for review."""
    return fraud_reports.high_risk_customers(
        *read_tables(spark, data_dir, FACT, "dim_customer"), top
    )


def top_fraud_cities(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Rank the customer cities with the most fraud."""
    return fraud_reports.top_cities(
        *read_tables(spark, data_dir, FACT, "dim_customer"), top
    )


def monthly_fraud_trend(
    spark: SparkSession, data_dir: str, calendar: rules.Calendar = rules.CALENDAR
) -> DataFrame:
    """Compute fraud count, loss and rate by month."""
    return fraud_reports.by_month(read_table(spark, data_dir, FACT), calendar)


def rolling_30_day_trend(
    spark: SparkSession, data_dir: str, calendar: rules.Calendar = rules.CALENDAR
) -> DataFrame:
    """Compute daily fraud metrics, with rolling 30-day totals to smooth out spikes."""
    return fraud_reports.rolling_30_days(read_table(spark, data_dir, FACT), calendar)


def day_hour_heatmap(
    spark: SparkSession, data_dir: str, calendar: rules.Calendar = rules.CALENDAR
) -> DataFrame:
    """Compute fraud count and rate by day of week and hour of day."""
    return fraud_reports.day_hour_heatmap(read_table(spark, data_dir, FACT), calendar)


def transaction_drill_through(
    spark: SparkSession,
    data_dir: str,
    where: Column | str | None = None,
    calendar: rules.Calendar = rules.CALENDAR,
) -> DataFrame:
    """List transactions with customer, merchant, date and alert attributes, optionally filtered by `where`."""
    fact = read_table(spark, data_dir, FACT, with_month=True)
    dimensions = read_tables(spark, data_dir, "dim_customer", "dim_merchant")
    detail = star.select_transaction_detail(
        star.join_dimensions(fact, *dimensions, calendar, to_filter=where is not None)
    )
    return detail if where is None else detail.filter(where)


def fact_with_predictions(
    spark: SparkSession, data_dir: str, model_version: str = rules.DEPLOYED_VERSION
) -> DataFrame:
    """Join one model version's probability, flag and tier to every transaction."""
    return model_reports.facts_with_predictions(
        *read_tables(spark, data_dir, FACT, PREDICTIONS), model_version
    )


def rule_versus_model_tiers(
    spark: SparkSession, data_dir: str, model_version: str = rules.DEPLOYED_VERSION
) -> DataFrame:
    """Cross-tabulate rule tiers and model tiers on the test set to find fraud that either one misses."""
    return model_reports.rule_versus_model_tiers(
        *read_tables(spark, data_dir, FACT, PREDICTIONS), model_version
    )


def model_results_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each model's detected and missed fraud by province, category and month."""
    tables = read_tables(
        spark, data_dir, PREDICTIONS, FACT, "dim_customer", "dim_merchant"
    )
    return model_reports.results_by_segment(*tables)


def refresh_dashboard_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    slicers: Sequence[str] = dashboard.SLICERS,
    calendar: rules.Calendar = rules.CALENDAR,
    importance_csv: str | None = None,
) -> DataFrame:
    """Precompute the data for the six dashboard pages, so changing a slicer needs a lookup instead of a scan.

    Returns ``dashboard_measures``, which has one row per page, visual, combination of `slicers` values
    and axis item. Also writes ``dashboard_detail`` for the drill-through page and
    ``dashboard_thresholds`` for the model page's threshold curves. If `importance_csv` is given, the
    model page also shows the feature importance that an explanation job wrote to that file.
    """
    out_dir = output_dir(spark, out_dir, "dashboard")
    predictions, *tables = read_tables(
        spark, data_dir, PREDICTIONS, FACT, "dim_customer", "dim_merchant"
    )
    detail = write_table(
        star.join_dimensions(*tables, calendar), table_path(out_dir, "dashboard_detail")
    )

    def build_model_page() -> DataFrame:
        scores = materialise_to_parquet(
            dashboard.join_scores_to_slicers(detail, predictions, slicers)
        )
        curves = write_table(
            dashboard.threshold_curves(scores, slicers),
            table_path(out_dir, "dashboard_thresholds"),
        )
        return dashboard.model_measures(scores, curves, slicers)

    fraud_measures, model_measures = run_concurrently(
        spark,
        lambda: dashboard.fraud_measures(detail, slicers, calendar),
        build_model_page,
    )
    if importance_csv:
        importance_measures = dashboard.importance_measures(
            read_csv(spark, importance_csv, IMPORTANCE), slicers
        )
        model_measures = model_measures.unionByName(
            importance_measures, allowMissingColumns=True
        )
    measures = dashboard.with_page(
        fraud_measures.unionByName(model_measures, allowMissingColumns=True), slicers
    )
    return write_table(measures, table_path(out_dir, "dashboard_measures"))
