"""ETL stages from raw transactions to the warehouse, run individually or as one resumable pipeline.

Each stage writes its tables to ``out_dir`` in the data directory layout, so the next stage can
read them, and then writes its metrics to ``reports/<stage>.json``.
"""

from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch import rules, schemas
from swipewatch.functions.measures import is_fraud
from swipewatch.functions.numeric import correlation
from swipewatch.functions.risk import is_mapped_category
from swipewatch.operators import (
    card_baselines,
    constraints,
    feature_checks,
    fraud_reports,
    loading,
    profiling,
    star,
)
from swipewatch.operators.localisation import localise
from swipewatch.operators.reconciliation import reconcile
from swipewatch.operators.risk_features import with_risk_features
from swipewatch.session import run_concurrently
from swipewatch.sources import csv_files, files
from swipewatch.sources.card_secret import read_card_secret, compute_secret_fingerprint
from swipewatch.sources.feed import read_raw_transactions
from swipewatch.sources.merchant_pool import read_merchant_pool
from swipewatch.sources.reports import (
    claim_output_dir,
    read_metrics,
    reset_metrics,
    write_figures,
)
from swipewatch.sources.tables import read_table, read_tables, table_path, write_table
from swipewatch.sources.warehouse import DIMENSIONS, FACT, STAR_TABLES, Warehouse
from swipewatch.sources.workspace import output_dir


def localise_transactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    rate: float = rules.USD_TO_CAD,
    card_secret_file: str | None = None,
) -> DataFrame:
    """Stage 1: deduplicate, pseudonymise and localise raw transactions, and write the result."""
    out_dir = output_dir(spark, out_dir, "localise")
    raw = read_raw_transactions(spark, data_dir)
    merchant_pool = read_merchant_pool(spark, data_dir)
    source_stats_df = raw.agg(
        F.count("*").alias("source_rows"),
        F.count_if(is_fraud()).alias("source_fraud"),
        profiling.total_null_count(raw.columns).alias("source_nulls"),
        F.min("trans_date_trans_time").alias("first_time"),
        F.max("trans_date_trans_time").alias("last_time"),
    )
    path = table_path(out_dir, "localised_transactions")
    card_secret = read_card_secret(spark, card_secret_file)
    localised, source_stats = run_concurrently(
        spark,
        lambda: write_table(
            localise(raw, merchant_pool, rate, card_secret=card_secret), path
        ),
        source_stats_df.first,
    )
    row_count = localised.count()
    metrics = {
        **source_stats.asDict(),
        "rows": row_count,
        "duplicates_removed": source_stats.source_rows - row_count,
    }
    write_figures(spark, out_dir, "localise_transactions", metrics)
    return localised


def engineer_risk_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    point_in_time: bool = False,
) -> DataFrame:
    """Stage 2: add age group, amount z-score, fraud type, rule score and tier, and write the result.

    Reports warnings for implausible ages, unmapped categories, missing scores and low score-label correlation.
    """
    out_dir = output_dir(spark, out_dir, "features")
    localised = read_table(spark, data_dir, "localised_transactions")
    path = table_path(out_dir, "feature_transactions")
    features, age_counts = run_concurrently(
        spark,
        lambda: write_table(
            with_risk_features(localised, point_in_time=point_in_time), path
        ),
        lambda: feature_checks.age_audit(localised)
        .select("under_18", "over_100")
        .first(),
    )
    quality_checks = features.agg(
        F.count("*").alias("rows"),
        F.count_if(~is_mapped_category(F.col("category"))).alias("unmapped_category"),
        F.count_if(F.col("risk_tier") == rules.UNKNOWN_TIER).alias("unknown_tier"),
        correlation(F.col("fraud_score"), F.col("is_fraud")).alias("score_correlation"),
    )
    metrics = quality_checks.first().asDict() | age_counts.asDict()
    write_figures(
        spark,
        out_dir,
        "engineer_risk_features",
        {**metrics, "warnings": _build_warnings(metrics)},
    )
    return features


def _build_warnings(metrics: Mapping[str, Any]) -> list[str]:
    messages = {
        "under_18": "a holder under 18",
        "over_100": "a holder over 100",
        "unmapped_category": "a category that no fraud-type rule knows",
        "unknown_tier": "no score, and so the tier UNKNOWN",
    }
    warnings = [
        f"{metrics[name]} rows have {message}"
        for name, message in messages.items()
        if metrics[name]
    ]
    if (metrics["score_correlation"] or 0) <= rules.MIN_SCORE_CORRELATION:
        warnings.append(
            f"the rule score does not correlate with the label above {rules.MIN_SCORE_CORRELATION}"
        )
    return warnings


def build_star_schema(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    calendar: rules.Calendar = rules.CALENDAR,
    strict: bool = False,
) -> DataFrame:
    """Stage 3: build and write four dimension tables and a fact table from the feature table.

    Returns the fact table. Unless `strict`, null and orphan keys are reported and left for the load stage to reject.
    """
    out_dir = output_dir(spark, out_dir, "star")
    features = read_table(spark, data_dir, "feature_transactions")
    builders = {
        "dim_customer": lambda: star.CUSTOMERS.build(features),
        "dim_merchant": lambda: star.MERCHANTS.build(features),
        "dim_date": lambda: star.date_dimension(spark, calendar),
        "dim_alert_type": lambda: star.build_alert_type_dimension(spark),
    }

    def write_dimension(table: str) -> DataFrame:
        return write_table(builders[table](), table_path(out_dir, table))

    file_order, *dimension_dfs = run_concurrently(
        spark,
        partial(star.file_order, features),
        *(partial(write_dimension, t) for t in DIMENSIONS),
    )
    dimensions = dict(zip(DIMENSIONS, dimension_dfs, strict=True))
    fact_rows = star.with_fact_attributes(features)
    fact = star.build_keyed_facts(
        fact_rows, file_order, dimensions["dim_customer"], dimensions["dim_merchant"]
    )
    fact = write_table(fact, table_path(out_dir, FACT))
    row_count, warnings = run_concurrently(
        spark, fact.count, lambda: constraints.check_keys(fact, dimensions, strict)
    )
    write_figures(
        spark, out_dir, "build_star_schema", {"rows": row_count, "warnings": warnings}
    )
    return fact


def load_star_schema(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    calendar: rules.Calendar = rules.CALENDAR,
    check_keys: bool = True,
) -> DataFrame:
    """Stage 4: load the star schema into a new typed warehouse and return its fact table.

    Rows that violate a warehouse constraint are quarantined with a rejection reason. Unmodified output from
    stage 3 has valid keys, so `check_keys` can be disabled for a faster load.
    """
    out_dir = output_dir(spark, out_dir, "load")
    customers, merchants = read_tables(spark, data_dir, "dim_customer", "dim_merchant")
    fact = spark.read.parquet(table_path(data_dir, FACT))
    warehouse = Warehouse(spark, f"{out_dir}/warehouse")
    dimensions = star.build_dimensions(customers, merchants, calendar)
    metrics = loading.load_star(
        warehouse,
        dimensions | {FACT: fact},
        f"{out_dir}/quarantine",
        calendar,
        check_keys,
    )
    write_figures(spark, out_dir, "load_star_schema", metrics)
    return warehouse.read(FACT).drop("created_at")


def raw_to_report_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    calendar: rules.Calendar = rules.CALENDAR,
    rate: float = rules.USD_TO_CAD,
    card_secret_file: str | None = None,
) -> DataFrame:
    """Run all stages to load a new warehouse, then report fraud by province.

    A stage is complete once its tables and metrics are written. A rerun with the same `out_dir` skips
    completed stages and resumes from the first incomplete one. Resuming fails if the input files or
    options have changed, since the completed stages would be stale.
    """
    out_dir = output_dir(spark, out_dir, "run")
    inputs = (
        read_raw_transactions(spark, data_dir),
        read_merchant_pool(spark, data_dir),
    )
    secret_fingerprint = compute_secret_fingerprint(
        spark, card_secret_file, files.qualify_path(spark, out_dir)
    )
    options = {
        "rate": rate,
        "calendar": repr(calendar),
        "card_secret": secret_fingerprint,
    }
    if not read_metrics(spark, out_dir, "raw_to_report_run"):
        # Force a full run: stages run individually into this directory may have used different input.
        reset_metrics(spark, out_dir, "localise_transactions")
    claim_output_dir(
        spark,
        out_dir,
        "raw_to_report_run",
        {"input": list(map(files.fingerprint, inputs)), **options},
    )
    warehouse = Warehouse(spark, f"{out_dir}/warehouse")

    def are_written(*tables: str) -> bool:
        return all(
            files.is_write_complete(spark, table_path(out_dir, table))
            for table in tables
        )

    stages = {
        "localise_transactions": partial(
            localise_transactions, spark, data_dir, out_dir, rate, card_secret_file
        ),
        "engineer_risk_features": partial(
            engineer_risk_features, spark, out_dir, out_dir
        ),
        "build_star_schema": partial(
            build_star_schema, spark, out_dir, out_dir, calendar
        ),
        "load_star_schema": partial(
            load_star_schema, spark, out_dir, out_dir, calendar, check_keys=False
        ),
    }
    has_tables = [
        are_written("localised_transactions"),
        are_written("feature_transactions"),
        are_written(*STAR_TABLES),
        warehouse.has(*STAR_TABLES),
    ]
    completed = [
        written and read_metrics(spark, out_dir, name)
        for name, written in zip(stages, has_tables)
    ]
    pending = [
        name
        for stage_number, name in enumerate(stages, 1)
        if not all(completed[:stage_number])
    ]
    for name in pending:
        reset_metrics(spark, out_dir, name)
    for name in pending:
        stages[name]()

    localise_metrics, feature_metrics, star_metrics, load_metrics = (
        read_metrics(spark, out_dir, name) for name in stages
    )
    reconcile("the feature stage", localise_metrics["rows"], feature_metrics["rows"])
    reconcile("the star's fact", feature_metrics["rows"], star_metrics["rows"])
    reconcile(
        "loaded and refused facts",
        star_metrics["rows"],
        load_metrics["loaded"] + load_metrics["refused"],
    )
    return fraud_reports.by_customer_attribute(
        warehouse.read(FACT), warehouse.read("dim_customer"), "province_code"
    )


def stage_file_roundtrip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export the feature table for tools that require CSV, then read the files back."""
    path = table_path(
        output_dir(spark, out_dir, "stage-csv"), "feature_transactions", "csv"
    )
    csv_files.write_csv(read_table(spark, data_dir, "feature_transactions"), path)
    return csv_files.read_csv(spark, path, schemas.FEATURE_TRANSACTIONS)


def card_amount_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each amount's z-score against all transactions on the same card."""
    scored = card_baselines.with_card_zscore(
        read_table(spark, data_dir, "localised_transactions")
    )
    return scored.select(
        "transaction_id",
        "cc_num_masked",
        "card_amounts",
        "card_mean",
        "card_std",
        "amount_zscore",
    )


def card_zscore_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each amount's z-score against only prior transactions on the same card, to avoid data leakage."""
    scored = card_baselines.with_prior_zscore(
        read_table(spark, data_dir, "localised_transactions")
    )
    return scored.select(
        "transaction_id", "prior_amounts", "prior_mean", "prior_std", "amount_zscore"
    )
