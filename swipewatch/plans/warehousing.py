"""Jobs that build, audit, load and extend the warehouse.

Jobs that modify the warehouse store it in ``<out_dir>/warehouse``. On first use it is initialised
from the star schema tables in the data directory, which are never modified.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch import rules, schemas
from swipewatch.functions.numeric import flag
from swipewatch.operators import constraints, loading, publishing, star
from swipewatch.operators.reconciliation import count_differing_rows
from swipewatch.session import run_concurrently
from swipewatch.sources import csv_files
from swipewatch.sources.reports import write_figures
from swipewatch.sources.tables import (
    has_table,
    read_table,
    read_tables,
    create_local_dataframe,
    write_table,
)
from swipewatch.sources.warehouse import FACT, PREDICTIONS, STAR_TABLES, Warehouse
from swipewatch.sources.workspace import output_dir

RECONCILIATION_SCHEMA = schemas.schema_of(
    table_name=schemas.TEXT,
    file_rows=schemas.LONG,
    loaded_rows=schemas.LONG,
    differing_rows=schemas.LONG,
    status=schemas.TEXT,
)


def build_customer_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension: one row per masked card, with attributes from its first transaction."""
    return star.CUSTOMERS.build(read_table(spark, data_dir, "feature_transactions"))


def build_merchant_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the merchant dimension: one row per merchant name, with online merchants flagged as high risk."""
    return star.MERCHANTS.build(read_table(spark, data_dir, "feature_transactions"))


def build_date_dimension(
    spark: SparkSession, data_dir: str, calendar: rules.Calendar = rules.CALENDAR
) -> DataFrame:
    """Build the date dimension for the reporting calendar, with daily transaction counts to reveal gaps."""
    date_col = F.to_date("trans_date_trans_time").alias("full_date")
    daily_counts = (
        read_table(spark, data_dir, "feature_transactions")
        .groupBy(date_col)
        .agg(F.count("*").alias("transactions"))
    )
    dates = star.date_dimension(spark, calendar).join(daily_counts, "full_date", "left")
    return dates.select(
        *schemas.DIM_DATE.names, F.zeroifnull("transactions").alias("transactions")
    )


def build_alert_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the alert type dimension, with the number of feature transactions that map to each type."""
    facts = star.with_fact_attributes(
        read_table(spark, data_dir, "feature_transactions")
    )
    alert_counts = facts.groupBy("alert_key").agg(F.count("*").alias("transactions"))
    return (
        star.build_alert_type_dimension(spark)
        .join(alert_counts, "alert_key", "left")
        .fillna(0)
    )


def foreign_key_audit(
    spark: SparkSession, data_dir: str, calendar: rules.Calendar = rules.CALENDAR
) -> DataFrame:
    """Count null and orphaned foreign keys in the fact staging table before it is loaded."""
    staging, customers, merchants = read_tables(
        spark, data_dir, "fact_staging", "dim_customer", "dim_merchant"
    )
    return constraints.audit_foreign_keys(
        staging, star.build_dimensions(customers, merchants, calendar)
    )


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each warehouse constraint in the fact staging table before it is loaded."""
    return constraints.audit_constraints(
        read_table(spark, data_dir, "fact_staging"), FACT
    )


def dimension_constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count warehouse constraint violations in the customer and merchant dimensions."""
    audits = (
        constraints.audit_constraints(read_table(spark, data_dir, table), table).select(
            F.lit(table).alias("table_name"), "*"
        )
        for table in ("dim_customer", "dim_merchant")
    )
    return reduce(DataFrame.unionByName, audits)


def load_warehouse(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    calendar: rules.Calendar = rules.CALENDAR,
) -> DataFrame:
    """Append valid staging rows to the warehouse, quarantine the rest, and return the fact table."""
    out_dir = output_dir(spark, out_dir, "load")
    staging = read_table(spark, data_dir, "fact_staging")
    warehouse = loading.open_warehouse(spark, data_dir, out_dir, calendar)
    metrics = loading.load_fact_export(
        warehouse, staging, loading.next_quarantine(spark, out_dir, "fact_staging")
    )
    write_figures(spark, out_dir, "load_warehouse", metrics)
    return warehouse.read(FACT).drop("created_at")


def export_star_and_reconcile(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    calendar: rules.Calendar = rules.CALENDAR,
) -> DataFrame:
    """Export the star schema to CSV, load the files into a new warehouse, and reconcile it with the source."""
    out_dir = output_dir(spark, out_dir, "export")
    tables = loading.read_star(spark, data_dir, calendar)
    tables[FACT] = tables[FACT].drop("created_at")

    def export_table(table: str) -> tuple[str, DataFrame]:
        path = f"{out_dir}/export/{table}.csv"
        csv_files.write_csv(tables[table], path)
        exported = csv_files.read_csv(spark, path, constraints.export_schema(table))
        return table, exported.withColumns(constraints.typed_columns(table))

    exports = dict(
        run_concurrently(
            spark, *(partial(export_table, table) for table in STAR_TABLES)
        )
    )
    warehouse = Warehouse(spark, f"{out_dir}/export/warehouse")
    loading.fill(warehouse, exports)

    def reconcile_table(table: str) -> tuple[str, int, int, int, str]:
        loaded = warehouse.read(table)
        file_rows, loaded_rows, differing_rows = run_concurrently(
            spark,
            exports[table].count,
            loaded.count,
            lambda: count_differing_rows(tables[table], loaded),
        )
        return (
            table,
            file_rows,
            loaded_rows,
            differing_rows,
            "Done" if file_rows == loaded_rows else "MISMATCH",
        )

    results = run_concurrently(
        spark, *(partial(reconcile_table, table) for table in STAR_TABLES)
    )
    return write_table(
        create_local_dataframe(spark, results, RECONCILIATION_SCHEMA),
        f"{out_dir}/export/reconciliation.parquet",
    )


def merge_customer_dimension(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Insert a batch's new cards with the next surrogate keys, leaving existing customers unchanged."""
    batch, customers = read_tables(
        spark, data_dir, "feature_transactions", "dim_customer"
    )
    warehouse = Warehouse(spark, f"{output_dir(spark, out_dir, 'merge')}/warehouse")
    warehouse.create({"dim_customer": customers})
    return _with_is_new_flag(
        loading.extend_dimension(warehouse, star.CUSTOMERS, batch),
        customers,
        "customer_key",
    )


def merge_new_transactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    calendar: rules.Calendar = rules.CALENDAR,
) -> DataFrame:
    """Merge a batch of feature transactions into the warehouse, along with any new customers and merchants."""
    out_dir = output_dir(spark, out_dir, "merge")
    batch, initial_fact = read_tables(spark, data_dir, "feature_transactions", FACT)
    warehouse = loading.open_warehouse(spark, data_dir, out_dir, calendar)
    quarantine_path = loading.next_quarantine(spark, out_dir, "feature_transactions")
    metrics = loading.merge_transactions(warehouse, batch, quarantine_path, calendar)
    merged_fact = warehouse.read(FACT)
    warnings = constraints.check_keys(merged_fact, warehouse.dimensions())
    write_figures(
        spark, out_dir, "merge_new_transactions", {**metrics, "warnings": warnings}
    )
    return _with_is_new_flag(merged_fact, initial_fact, "transaction_key").select(
        "transaction_key",
        "customer_key",
        "merchant_key",
        "date_key",
        "trans_num",
        "amount_cad",
        "is_fraud",
        "is_new",
    )


def _with_is_new_flag(df: DataFrame, initial: DataFrame, key: str) -> DataFrame:
    """Add ``is_new``. Keys increase monotonically, so a row is new if its key exceeds the maximum in `initial`."""
    max_key = initial.agg(F.zeroifnull(F.max(key))).scalar()
    return df.withColumn("is_new", flag(F.col(key) > max_key))


def publish_predictions(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite only the model versions present in the score batch, and return all predictions."""
    out_dir = output_dir(spark, out_dir, "publish")
    scores = read_table(spark, data_dir, "score_batch")
    warehouse = Warehouse(spark, f"{out_dir}/warehouse")
    fact = (
        warehouse.read(FACT)
        if warehouse.has(FACT)
        else read_table(spark, data_dir, FACT)
    )
    has_predictions = has_table(spark, data_dir, PREDICTIONS)
    warehouse.create_predictions(
        read_table(spark, data_dir, PREDICTIONS) if has_predictions else None
    )
    quarantine_path = loading.next_quarantine(spark, out_dir, "score_batch")
    rows_per_version = publishing.publish_scores(
        warehouse, scores, fact, quarantine_path
    )
    write_figures(
        spark, out_dir, "publish_predictions", {"rows_per_version": rows_per_version}
    )
    return warehouse.predictions().select(
        "trans_num",
        "model_version",
        "is_fraud",
        "ml_fraud_prob",
        "ml_fraud_flag",
        "ml_risk_tier",
        "is_test_set",
    )
