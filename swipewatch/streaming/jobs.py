"""Streaming jobs. Each writes its table and checkpoint to ``out_dir`` and returns the stored table.

When restarted with the same ``out_dir``, a job processes only new files. No job uses a watermark,
because transactions can arrive weeks late and must still be counted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch import rules, schemas
from swipewatch.functions.measures import (
    ADDITIVE_TYPES,
    additive_measures,
    derived_measures,
    is_fraud,
    summed_measures,
)
from swipewatch.functions.risk import model_decision, to_cad
from swipewatch.functions.substitutes import card_hash
from swipewatch.ml.models import load_deployed_model
from swipewatch.operators import loading, star
from swipewatch.operators.card_baselines import card_profiles
from swipewatch.operators.cleaning import first_per_key, normalise
from swipewatch.operators.constraints import typed_columns
from swipewatch.operators.fraud_reports import HEADLINE
from swipewatch.operators.lookups import lookup_join
from swipewatch.sources import feed, files
from swipewatch.sources.card_secret import read_card_secret
from swipewatch.sources.reports import write_figures
from swipewatch.sources.tables import read_table, create_local_dataframe
from swipewatch.sources.warehouse import FACT
from swipewatch.sources.workspace import output_dir
from swipewatch.streaming.merged_table import MergedTable
from swipewatch.streaming.runner import TriggerConfig, read_stream, run_stream


def stream_feed_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pacing: TriggerConfig = TriggerConfig(),
    csv_files: str | None = None,
) -> DataFrame:
    """Accept or quarantine incoming CSV records, and maintain daily counts of the accepted ones.

    Records are read from the ``feed_lines`` table, or from the files in `data_dir` that match the
    glob pattern `csv_files`.
    """
    out_dir = output_dir(spark, out_dir, "feed-stream")
    daily_counts_table = MergedTable(
        f"{out_dir}/daily_intake",
        schemas.schema_of(
            transaction_date=schemas.DATE,
            records=schemas.LONG,
            fraud_count=schemas.LONG,
        ),
        lambda df: df.groupBy("transaction_date").agg(
            F.sum("records").alias("records"), F.sum("fraud_count").alias("fraud_count")
        ),
    )

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        path = f"{out_dir}/streamed_intake/batch={batch_id}"
        feed.write_intake(batch_df, path)
        by_date = feed.read_accepted(spark, path).groupBy(
            F.to_date("trans_date_trans_time").alias("transaction_date")
        )
        daily_counts_table.merge(
            by_date.agg(
                F.count("*").alias("records"),
                F.count_if(is_fraud()).alias("fraud_count"),
            ),
            batch_id,
        )

    if csv_files:
        reader = spark.readStream.option("maxFilesPerTrigger", pacing.files_per_batch)
        stream_df = feed.to_feed_lines(reader.text(f"{data_dir}/{csv_files}"))
    else:
        stream_df = read_stream(spark, data_dir, "feed_lines", pacing)
    run_stream(
        stream_df.writeStream.foreachBatch(ingest_batch),
        f"{out_dir}/checkpoints/feed",
        pacing,
    )
    return daily_counts_table.read(spark)


def stream_deduplicated_transactions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pacing: TriggerConfig = TriggerConfig(),
    rate: float = rules.USD_TO_CAD,
    card_secret_file: str | None = None,
) -> DataFrame:
    """Mask card numbers and deduplicate transactions, keeping the lowest ``src_row`` even if it arrives late."""
    out_dir = output_dir(spark, out_dir, "transaction-stream")
    masked_df = normalise(
        read_stream(spark, data_dir, "raw_transactions", pacing)
    ).select(
        *("trans_num", "src_row", "trans_date_trans_time"),
        card_hash(F.col("cc_num"), read_card_secret(spark, card_secret_file)).alias(
            "cc_num_masked"
        ),
        "category",
        to_cad(F.col("amt"), rate).alias("amount_cad"),
        "is_fraud",
    )
    table = MergedTable(
        f"{out_dir}/first_transactions",
        masked_df.schema,
        lambda df: first_per_key(df, "trans_num", "src_row"),
    )
    run_stream(
        masked_df.writeStream.foreachBatch(table.merge),
        f"{out_dir}/checkpoints/first_transactions",
        pacing,
    )
    return table.read(spark)


def stream_star_load(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pacing: TriggerConfig = TriggerConfig(),
    calendar: rules.Calendar = rules.CALENDAR,
) -> DataFrame:
    """Incrementally merge ``feature_transactions`` into the warehouse, adding new customers and merchants.

    To minimise rejections, an overlong ``trans_num`` is stored in full, and a z-score that overflows the fact column
    is clipped to ``rules.ZSCORE_LIMIT``. Each micro-batch reports its appended, rejected and clipped row counts.
    """
    out_dir = output_dir(spark, out_dir, "star-stream")
    warehouse = loading.open_warehouse(spark, data_dir, out_dir, calendar)

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        zscore = F.col("amount_zscore")
        quarantine_path = f"{out_dir}/quarantine/star_stream/batch={batch_id}"
        is_overflow = zscore.isNotNull() & typed_columns(FACT)["amount_zscore"].isNull()
        clipped_zscore = F.when(
            is_overflow, F.signum(zscore) * rules.ZSCORE_LIMIT
        ).otherwise(zscore)
        clipped_df = batch_df.withColumn("amount_zscore", clipped_zscore)
        metrics = loading.merge_transactions(
            warehouse, clipped_df, quarantine_path, calendar, ["length:trans_num"]
        )
        metrics["zscores_clipped"] = batch_df.filter(is_overflow).count()
        write_figures(spark, out_dir, f"stream_star_load/batch={batch_id}", metrics)

    stream_df = read_stream(spark, data_dir, "feature_transactions", pacing)
    run_stream(
        stream_df.writeStream.foreachBatch(load_batch),
        f"{out_dir}/checkpoints/star",
        pacing,
    )
    fact_df = warehouse.read(FACT)
    for dimension in (star.CUSTOMERS, star.MERCHANTS):
        dimension_df = warehouse.read(dimension.table).select(
            dimension.key, dimension.member
        )
        fact_df = lookup_join(fact_df, dimension_df, dimension.key, "transaction_key")
    return fact_df.select(
        *(
            "trans_num",
            "transaction_key",
            "customer_key",
            "merchant_key",
            "cc_num_masked",
            "merchant_ca",
        ),
        *("date_key", "amount_cad", "is_fraud"),
    )


def stream_daily_province_fraud(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pacing: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Incrementally aggregate fraud count, loss and rate by day and province."""
    out_dir = output_dir(spark, out_dir, "province-stream")
    grain = ("date_key", "province_code")
    summary_table = MergedTable(
        f"{out_dir}/daily_province_fraud",
        schemas.schema_of(
            date_key=schemas.INT, province_code=schemas.TEXT, **ADDITIVE_TYPES
        ),
        lambda df: df.groupBy(*grain).agg(*summed_measures()),
    )

    def aggregate_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Re-read the dimension for each micro-batch to pick up customers added since the stream started.
        provinces_df = read_table(spark, data_dir, "dim_customer").select(
            "customer_key", "province_code"
        )
        customer_totals_df = batch_df.groupBy("date_key", "customer_key").agg(
            *additive_measures()
        )
        summary_table.merge(
            customer_totals_df.join(provinces_df, "customer_key"), batch_id
        )

    stream_df = read_stream(spark, data_dir, FACT, pacing)
    run_stream(
        stream_df.writeStream.foreachBatch(aggregate_batch),
        f"{out_dir}/checkpoints/daily_province_fraud",
        pacing,
    )
    return (
        summary_table.read(spark)
        .withColumns(derived_measures())
        .select(*grain, *HEADLINE)
    )


def stream_card_profiles(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pacing: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain each card's spending baseline and the z-score of its latest transaction.

    The state store holds a few numbers per card, and each micro-batch writes only the cards it updated.
    """
    out_dir = output_dir(spark, out_dir, "profile-stream")
    profiles_df = card_profiles(
        read_stream(spark, data_dir, "localised_transactions", pacing)
    )
    # A card's transaction count only increases, so its latest profile has the highest count.
    table = MergedTable(
        f"{out_dir}/card_profiles",
        profiles_df.schema,
        lambda df: first_per_key(df, "cc_num_masked", -F.col("transactions")),
    )
    writer = profiles_df.writeStream.outputMode("update").foreachBatch(table.merge)
    run_stream(writer, f"{out_dir}/checkpoints/card_profiles", pacing)
    return table.read(spark)


def stream_model_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pacing: TriggerConfig = TriggerConfig(),
    threshold: float = rules.DECISION_THRESHOLD,
    model_dir: str | None = None,
) -> DataFrame:
    """Score incoming transactions and write an alert for each one flagged as fraud.

    The model is loaded from the ``model_trees`` table, or from a training job's output in `model_dir`.
    """
    out_dir = output_dir(spark, out_dir, "alert-stream")
    model = load_deployed_model(spark, data_dir, model_dir)
    alerts_df = (
        model.with_probability(
            read_stream(spark, data_dir, "feature_transactions", pacing)
        )
        .withColumns(
            {
                "ml_fraud_prob": F.col("fraud_prob"),
                **model_decision(F.col("fraud_prob"), threshold),
            }
        )
        .filter(F.col("ml_fraud_flag") == 1)
        .select(
            "trans_num",
            "trans_date_trans_time",
            "cc_num_masked",
            "amount_cad",
            "ml_fraud_prob",
            "ml_risk_tier",
        )
    )
    # The file sink logs which files each batch committed, and readers see only those.
    path = f"{out_dir}/alerts"
    run_stream(
        alerts_df.writeStream.format("parquet").option("path", path),
        f"{out_dir}/checkpoints/alerts",
        pacing,
    )
    if not files.exists(spark, path):
        return create_local_dataframe(spark, [], alerts_df.schema)
    return spark.read.schema(alerts_df.schema).parquet(path)
