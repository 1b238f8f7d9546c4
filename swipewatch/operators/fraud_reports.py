"""Fraud reports over the star schema.

Facts are pre-aggregated by foreign key before dimension joins. A join therefore processes one row per
customer regardless of transaction volume, and Spark broadcasts whichever side is small at runtime.
Windows run only over small aggregates, such as hours of the day, alert types or calendar days.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swipewatch import rules
from swipewatch.functions import dates
from swipewatch.functions.measures import (
    ADDITIVE_TYPES,
    MONEY,
    additive_measures,
    derived_measures,
    is_fraud,
    summed_measures,
)
from swipewatch.functions.numeric import decimal_percent, ratio
from swipewatch.operators.star import build_alert_type_dimension, date_dimension
from swipewatch.sources.tables import MONTH_COLUMN

HEADLINE = ("total_transactions", "fraud_count", "fraud_loss_cad", "fraud_rate_pct")


def _aggregate_measures(fact: DataFrame, *keys: str) -> DataFrame:
    return fact.groupBy(*keys).agg(*additive_measures())


def _aggregate_by_attributes(
    fact: DataFrame, dimension: DataFrame, join_key: str, *attributes: str
) -> DataFrame:
    joined = _aggregate_measures(fact, join_key).join(dimension, join_key)
    return (
        joined.groupBy(*attributes)
        .agg(*summed_measures())
        .withColumns(derived_measures())
    )


def _calendar_days(fact: DataFrame, calendar: rules.Calendar) -> DataFrame:
    return date_dimension(fact.sparkSession, calendar)


def _share_of_fraud() -> Column:
    global_window = Window.partitionBy()
    return decimal_percent(
        F.col("fraud_count"), F.sum("fraud_count").over(global_window)
    ).alias("pct_of_all_fraud")


def kpis(fact: DataFrame) -> DataFrame:
    """Return one row of KPIs for the entire fact table."""
    totals = _aggregate_measures(fact).withColumns(derived_measures())
    return totals.select(*HEADLINE, "total_amount_cad", "avg_fraud_score")


def by_customer_attribute(
    fact: DataFrame, customers: DataFrame, attribute: str
) -> DataFrame:
    """Return fraud count, loss and rate for each value of a customer attribute, highest fraud count first."""
    report = _aggregate_by_attributes(fact, customers, "customer_key", attribute)
    return report.select(attribute, *HEADLINE).orderBy(F.desc("fraud_count"), attribute)


def province_summary(
    fact: DataFrame, customers: DataFrame, start: date, end: date
) -> DataFrame:
    """Return fraud measures by province from `start` to `end` inclusive, with the unrounded mean fraud score."""
    # The range filter is pushed down to the scan; the semi join then drops keys that are not valid dates.
    date_key_bounds = [F.lit(dates.date_key_of(day)) for day in (start, end)]
    in_range = fact.filter(F.col("date_key").between(*date_key_bounds))
    if MONTH_COLUMN in fact.columns:
        in_range = in_range.filter(
            F.col(MONTH_COLUMN).between(*map(dates.month_key, date_key_bounds))
        )
    in_range = in_range.join(
        F.broadcast(_calendar_days(fact, rules.Calendar(start, end))),
        "date_key",
        "left_semi",
    )
    return _aggregate_by_attributes(
        in_range, customers, "customer_key", "province_code"
    ).select(
        F.lit(start).alias("start_date"),
        F.lit(end).alias("end_date"),
        "province_code",
        *HEADLINE,
        ratio(F.col("fraud_score_sum"), F.col("fraud_count")).alias("avg_fraud_score"),
    )


def by_hour(fact: DataFrame) -> DataFrame:
    """Return fraud count, rate and share of all fraud for each hour of the day."""
    hourly = _aggregate_measures(fact, "transaction_hour").withColumns(
        derived_measures()
    )
    return hourly.select(
        "transaction_hour",
        "total_transactions",
        "fraud_count",
        "fraud_rate_pct",
        _share_of_fraud(),
    ).orderBy("transaction_hour")


def by_category(fact: DataFrame, merchants: DataFrame) -> DataFrame:
    """Return fraud measures by the merchant dimension's category, highest fraud rate first."""
    report = _aggregate_by_attributes(fact, merchants, "merchant_key", "category")
    return report.select("category", *HEADLINE, "avg_fraud_score").orderBy(
        F.desc("fraud_rate_pct"), "category"
    )


def by_month(fact: DataFrame, calendar: rules.Calendar = rules.CALENDAR) -> DataFrame:
    """Return fraud count, loss and rate for each calendar month with transactions, in chronological order."""
    month_keys = ("year", "month_num", "month_name")
    report = _aggregate_by_attributes(
        fact, F.broadcast(_calendar_days(fact, calendar)), "date_key", *month_keys
    )
    return report.select(*month_keys, *HEADLINE).orderBy("year", "month_num")


def by_alert_type(fact: DataFrame) -> DataFrame:
    """Return fraud count, loss and share of all fraud for each alert type."""
    alert_types = F.broadcast(build_alert_type_dimension(fact.sparkSession))
    return (
        _aggregate_measures(fact.filter(is_fraud()), "alert_key")
        .join(alert_types, "alert_key")
        .select(
            "alert_key",
            "fraud_label",
            "severity",
            "fraud_count",
            "fraud_loss_cad",
            _share_of_fraud(),
        )
        .orderBy("alert_key")
    )


def high_risk_customers(fact: DataFrame, customers: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` customers by fraud count, then by loss."""
    customers_with_fraud = _aggregate_measures(fact, "customer_key").filter(
        F.col("fraud_count") > 0
    )
    return (
        customers_with_fraud.join(customers, "customer_key")
        .orderBy(F.desc("fraud_count"), F.desc("fraud_loss_cad"), "cc_num_masked")
        .limit(top_n)
        .select(
            *(
                "cc_num_masked",
                "age_group",
                "province_code",
                "total_transactions",
                "fraud_count",
            ),
            F.col("fraud_loss_cad").alias("total_fraud_loss_cad"),
            derived_measures()["avg_fraud_score"].alias("avg_fraud_score"),
        )
    )


def top_cities(fact: DataFrame, customers: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` customer cities by fraud count, then by loss. Cities are keyed by province and name."""
    city_keys = ("province_code", "city_ca")
    order_by = (F.desc("fraud_count"), F.desc("fraud_loss_cad"), *city_keys)
    report = (
        _aggregate_by_attributes(
            fact.filter(is_fraud()), customers, "customer_key", *city_keys
        )
        .orderBy(*order_by)
        .limit(top_n)
    )
    rank = F.row_number().over(Window.orderBy(*order_by))
    return report.select(
        rank.alias("city_rank"), *city_keys, "fraud_count", "fraud_loss_cad"
    )


def day_hour_heatmap(
    fact: DataFrame, calendar: rules.Calendar = rules.CALENDAR
) -> DataFrame:
    """Return fraud count and rate for all 168 hours of the week, including hours with no transactions."""
    cell_keys = ["day_of_week", "transaction_hour"]
    hourly = _aggregate_measures(fact, "date_key", "transaction_hour").join(
        F.broadcast(_calendar_days(fact, calendar)), "date_key"
    )
    hour_of_week = F.col("id").cast("int")
    week_grid = fact.sparkSession.range(7 * 24, numPartitions=1).select(
        (F.floor(hour_of_week / 24) + 1).cast("int").alias("day_of_week"),
        (hour_of_week % 24).alias("transaction_hour"),
    )
    return (
        week_grid.join(
            hourly.groupBy(*cell_keys).agg(*summed_measures()), cell_keys, "left"
        )
        .fillna(0, list(ADDITIVE_TYPES))
        .withColumns(
            {"day_name": dates.day_name(F.col("day_of_week")), **derived_measures()}
        )
        .select(
            "day_of_week",
            "day_name",
            "transaction_hour",
            "total_transactions",
            "fraud_count",
            "fraud_rate_pct",
        )
        .orderBy(*cell_keys)
    )


def rolling_30_days(
    fact: DataFrame, calendar: rules.Calendar = rules.CALENDAR
) -> DataFrame:
    """Return each calendar day's fraud measures and their trailing 30-day totals, including that day."""
    daily = _calendar_days(fact, calendar).join(
        _aggregate_measures(fact, "date_key"), "date_key", "left"
    )
    trailing_window = Window.orderBy("full_date").rowsBetween(-29, Window.currentRow)
    trend = daily.fillna(0, list(ADDITIVE_TYPES)).select(
        *("full_date", "total_transactions", "fraud_count", "fraud_loss_cad"),
        F.sum("total_transactions").over(trailing_window).alias("transactions_30d"),
        F.sum("fraud_count").over(trailing_window).alias("fraud_count_30d"),
        F.sum("fraud_loss_cad")
        .over(trailing_window)
        .cast(MONEY)
        .alias("fraud_loss_30d_cad"),
    )
    fraud_rate = decimal_percent(F.col("fraud_count_30d"), F.col("transactions_30d"))
    return trend.withColumn("fraud_rate_30d_pct", fraud_rate).orderBy("full_date")
