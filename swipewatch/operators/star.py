"""The star schema: four dimension tables and the fact table that references them."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swipewatch import rules, schemas
from swipewatch.functions import dates, risk
from swipewatch.functions.numeric import flag
from swipewatch.operators.cleaning import first_per_key
from swipewatch.operators.lookups import (
    broadcast_if_small,
    lookup_join,
    bloom_prefilter,
)
from swipewatch.operators.ordering import RowOrder, number_rows
from swipewatch.sources.tables import MONTH_COLUMN, create_local_dataframe
from swipewatch.sources.workspace import checkpoint_dataframe

FACT_COLUMNS = schemas.FACT_STAGING.names


@dataclass(frozen=True)
class Dimension:
    """A dimension that takes each member's attributes from that member's first transaction."""

    table: str
    key: str
    member: str
    attributes: tuple[str, ...]
    derived: Callable[[], Mapping[str, Column]]

    def build(self, transactions: DataFrame) -> DataFrame:
        """Build one row per member, with surrogate keys from 1 in order of first appearance."""
        return self._keyed(self._first_rows(transactions), first_key=1)

    def additions(
        self, transactions: DataFrame, dimension_df: DataFrame, first_key: int
    ) -> DataFrame:
        """Build rows for members missing from `dimension_df`, with surrogate keys from `first_key`."""
        new_members = self._first_rows(transactions).join(
            dimension_df, self.member, "left_anti"
        )
        return self._keyed(new_members, first_key)

    def resolve(self, transactions: DataFrame, dimension_df: DataFrame) -> DataFrame:
        """Add the member's surrogate key to each transaction; null if the member is missing from `dimension_df`."""
        return lookup_join(
            transactions,
            dimension_df.select(self.member, self.key),
            self.member,
            "transaction_id",
        )

    def _first_rows(self, transactions: DataFrame) -> DataFrame:
        columns = [self.member, "transaction_id", *self.attributes]
        schemas.require_columns(transactions, columns, f"the input of {self.table}")
        projected_df = transactions.select(*columns)
        # Deduplicating whole rows requires a sort, so prune the candidates first with a hash aggregate over the IDs.
        first_ids = projected_df.groupBy(self.member).agg(
            F.min("transaction_id").alias("transaction_id")
        )
        return first_per_key(
            bloom_prefilter(projected_df, first_ids, "transaction_id"),
            self.member,
            "transaction_id",
        )

    def _keyed(self, members: DataFrame, first_key: int) -> DataFrame:
        numbered_df = number_rows(
            checkpoint_dataframe(members), ["transaction_id"], self.key, first_key
        )
        return numbered_df.withColumns(dict(self.derived())).select(
            *schemas.TABLES[self.table].names
        )


CUSTOMERS = Dimension(
    table="dim_customer",
    key="customer_key",
    member="cc_num_masked",
    attributes=("age_group", "gender", "province_code", "city_ca", "postal_code"),
    derived=lambda: {"account_type": F.lit(rules.ACCOUNT_TYPE)},
)
MERCHANTS = Dimension(
    table="dim_merchant",
    key="merchant_key",
    member="merchant_ca",
    attributes=("category", "province_code", "city_ca"),
    derived=lambda: {
        "is_high_risk_category": flag(F.col("category").isin(*rules.ONLINE_CATEGORIES))
    },
)


def get_next_key(existing_df: DataFrame, key: str) -> int:
    """Return the highest surrogate key plus one, or 1 for an empty table."""
    return (existing_df.agg(F.max(key)).first()[0] or 0) + 1


def date_dimension(
    spark: SparkSession, calendar: rules.Calendar = rules.CALENDAR
) -> DataFrame:
    """Build the date dimension, with one row per day. Its size depends only on `calendar`, not on the data."""
    days = spark.range((calendar.end - calendar.start).days + 1, numPartitions=1)
    day = F.col("full_date")
    holidays = [month * 100 + day_of_month for month, day_of_month in calendar.holidays]
    return days.select(
        F.date_add(F.lit(calendar.start), days.id.cast("int")).alias("full_date")
    ).select(
        dates.date_key(day).alias("date_key"),
        day,
        F.year(day).alias("year"),
        F.quarter(day).alias("quarter"),
        F.month(day).alias("month_num"),
        dates.month_name(F.month(day)).alias("month_name"),
        F.weekofyear(day).alias("week_of_year"),
        dates.day_of_week(day).alias("day_of_week"),
        dates.day_name(dates.day_of_week(day)).alias("day_name"),
        dates.is_weekend(day).alias("is_weekend"),
        flag((dates.date_key(day) % 10_000).isin(holidays)).alias("is_holiday_ca"),
    )


def build_alert_type_dimension(
    spark: SparkSession, alerts: tuple[rules.AlertType, ...] = rules.ALERT_TYPES
) -> DataFrame:
    """Build the alert type dimension, rejecting duplicate keys or fraud types because they would fan out fact rows."""
    for field in ("alert_key", "fraud_type"):
        if len({getattr(alert, field) for alert in alerts}) < len(alerts):
            raise ValueError(f"two alert types have the same {field}")
    return create_local_dataframe(spark, alerts, schemas.DIM_ALERT_TYPE)


def build_dimensions(
    customers: DataFrame,
    merchants: DataFrame,
    calendar: rules.Calendar = rules.CALENDAR,
) -> dict[str, DataFrame]:
    """Return all four dimensions by table name, generating the date and alert type dimensions from the rules."""
    return {
        "dim_customer": customers,
        "dim_merchant": merchants,
        "dim_date": date_dimension(customers.sparkSession, calendar),
        "dim_alert_type": build_alert_type_dimension(customers.sparkSession),
    }


def with_fact_attributes(transactions: DataFrame) -> DataFrame:
    """Add the fact columns that need no lookup: date key, alert key and transaction type."""
    return transactions.withColumns(
        {
            "date_key": dates.date_key(F.col("trans_date_trans_time")),
            "alert_key": risk.alert_key(F.col("is_fraud"), F.col("fraud_type")),
            "transaction_type": risk.transaction_type(F.col("category")),
        }
    )


def file_order(transactions: DataFrame) -> RowOrder:
    """Compute the row order used to assign fact keys to materialised `transactions`."""
    return RowOrder.of(transactions, ["transaction_id"])


def build_keyed_facts(
    transactions: DataFrame,
    row_order: RowOrder,
    customers: DataFrame,
    merchants: DataFrame,
    first_key: int = 1,
) -> DataFrame:
    """Build fact rows from `with_fact_attributes` output, assigning surrogate keys in `file_order`.

    Row numbering runs last, which leaves the facts clustered by arrival order and therefore largely by date.
    """
    resolved_df = CUSTOMERS.resolve(
        MERCHANTS.resolve(transactions, merchants), customers
    )
    return row_order.number(resolved_df, "transaction_key", first_key).select(
        *FACT_COLUMNS
    )


def join_dimensions(
    fact: DataFrame,
    customers: DataFrame,
    merchants: DataFrame,
    calendar: rules.Calendar = rules.CALENDAR,
    to_filter: bool = False,
) -> DataFrame:
    """Join the facts within `calendar` to their customer, merchant, date and optional alert type.

    Province and city come from the customer dimension. Set `to_filter` when the result will be filtered, to skip
    sampling the whole fact table for hot keys; adaptive query execution handles any skew left after the filter.
    """
    spark, joined_df = fact.sparkSession, fact
    customers = customers.select(
        "customer_key", "age_group", "province_code", "city_ca"
    )
    merchants = merchants.select("merchant_key", "merchant_ca", "category")
    for dimension_df, key in ((customers, "customer_key"), (merchants, "merchant_key")):
        if to_filter:
            joined_df = joined_df.join(broadcast_if_small(dimension_df), key)
        else:
            joined_df = lookup_join(
                joined_df, dimension_df, key, "transaction_key", "inner"
            )
    dim_date = (
        date_dimension(spark, calendar)
        .drop("is_weekend")
        .withColumn(MONTH_COLUMN, dates.month_key(F.col("date_key")))
    )
    # Joining on the month as well lets date filters prune partitions when the fact table is partitioned by month.
    with_dates_df = joined_df.join(
        F.broadcast(dim_date),
        [name for name in ("date_key", MONTH_COLUMN) if name in fact.columns],
    ).drop(MONTH_COLUMN)
    return with_dates_df.join(
        F.broadcast(build_alert_type_dimension(spark)), "alert_key", "left"
    )


def select_transaction_detail(joined_df: DataFrame) -> DataFrame:
    """Select the analyst-facing columns from `join_dimensions` output."""
    return joined_df.select(
        "trans_num",
        "age_group",
        F.col("province_code").alias("customer_province"),
        *(
            "merchant_ca",
            "category",
            "full_date",
            "fraud_label",
            "amount_cad",
            "is_fraud",
            "fraud_score",
        ),
    )
