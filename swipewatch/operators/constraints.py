"""Warehouse column types and constraints, implemented as checks because Parquet does not enforce them."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegralType, StructField, StructType

from swipewatch import schemas
from swipewatch.functions.literals import explode_labelled_rows
from swipewatch.functions.measures import sum_or_zero
from swipewatch.functions.numeric import flag
from swipewatch.functions.text import parse_flag


class ForeignKeyError(ValueError):
    """Raised when fact rows have no matching dimension row."""


@dataclass(frozen=True)
class Constraints:
    """A table's constraints beyond its column types. Columns are required unless listed as nullable."""

    unique: tuple[str, ...]
    max_length: Mapping[str, int]
    flags: tuple[str, ...] = ()
    nullable: tuple[str, ...] = ()
    ranges: Mapping[str, tuple[int, int]] = field(default_factory=dict)


# The unique columns, maximum string lengths, 0/1 flags and value ranges of each warehouse table.
CONSTRAINTS = {
    "dim_customer": Constraints(
        unique=("customer_key", "cc_num_masked"),
        max_length={
            "cc_num_masked": 64,
            "age_group": 10,
            "gender": 1,
            "province_code": 2,
            "city_ca": 60,
            "postal_code": 7,
            "account_type": 20,
        },
    ),
    "dim_merchant": Constraints(
        unique=("merchant_key", "merchant_ca"),
        max_length={
            "merchant_ca": 100,
            "category": 40,
            "province_code": 2,
            "city_ca": 60,
        },
        flags=("is_high_risk_category",),
    ),
    "dim_date": Constraints(
        unique=("date_key",),
        max_length={"month_name": 10, "day_name": 10},
        flags=("is_weekend", "is_holiday_ca"),
    ),
    "dim_alert_type": Constraints(
        unique=("alert_key", "fraud_type"),
        max_length={
            "fraud_type": 30,
            "fraud_label": 50,
            "severity": 10,
            "description": 200,
        },
    ),
    "fact_transaction": Constraints(
        unique=("transaction_key", "trans_num"),
        max_length={"trans_num": 50, "transaction_type": 20},
        flags=("is_fraud", "is_weekend"),
        nullable=("alert_key",),
        ranges={"transaction_hour": (0, 255)},
    ),
}

# Maps each fact table foreign key to its dimension. The key column has the same name in both tables.
FOREIGN_KEYS = {
    "customer_key": "dim_customer",
    "merchant_key": "dim_merchant",
    "date_key": "dim_date",
    "alert_key": "dim_alert_type",
}


class RowRule(NamedTuple):
    """A row-level constraint. `broken` is true for rows that violate it."""

    rule: str
    column: str
    broken: Column


def export_fields(table: str) -> list[StructField]:
    """Return the fields in an export of `table`: all except the load timestamp, which the warehouse sets."""
    return [column for column in schemas.TABLES[table] if column.name != "created_at"]


def export_schema(table: str) -> StructType:
    """Return a lenient read schema for an export, since other tools write flags as True and nullable keys as 1.0."""
    constraints = CONSTRAINTS[table]
    overrides = dict.fromkeys(constraints.flags, schemas.TEXT) | dict.fromkeys(
        constraints.nullable, schemas.DOUBLE
    )
    return schemas.schema_of(
        **{column.name: column.dataType for column in export_fields(table)} | overrides
    )


def typed_columns(table: str) -> dict[str, Column]:
    """Return expressions that cast each export column to its warehouse type, or null if the cast fails.

    Decimals round half up. Fractional values in integer columns become null.
    """
    cast_exprs = {}
    for column in export_fields(table):
        value = F.col(column.name)
        converted = value.try_cast(column.dataType)
        if column.name in CONSTRAINTS[table].flags:
            converted = parse_flag(value)
        elif isinstance(column.dataType, IntegralType):
            converted = F.when(converted == value, converted)
        cast_exprs[column.name] = converted
    return cast_exprs


def row_rules(table: str) -> list[RowRule]:
    """Return the not-null, length, range and flag rules for `table`, to be evaluated before casting."""
    constraints = CONSTRAINTS[table]
    fields = export_fields(table)
    required = [
        column.name for column in fields if column.name not in constraints.nullable
    ]
    decimal_types = {
        column.name: column.dataType
        for column in fields
        if isinstance(column.dataType, DecimalType)
    }
    return [
        *(RowRule("not_null", name, F.isnull(name)) for name in required),
        *(
            RowRule("length", name, F.length(name) > max_length)
            for name, max_length in constraints.max_length.items()
        ),
        *(
            RowRule("range", name, F.abs(name) >= _overflow_threshold(dtype))
            for name, dtype in decimal_types.items()
        ),
        *(
            RowRule("range", name, ~F.col(name).between(*bounds))
            for name, bounds in constraints.ranges.items()
        ),
        *(
            RowRule("flag", name, F.isnotnull(name) & parse_flag(F.col(name)).isNull())
            for name in constraints.flags
        ),
    ]


def _overflow_threshold(dtype: DecimalType) -> float:
    """Return the smallest magnitude that overflows `dtype` when rounded half up, e.g. 999.995 for decimal(5, 2)."""
    return float(f"{'9' * (dtype.precision - dtype.scale)}.{'9' * dtype.scale}5")


def audit_constraints(df: DataFrame, table: str) -> DataFrame:
    """Count the violations in `df` for each rule and column of `table`."""
    schemas.require_columns(df, export_schema(table).names, f"the delivery for {table}")

    def audit_row(rule: str, column: str, violations: Column) -> Column:
        return F.struct(
            F.lit(rule).alias("rule"),
            F.lit(column).alias("column_name"),
            violations.alias("violations"),
        )

    # Aggregate separately so that only the unique columns are shuffled for the distinct counts.
    row_checks = [
        audit_row(rule, column, F.count_if(is_violated))
        for rule, column, is_violated in row_rules(table)
    ]
    unique_checks = [
        audit_row("unique", col, F.count(col) - F.count_distinct(col))
        for col in CONSTRAINTS[table].unique
    ]
    return df.select(F.inline(F.array(*row_checks))).unionByName(
        df.select(F.inline(F.array(*unique_checks)))
    )


def audit_foreign_keys(
    fact: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the null count, orphan count and validity flag for each foreign key.

    A single scan counts rows per key value, so only distinct values are joined to the dimensions.
    """
    cast_exprs = typed_columns("fact_transaction")
    key_exprs = {
        key: {"value": cast_exprs[key].cast("long"), "is_null": F.col(key).isNull()}
        for key in FOREIGN_KEYS
    }
    key_counts = (
        fact.select(explode_labelled_rows("key_column", key_exprs))
        .groupBy("key_column", "value", "is_null")
        .count()
    )
    dimension_keys = (
        dimensions[table].select(
            F.lit(key).alias("key_column"), F.col(key).cast("long").alias("value")
        )
        for key, table in FOREIGN_KEYS.items()
    )
    unmatched = key_counts.join(
        reduce(DataFrame.unionByName, dimension_keys),
        ["key_column", "value"],
        "left_anti",
    )

    def count_rows_where(condition: Column, key: str) -> Column:
        return sum_or_zero(
            F.when(condition & (F.col("key_column") == key), F.col("count")), "bigint"
        )

    is_null = F.col("is_null")
    counts = {
        key: {
            "null_count": count_rows_where(is_null, key),
            "orphan_count": count_rows_where(~is_null, key),
        }
        for key in FOREIGN_KEYS
    }
    is_nullable = F.col("key_column").isin(*CONSTRAINTS["fact_transaction"].nullable)
    is_valid = (F.col("orphan_count") == 0) & (is_nullable | (F.col("null_count") == 0))
    return unmatched.select(explode_labelled_rows("key_column", counts)).withColumn(
        "is_valid", flag(is_valid)
    )


def check_keys(
    fact: DataFrame, dimensions: Mapping[str, DataFrame], strict: bool = False
) -> list[str]:
    """Return a warning for each invalid foreign key. If `strict`, raise `ForeignKeyError` instead of warning."""
    warnings = [
        f"{result.key_column} has {result.null_count} null and {result.orphan_count} orphan rows"
        for result in audit_foreign_keys(fact, dimensions).collect()
        if not result.is_valid
    ]
    if strict and warnings:
        raise ForeignKeyError("; ".join(warnings))
    return warnings
