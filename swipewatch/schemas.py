"""Table schemas and schema validation for job inputs."""

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, TIME = DateType(), TimestampNTZType()


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def schema_of(**columns: DataType) -> StructType:
    """Build a schema with the given nullable columns, in order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _get_column_types(
    schema: StructType, without: str | None = None
) -> dict[str, DataType]:
    return {field.name: field.dataType for field in schema if field.name != without}


FEED_LINES = schema_of(file_name=TEXT, line_no=LONG, line_text=TEXT)

RAW_TRANSACTIONS = schema_of(
    src_row=LONG,
    trans_date_trans_time=TIME,
    cc_num=TEXT,
    merchant=TEXT,
    category=TEXT,
    amt=DOUBLE,
    first=TEXT,
    last=TEXT,
    gender=TEXT,
    street=TEXT,
    city=TEXT,
    state=TEXT,
    zip=TEXT,
    lat=DOUBLE,
    long=DOUBLE,
    city_pop=LONG,
    job=TEXT,
    dob=TEXT,
    trans_num=TEXT,
    unix_time=LONG,
    merch_lat=DOUBLE,
    merch_long=DOUBLE,
    is_fraud=INT,
)

MERCHANT_POOL = schema_of(category=TEXT, merchant_ca=TEXT)

LOCALISED_TRANSACTIONS = schema_of(
    transaction_id=LONG,
    trans_date_trans_time=TIME,
    category=TEXT,
    gender=TEXT,
    dob=TEXT,
    trans_num=TEXT,
    is_fraud=INT,
    province_code=TEXT,
    city_tier=TEXT,
    city_ca=TEXT,
    postal_code=TEXT,
    lat=DOUBLE,
    long=DOUBLE,
    merch_lat=DOUBLE,
    merch_long=DOUBLE,
    dist_km=DOUBLE,
    amount_cad=DOUBLE,
    merchant_ca=TEXT,
    cc_num_masked=TEXT,
    transaction_hour=INT,
    transaction_day=TEXT,
    transaction_month=TEXT,
    is_weekend=INT,
    time_of_day=TEXT,
    is_amount_outlier=INT,
    amount_bin=TEXT,
)

FEATURE_TRANSACTIONS = schema_of(
    **_get_column_types(LOCALISED_TRANSACTIONS, without="dob"),
    age_group=TEXT,
    amount_zscore=DOUBLE,
    fraud_type=TEXT,
    fraud_score=DOUBLE,
    risk_tier=TEXT,
)

DIM_CUSTOMER = schema_of(
    customer_key=LONG,
    cc_num_masked=TEXT,
    age_group=TEXT,
    gender=TEXT,
    province_code=TEXT,
    city_ca=TEXT,
    postal_code=TEXT,
    account_type=TEXT,
)

DIM_MERCHANT = schema_of(
    merchant_key=LONG,
    merchant_ca=TEXT,
    category=TEXT,
    province_code=TEXT,
    city_ca=TEXT,
    is_high_risk_category=INT,
)

DIM_DATE = schema_of(
    date_key=INT,
    full_date=DATE,
    year=INT,
    quarter=INT,
    month_num=INT,
    month_name=TEXT,
    week_of_year=INT,
    day_of_week=INT,
    day_name=TEXT,
    is_weekend=INT,
    is_holiday_ca=INT,
)

DIM_ALERT_TYPE = schema_of(
    alert_key=INT, fraud_type=TEXT, fraud_label=TEXT, severity=TEXT, description=TEXT
)

FACT_TRANSACTION = schema_of(
    transaction_key=LONG,
    customer_key=LONG,
    merchant_key=LONG,
    date_key=INT,
    alert_key=INT,
    trans_num=TEXT,
    amount_cad=DecimalType(10, 2),
    is_fraud=INT,
    fraud_score=DecimalType(5, 2),
    transaction_type=TEXT,
    transaction_hour=INT,
    is_weekend=INT,
    amount_zscore=DecimalType(8, 4),
    risk_tier=TEXT,
    created_at=TIME,
)

# Fact staging schema, before casting: flags are strings and all fractional values are doubles.
FACT_STAGING = schema_of(
    **_get_column_types(FACT_TRANSACTION, without="created_at")
    | dict.fromkeys(("alert_key", "amount_cad", "fraud_score", "amount_zscore"), DOUBLE)
    | dict.fromkeys(("is_fraud", "is_weekend"), TEXT)
)

ML_PREDICTIONS = schema_of(
    prediction_id=LONG,
    trans_num=TEXT,
    is_fraud=INT,
    ml_fraud_prob=DecimalType(8, 6),
    ml_fraud_flag=INT,
    ml_risk_tier=TEXT,
    model_version=TEXT,
    is_test_set=INT,
    scored_at=TIME,
)

SCORE_BATCH = schema_of(
    trans_num=TEXT, model_version=TEXT, fraud_prob=DOUBLE, is_fraud=INT, is_test_set=INT
)

MODEL_TREES = schema_of(
    node_id=LONG,
    tree_no=INT,
    node_depth=INT,
    feature=TEXT,
    threshold=DOUBLE,
    left_values=ArrayType(TEXT),
    left_id=LONG,
    right_id=LONG,
    leaf_value=DOUBLE,
    cover=DOUBLE,
)

TABLES = {
    "feed_lines": FEED_LINES,
    "raw_transactions": RAW_TRANSACTIONS,
    "merchant_pool": MERCHANT_POOL,
    "localised_transactions": LOCALISED_TRANSACTIONS,
    "feature_transactions": FEATURE_TRANSACTIONS,
    "dim_customer": DIM_CUSTOMER,
    "dim_merchant": DIM_MERCHANT,
    "dim_date": DIM_DATE,
    "dim_alert_type": DIM_ALERT_TYPE,
    "fact_transaction": FACT_TRANSACTION,
    "fact_staging": FACT_STAGING,
    "ml_predictions": ML_PREDICTIONS,
    "score_batch": SCORE_BATCH,
    "model_trees": MODEL_TREES,
}


def require_columns(df: DataFrame, columns: Iterable[str], source_name: str) -> None:
    """Raise a `SchemaError` listing any of `columns` that are missing from `df`."""
    present = set(df.columns)
    missing = [name for name in columns if name not in present]
    if missing:
        raise SchemaError(
            f"{source_name} lacks required column(s): {', '.join(missing)}"
        )


def conform_to_schema(df: DataFrame, schema: StructType, source_name: str) -> DataFrame:
    """Return `df` with exactly the columns and types of `schema`, or raise `SchemaError` if it is incompatible."""
    require_columns(df, schema.names, source_name)
    if df.schema.simpleString() == schema.simpleString():
        return df
    try:
        return df.to(schema)
    except AnalysisException as error:
        raise SchemaError(
            f"{source_name} does not match its declared schema: {error}"
        ) from error
