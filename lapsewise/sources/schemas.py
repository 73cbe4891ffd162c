"""Declared schemas of the input tables. Dates are ``yyyyMMdd`` integers, as in the source data."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Songs played to under 25%, 25-50%, 50-75%, 75-98.5% and over 98.5% of their length.
PLAY_BANDS = ("num_25", "num_50", "num_75", "num_985", "num_100")
COUNTERS = (*PLAY_BANDS, "num_unq")
METRICS = (*COUNTERS, "total_secs")

DATE_COLUMNS = (
    "registration_init_time",
    "transaction_date",
    "membership_expire_date",
    "log_date",
)
PRICE_COLUMNS = ("plan_list_price", "actual_amount_paid")
# Alternative column names used by some exports.
COLUMN_ALIASES = {"log_date": "date"}

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


MEMBERS = _schema(
    msno=_TEXT,
    city=_INT,
    bd=_INT,
    gender=_TEXT,
    registered_via=_INT,
    registration_init_time=_INT,
)
PAYMENTS = _schema(
    msno=_TEXT,
    payment_method_id=_INT,
    payment_plan_days=_INT,
    plan_list_price=_INT,
    actual_amount_paid=_INT,
    is_auto_renew=_INT,
    transaction_date=_INT,
    membership_expire_date=_INT,
    is_cancel=_INT,
)
USER_LOGS = _schema(
    msno=_TEXT, log_date=_INT, **dict.fromkeys(COUNTERS, _LONG), total_secs=_DOUBLE
)
CHURN_LABELS = _schema(msno=_TEXT, is_churn=_INT)
UPLOAD_LINES = _schema(
    line_id=_LONG, feed=_TEXT, file_name=_TEXT, line_no=_INT, raw_line=_TEXT
)
SERVED_PREDICTIONS = _schema(
    prediction_id=_LONG,
    model_version=_TEXT,
    batch_id=_LONG,
    msno=_TEXT,
    probability=_DOUBLE,
)
LINEAR_WEIGHTS = _schema(feature=_TEXT, center=_DOUBLE, spread=_DOUBLE, weight=_DOUBLE)
NETWORK_WEIGHTS = _schema(
    tensor_name=_TEXT, n_rows=_INT, n_cols=_INT, cells=ArrayType(_DOUBLE)
)

TABLES = {
    "members": MEMBERS,
    "payments": PAYMENTS,
    "payments_v2": PAYMENTS,
    "user_logs": USER_LOGS,
    "user_logs_v2": USER_LOGS,
    "churn_labels": CHURN_LABELS,
    "upload_lines": UPLOAD_LINES,
    "served_predictions": SERVED_PREDICTIONS,
    "linear_weights": LINEAR_WEIGHTS,
    "network_weights": NETWORK_WEIGHTS,
}


def validate_metric(name: str) -> str:
    """Return ``name`` if it is a listening metric; otherwise raise ``ValueError``."""
    if name not in METRICS:
        raise ValueError(f"metric must be one of {', '.join(METRICS)}, not {name!r}")
    return name
