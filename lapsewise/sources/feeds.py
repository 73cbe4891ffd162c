"""Parse raw CSV feed lines into typed rows.

Feeds use no quoting: each line is split on every comma, and spaces and carriage returns are trimmed
from each field. Field validation is stricter than a cast, so words, exponents and non-ASCII digits
are never parsed as numbers. Malformed lines get a reject reason instead of raising an exception.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    col,
    count_if,
    explode,
    get,
    isnotnull,
    lit,
    size,
    split,
    when,
)

from lapsewise.functions.columns import first_match
from lapsewise.functions.dates import to_date
from lapsewise.sources.schemas import COUNTERS

HEADER, ACCEPTED = "header", "accepted"
BLANK, WRONG_FIELD_COUNT, BAD_VALUE = REJECT_REASONS = (
    "blank",
    "wrong_field_count",
    "bad_value",
)


@dataclass(frozen=True)
class FieldFormat:
    """A field's target SQL type and validation pattern. An optional field may be empty."""

    sql_type: str
    pattern: str | None = None
    optional: bool = False

    def checked(self, text: Column) -> Column:
        """Return the parsed value, or null if malformed. Dates remain ``yyyyMMdd`` integers."""
        if self.pattern is None:
            return when(text != "", text)
        is_well_formed = text.rlike(rf"\A(?:{self.pattern})\z")
        if self.sql_type == "date":
            return when(is_well_formed, F.replace(text, lit("-")).cast("int"))
        return when(is_well_formed, text.cast(self.sql_type))

    def is_faulty(self, text: Column, value: Column) -> Column:
        """Return true if the text failed to parse or a required field is empty."""
        return value.isNull() & (text != "") if self.optional else value.isNull()


TEXT = FieldFormat("string")
INTEGER = FieldFormat("int", "-?[0-9]{1,9}")
PRICE = FieldFormat("double", r"-?[0-9]{1,9}(?:\.[0-9]+)?")
DATE = FieldFormat("date", "[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}")
BINARY = FieldFormat("int", "[01]")
COUNTER = FieldFormat("bigint", "-?[0-9]{1,18}", optional=True)
SECONDS = FieldFormat("double", r"-?[0-9]{1,18}(?:\.[0-9]+)?", optional=True)


@dataclass(frozen=True)
class Feed:
    """The file layout of a feed: its ordered fields and whether line 1 is a header."""

    name: str
    fields: dict[str, FieldFormat]
    has_header: bool = True


PAYMENT_FEED = Feed(
    "payments",
    {
        "msno": TEXT,
        "payment_method_id": INTEGER,
        "payment_plan_days": INTEGER,
        "plan_list_price": PRICE,
        "actual_amount_paid": PRICE,
        "is_auto_renew": INTEGER,
        "transaction_date": DATE,
        "membership_expire_date": DATE,
        "is_cancel": INTEGER,
    },
)
LOG_FEED = Feed(
    "user_logs",
    {
        "msno": TEXT,
        "log_date": DATE,
        **dict.fromkeys(COUNTERS, COUNTER),
        "total_secs": SECONDS,
    },
)
MEMBER_FEED = Feed(
    "members",
    {
        "msno": TEXT,
        "city": INTEGER,
        "bd": INTEGER,
        "gender": replace(TEXT, optional=True),
        "registered_via": INTEGER,
        "registration_init_time": DATE,
    },
)
LABEL_FEED = Feed("labels", {"msno": TEXT, "is_churn": BINARY}, has_header=False)
FEEDS = (PAYMENT_FEED, LOG_FEED, MEMBER_FEED, LABEL_FEED)

_LINEAGE_COLUMNS = ("line_id", "feed", "file_name", "line_no", "raw_line")


def _trim(text: Column) -> Column:
    return btrim(text, lit(" \r"))


def _parse_outcome(feed: Feed) -> Column:
    line = col("raw_line")
    return (
        when(lit(feed.has_header) & (col("line_no") == 1), HEADER)
        .when(line.isNull() | (_trim(line) == ""), BLANK)
        .when(size("parts") != len(feed.fields), WRONG_FIELD_COUNT)
        .when(isnotnull("bad_field"), BAD_VALUE)
        .otherwise(ACCEPTED)
    )


def parse_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse one feed's lines into typed fields, an ``outcome`` and the first ``bad_field``.

    The outcome is ``header``, ``accepted`` or the first matching reason in ``REJECT_REASONS``.
    """
    fields = feed.fields
    text_columns = {name: col(f"{name}_text") for name in fields}
    checks = [
        (field.is_faulty(text_columns[name], col(name)), name)
        for name, field in fields.items()
    ]
    parsed_df = (
        lines.filter(col("feed") == feed.name)
        .withColumn("parts", split("raw_line", ",", limit=len(fields) + 1))
        .withColumns(
            {f"{name}_text": _trim(get("parts", i)) for i, name in enumerate(fields)}
        )
        .withColumns(
            {name: field.checked(text_columns[name]) for name, field in fields.items()}
        )
        .withColumns(
            {name: to_date(name) for name, field in fields.items() if field is DATE}
        )
        .withColumn("bad_field", first_match(checks))
    )
    # Explode blocks predicate pushdown: a filter on a plain column would repeat all the parsing.
    outcome = explode(array(_parse_outcome(feed))).alias("outcome")
    return parsed_df.select(*_LINEAGE_COLUMNS, *fields, "bad_field", outcome)


def accepted_rows(parsed_df: DataFrame) -> DataFrame:
    """Return the valid rows from the output of ``parse_lines``."""
    return parsed_df.filter(col("outcome") == ACCEPTED).drop(
        "raw_line", "bad_field", "outcome"
    )


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the lines rejected by ``parse_lines``, with their location and reject reason."""
    outcome = col("outcome")
    return parsed_df.filter(outcome.isin(*REJECT_REASONS)).select(
        "line_id",
        "file_name",
        "line_no",
        outcome.alias("reason"),
        when(outcome == BAD_VALUE, col("bad_field")).alias("bad_field"),
        "raw_line",
    )


def count_rejections(rejected_df: DataFrame) -> dict[str, int]:
    """Count the output of ``rejected_lines``, in total and by reason."""
    counts = dict.fromkeys(REJECT_REASONS, 0) | dict(
        rejected_df.groupBy("reason").count().collect()
    )
    return {"rejected_lines": sum(counts.values()), **counts}


def count_outcomes_per_file(lines: DataFrame, feed: Feed) -> DataFrame:
    """Count the ``data_lines`` in each file of a feed, in total and by outcome."""
    outcome = col("outcome")
    counts = [
        count_if(outcome == name).alias(name) for name in (*REJECT_REASONS, ACCEPTED)
    ]
    per_file = parse_lines(lines, feed).groupBy("feed", "file_name")
    return per_file.agg(count_if(outcome != HEADER).alias("data_lines"), *counts)
