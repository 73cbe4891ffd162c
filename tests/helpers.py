"""Helpers for building small test tables and comparing results."""

import csv
import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from lapsewise.plans.definitions import load_sql_definition
from lapsewise.sources.schemas import METRICS, TABLES

Record = dict[str, object]


def member(msno: str, **values) -> Record:
    defaults = {"city": 1, "bd": 30, "gender": "male", "registered_via": 7}
    return {"msno": msno, **defaults, "registration_init_time": 20150101, **values}


def payment(
    msno: str, transaction_date: int | None, expire_date: int | None, **values
) -> Record:
    return {
        "msno": msno,
        "payment_method_id": 41,
        "payment_plan_days": 30,
        "plan_list_price": 149,
        "actual_amount_paid": 149,
        "is_auto_renew": 0,
        "transaction_date": transaction_date,
        "membership_expire_date": expire_date,
        "is_cancel": 0,
        **values,
    }


def log(msno: str, day: int | None, **values) -> Record:
    return {"msno": msno, "log_date": day, **dict.fromkeys(METRICS, 1), **values}


def label(msno: str, is_churn: int) -> Record:
    return {"msno": msno, "is_churn": is_churn}


def make_upload_lines(
    feed: str, *raw_lines: str | None, first_id: int = 1
) -> list[Record]:
    """Build the ``upload_lines`` rows for one uploaded file."""
    file_metadata = {"feed": feed, "file_name": f"{feed}_{first_id}.csv"}
    return [
        {
            "line_id": first_id + offset,
            **file_metadata,
            "line_no": offset + 1,
            "raw_line": line,
        }
        for offset, line in enumerate(raw_lines)
    ]


def _to_arrow_table(table_name: str, rows: Iterable[Record]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name]))


def create_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Record]
) -> DataFrame:
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows), TABLES[table_name])


def write_tables(folder: Path, **tables: Iterable[Record]) -> str:
    """Append one Parquet file to each named input table under ``folder``."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        part_number = len(list(table_dir.iterdir()))
        pq.write_table(
            _to_arrow_table(name, rows), table_dir / f"part-{part_number:03d}.parquet"
        )
    return str(folder)


def collect_records(df: DataFrame) -> list[Record]:
    return df.toArrow().to_pylist()


def collect_by_user(df: DataFrame, column: str | None = None) -> dict:
    """Collect rows, or one column's values, into a dict keyed by ``msno``, which must be unique."""
    rows = collect_records(df)
    by_user = {row["msno"]: row if column is None else row[column] for row in rows}
    assert len(by_user) == len(rows), "a user appears twice"
    return by_user


@contextmanager
def database(data_dir: str) -> Iterator[duckdb.DuckDBPyConnection]:
    """Yield a DuckDB connection with a view for each input table in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.sql(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        yield connection


def run_sql(data_dir: str, sql: str) -> list[Record]:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with database(data_dir) as connection:
        result = connection.sql(sql)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def run_sql_definition(data_dir: str, name: str) -> list[Record]:
    """Run the library's named SQL definition in DuckDB and return its rows."""
    return run_sql(data_dir, load_sql_definition(name))


def _values_match(actual, expected) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return np.shape(actual) == np.shape(expected) and np.allclose(
            actual, expected, 1e-9, 1e-9
        )
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | Sequence[Record], expected: Sequence[Record]
) -> None:
    """Assert that rows match, ignoring row and column order, with a float tolerance of 1e-9."""
    actual = collect_records(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)
    if not expected:
        return
    assert sorted(actual[0]) == sorted(expected[0])
    float_cols = [
        name for name in actual[0] if any(isinstance(r[name], float) for r in actual)
    ]
    scalar_cols = [
        name for name, value in actual[0].items() if not isinstance(value, list)
    ]
    exact_cols = [name for name in scalar_cols if name not in float_cols]

    def sort_key(row: Record):
        float_values = [
            math.inf if row[name] is None else row[name] for name in float_cols
        ]
        return [repr(row[name]) for name in exact_cols], float_values

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        mismatches = {
            c: (actual_row[c], expected_row[c])
            for c in expected_row
            if not _values_match(actual_row[c], expected_row[c])
        }
        assert (
            not mismatches
        ), f"{mismatches} in the row starting {list(expected_row.values())[:2]}"


def pairwise_auc(rows: Sequence[Record]) -> float:
    """Compute ROC AUC by comparing every churned user with every retained user."""
    churned, retained = [
        np.array([row["probability"] for row in rows if row["is_churn"] == is_churn])
        for is_churn in (1, 0)
    ]
    return float((np.sign(churned[:, None] - retained).mean() + 1) / 2)


def filter_by_split(rows: Iterable[Record], *splits: str) -> list[Record]:
    return [row for row in rows if row["split"] in splits]


def compute_confusion_metrics(rows: Sequence[Record]) -> Record:
    """Compute confusion matrix counts and the F1 score from scored rows."""
    counts = Counter((row["is_churn"], row["prediction"]) for row in rows)
    tp = counts[1, 1]
    fp = counts[0, 1]
    fn = counts[1, 0]
    tn = counts[0, 0]
    return {
        "tp": tp,
        "fp": fp,
        "fn": fn,
        "tn": tn,
        "f1": 2 * tp / (2 * tp + fp + fn) if tp else 0,
    }


def read_parquet_records(spark: SparkSession, path: Path | str) -> list[Record]:
    """Read a Parquet table into a list of records."""
    return collect_records(spark.read.parquet(str(path)))


def read_csv_export(
    folder: Path, columns: Sequence[str] | None = None
) -> list[dict[str, str]]:
    """Read a CSV export in file order, as a downstream tool would.

    ``columns`` supplies the field names for files without a header.
    """
    rows = []
    for path in sorted(folder.rglob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows += csv.DictReader(csv_file, columns)
    return rows


def get_physical_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def capture_checkpoint_plans(module, monkeypatch, capsys) -> list[str]:
    """Patch ``module.checkpoint`` to append each input's physical plan to the returned list."""
    plans, original_checkpoint = [], module.checkpoint

    def checkpoint_spy(df: DataFrame) -> DataFrame:
        plans.append(get_physical_plan(df, capsys))
        return original_checkpoint(df)

    monkeypatch.setattr(module, "checkpoint", checkpoint_spy)
    return plans


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)
