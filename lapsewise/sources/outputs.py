"""Manage the output directory for a job run's tables, models and report."""

import json
import logging
import time
from collections.abc import Sequence
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lapsewise.execution import get_shared_dir
from lapsewise.sources.csv_files import read_csv, write_csv
from lapsewise.sources.files import list_names, read_json, write_json

logger = logging.getLogger(__name__)


def write_table(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back to avoid recomputing ``df``."""
    df.write.partitionBy(*partition_by).parquet(path)
    quoted_columns = ["`" + name.replace("`", "``") + "`" for name in df.columns]
    return df.sparkSession.read.schema(df.schema).parquet(path).select(quoted_columns)


class JobOutput:
    """A job's output directory. Defaults to a new one in the cluster's shared scratch space.

    Existing output is never overwritten or deleted: writing a table twice is an error.
    """

    def __init__(self, spark: SparkSession, folder: str | None, job: str) -> None:
        self._spark = spark
        self._job = job
        self._started = time.monotonic()
        self.folder = folder or f"{get_shared_dir(spark)}/{job}-{uuid4().hex[:12]}"
        logger.info("%s writes to %s", job, self.folder)

    def path(self, name: str) -> str:
        """Return the path of ``name`` in the output directory."""
        return f"{self.folder}/{name}"

    def table(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write ``df`` as Parquet and return the stored table."""
        return write_table(df, self.path(name), partition_by)

    def csv(
        self,
        df: DataFrame,
        name: str,
        header: bool = True,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Export ``df`` as CSV and return the exported rows."""
        write_csv(df, self.path(name), header, partition_by)
        return read_csv(self._spark, self.path(name), df.schema, header).select(
            df.columns
        )

    def last_report(self) -> dict[str, Any]:
        """Return the latest metrics reported in this directory, or ``{}`` on the first run."""
        has_reports = bool(_list_report_names(self._spark, self.folder))
        return read_latest_report(self._spark, self.folder) if has_reports else {}

    def report(self, **metrics: Any) -> None:
        """Log the run's metrics and write them to the next numbered JSON file in ``reports``."""
        metrics["elapsed_seconds"] = round(time.monotonic() - self._started, 3)
        logger.info("%s: %s", self._job, json.dumps(metrics, default=str))
        report_number = len(_list_report_names(self._spark, self.folder)) + 1
        write_json(self._spark, self.path(f"reports/{report_number:06d}.json"), metrics)


def _list_report_names(spark: SparkSession, folder: str) -> list[str]:
    return [
        name
        for name in list_names(spark, f"{folder}/reports")
        if name.endswith(".json")
    ]


def read_latest_report(spark: SparkSession, folder: str) -> dict[str, Any]:
    """Read the metrics reported by the most recent run in an output directory."""
    names = _list_report_names(spark, folder)
    if not names:
        raise FileNotFoundError(f"no run has reported in {folder}")
    return read_json(spark, f"{folder}/reports/{names[-1]}")
