"""Tests for reading tables, exporting them, and publishing versions."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import lit

from lapsewise.execution import (
    CHECKPOINT_SETTING,
    SCRATCH_VARIABLE,
    create_local_df,
    get_shared_dir,
)
from lapsewise.plans.profiling.jobs import payment_totals
from lapsewise.sources.csv_files import preview_csv, read_csv, write_csv
from lapsewise.sources.files import read_json, write_json
from lapsewise.sources.outputs import JobOutput
from lapsewise.sources.tables import query_tables, read_payment_releases, read_table
from lapsewise.sources.versions import VersionStore
from tests.helpers import (
    assert_same_rows,
    collect_by_user,
    create_input_df,
    log,
    payment,
    collect_records,
    write_tables,
)


@pytest.mark.parametrize("header", [True, False])
def test_csv_round_trip_preserves_values(spark, out, header):
    texts = [
        None,
        "",
        " padded ",
        'a,"b"',
        '"',
        "back\\slash",
        "two\nlines",
        "cr\r\n",
        "#",
        "ü😀",
    ]
    rows = [(text, 0.1 + 0.2, date(2016, 2, 29), -(2**63)) for text in texts] + [
        (None,) * 4
    ]
    df = create_local_df(spark, "text string, x double, day date, n bigint", rows)
    write_csv(df, str(out), header)
    assert_same_rows(read_csv(spark, str(out), df.schema, header), collect_records(df))


def test_csv_preview_reads_only_required_files(spark, out):
    df = spark.range(0, 160, 1, 16).selectExpr(
        "format_string('%03d', id) AS msno", "id AS bd"
    )
    write_csv(df, str(out))
    preview = preview_csv(spark, str(out), 35, text=["msno"])
    assert preview.dtypes == [("msno", "string"), ("bd", "int")]
    assert len(preview.inputFiles()) == 4
    ages = collect_by_user(preview, "bd")
    assert len(ages) == 35 and all(user == f"{age:03d}" for user, age in ages.items())
    assert preview_csv(spark, str(out), 1000).count() == 160


def test_payment_releases_are_unioned_by_column_name(spark, tmp_path):
    row = payment("a", 20170101, 20170131)
    data_dir = write_tables(tmp_path, payments=[row])
    reordered = create_input_df(spark, "payments", [row]).select(sorted(row))
    reordered.write.parquet(f"{data_dir}/payments_v2.parquet")
    expected = [{**row, "release_no": release_no} for release_no in (1, 2)]
    assert_same_rows(read_payment_releases(spark, data_dir), expected)


def test_read_table_casts_compatible_types_and_rejects_invalid_columns(spark, tmp_path):
    logs = create_input_df(spark, "user_logs", [log("a", 20170131)])

    def write_and_read(subdir: str, df):
        df.write.parquet(f"{tmp_path}/{subdir}/user_logs.parquet")
        return read_table(spark, f"{tmp_path}/{subdir}", "user_logs")

    exported = logs.withColumns({"date": lit(date(2017, 1, 31)), "total_secs": lit(1)})
    assert collect_records(write_and_read("export", exported.drop("log_date"))) == [
        log("a", 20170131)
    ]
    with pytest.raises(ValueError, match="user_logs has no column num_50"):
        write_and_read("short", logs.drop("num_50"))
    with pytest.raises(ValueError, match="column num_unq of user_logs holds double"):
        write_and_read("fractional", logs.withColumn("num_unq", lit(1.5)))


def test_jobs_support_catalog_tables(spark, awkward_dir):
    spark.sql("CREATE NAMESPACE billing")
    read_table(spark, awkward_dir, "payments").write.saveAsTable("billing.payments")
    expected = payment_totals(spark, awkward_dir)
    assert payment_totals(spark, "catalog:billing").collect() == expected.collect()


def test_query_parameters_prevent_sql_injection(spark, awkward_dir):
    def count_payments(user: str) -> int:
        sql = "SELECT * FROM {payments} WHERE msno = :user"
        return query_tables(spark, awkward_dir, sql, {"user": user}).count()

    assert count_payments("shared") > 0
    # Simulate a SQL injection attempt.
    assert count_payments("shared' OR '1' = '1") == 0


def test_outputs_are_never_overwritten(spark, out):
    output = JobOutput(spark, str(out), "job")
    df = output.table(spark.range(3), "ids")
    with pytest.raises(AnalysisException, match="already exists"):
        output.table(spark.range(5), "ids")
    assert df.count() == 3

    write_json(spark, output.path("note.json"), {"text": "ü"})
    with pytest.raises(FileExistsError):
        write_json(spark, output.path("note.json"), {})
    assert read_json(spark, output.path("note.json")) == {"text": "ü"}


def test_scratch_output_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_SETTING) in JobOutput(spark, None, "job").folder


@pytest.mark.parametrize(
    "named, changes",
    [("hdfs:///scratch/", False), ("/scratch", False), ("hdfs:///shared", True)],
)
def test_configured_dir_overrides_existing_checkpoint_dir(named, changes):
    checkpoint_dirs = ["hdfs://names:8020/scratch/application"]
    sc = SimpleNamespace(
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    shared_dir = get_shared_dir(
        SimpleNamespace(sparkContext=sc, conf={CHECKPOINT_SETTING: named})
    )
    assert shared_dir == (named if changes else checkpoint_dirs[0])


def test_cluster_requires_shared_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(SimpleNamespace(sparkContext=sc, conf={}))


@pytest.mark.parametrize(
    "named, expected", [("/fast", "/fast"), ("", "/tables/scratch")]
)
def test_local_mode_falls_back_to_scratch_dir(monkeypatch, named, expected):
    monkeypatch.setenv(SCRATCH_VARIABLE, named)
    checkpoint_dirs = [None]
    sc = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        sparkContext=sc, conf={"spark.sql.warehouse.dir": "/tables"}
    )
    assert get_shared_dir(session) == expected


def test_version_is_visible_only_after_publish_completes(spark, out):
    store = VersionStore(spark, str(out))
    with pytest.raises(FileNotFoundError):
        store.latest()
    first = store.publish("first", spark.range(1).write.parquet)

    def write_then_fail(path: str) -> None:
        spark.range(2).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        store.publish_once("second", write_then_fail)
    assert store.latest() == first

    second = store.publish_once("second", spark.range(3).write.parquet)
    assert store.publish_once("second", write_then_fail) == second
    assert [spark.read.parquet(v.path).count() for v in store.newest_first()] == [3, 1]
