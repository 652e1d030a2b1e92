"""Tests for CSV I/O, working directories and stored tables."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import month

from forecourt.session import create_local_dataframe, run_concurrently
from forecourt.sources import stored_table, workspace
from forecourt.sources.files import move, read_record, write_record
from forecourt.sources.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    LOCAL_TIME,
    TEXT,
    build_schema,
)
from forecourt.sources.stored_table import StoredTable, read_stored_table
from forecourt.sources.text_files import read_csv, write_csv
from forecourt.sources.workspace import (
    materialize,
    publishing,
    get_shared_dir,
    staging_folder,
)
from tests.building import at, read_csv_records, get_parquet_mtimes, day
from tests.comparing import assert_rows_equal

NOTES_SCHEMA = build_schema(note=TEXT, id=BIGINT, remark=TEXT)
DATETIME_SCHEMA = build_schema(on=DATE, at=LOCAL_TIME, litres=DOUBLE)


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    # Synthetic strings covering CSV edge cases.
    tokens = [*',"\\\n\r\t #;0aé語🙂\u2028\ufeff', "\r\n", '""', "null", "NaN", "note"]
    rng = random.Random(3)
    texts = tokens + ["007", "x" * 50_000]
    texts += ["".join(rng.choices(tokens, k=rng.randint(2, 6))) for _ in range(3000)]
    rows = [(text, row_id, text) for row_id, text in enumerate(texts)] + [
        (None, None, None)
    ]
    write_csv(create_local_dataframe(spark, rows, NOTES_SCHEMA), str(tmp_path))
    assert_rows_equal(read_csv(spark, str(tmp_path), NOTES_SCHEMA), rows)
    string_rows = [
        ["" if value is None else str(value) for value in row] for row in rows
    ]
    assert_rows_equal(read_csv_records(tmp_path)[1], string_rows)


def test_csv_round_trip_preserves_dates_timestamps_and_doubles(spark, tmp_path):
    rows = [
        (day("2025-01-02"), at("2025-01-02 03:04:05.000006"), 1 / 3),
        (None, None, 6.5e-12),
    ]
    write_csv(
        create_local_dataframe(spark, rows, DATETIME_SCHEMA).coalesce(1), str(tmp_path)
    )
    assert [
        tuple(row) for row in read_csv(spark, str(tmp_path), DATETIME_SCHEMA).collect()
    ] == rows


def test_empty_export_writes_header_and_overwrites_previous_export(spark, tmp_path):
    df = create_local_dataframe(spark, [("a", 1, "b")], NOTES_SCHEMA)
    write_csv(df, str(tmp_path))
    write_csv(df.filter("id = 2").orderBy("id"), str(tmp_path))
    assert read_csv_records(tmp_path) == (NOTES_SCHEMA.names, [])
    assert read_csv(spark, str(tmp_path), NOTES_SCHEMA).count() == 0


def test_invalid_dates_and_empty_fields_become_null_without_dropping_rows(
    spark, tmp_path
):
    csv_path = tmp_path / "old.csv"
    csv_path.write_bytes(
        b"on,at,litres\r\njunk,junk,1\r\n2019-01-02 00:00:00,2019-01-02,\r\n"
    )
    expected = [(None, None, 1), (day("2019-01-02"), at("2019-01-02"), None)]
    assert_rows_equal(read_csv(spark, str(csv_path), DATETIME_SCHEMA), expected)


# These malformed records are synthetic.
@pytest.mark.parametrize(
    "record", ["1,n/a", "1", "1,2,3", "12.0,2", "1,1e999", "1,NaN"]
)
def test_malformed_record_raises_error_with_file_name(spark, tmp_path, record):
    (tmp_path / "damaged.csv").write_text(f"id,litres\n1,2\n{record}\n")
    df = read_csv(
        spark, str(tmp_path / "damaged.csv"), build_schema(id=BIGINT, litres=DOUBLE)
    )
    with pytest.raises(Exception, match="damaged.csv"):
        df.collect()


def test_publishing_backs_up_replaced_files_and_rolls_back_on_failure(
    spark, tmp_path, monkeypatch
):
    def publish(text):
        with publishing(spark, str(tmp_path)) as staging_dir:
            for name in "ab":
                write_record(spark, f"{staging_dir}/{name}", {"text": text})

    def fail_on_last_move(session, source, target):
        if "_staged" in source and source.endswith("/b"):
            raise OSError("storage went away")
        move(session, source, target)

    publish("first")
    publish("second")
    monkeypatch.setattr(workspace, "move", fail_on_last_move)
    with pytest.raises(OSError, match="went away"):
        publish("third")
    files = sorted(tmp_path.rglob("[ab]"))
    texts = [read_record(spark, str(file))["text"] for file in files]
    assert texts == ["first", "first", "second", "second"]
    assert files[2:] == [tmp_path / "a", tmp_path / "b"]


def test_csv_header_mismatch_is_rejected(spark, tmp_path):
    (tmp_path / "other.csv").write_text("id,note,remark\n1,a,b\n")
    with pytest.raises(Exception, match="CSV header does not conform"):
        read_csv(spark, str(tmp_path), NOTES_SCHEMA).collect()


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (file,) = materialize(spark.range(3).coalesce(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_staging_dir_is_removed_only_on_success(spark):
    with staging_folder(spark) as success_dir:
        assert Path(success_dir).is_dir()
    with pytest.raises(ZeroDivisionError), staging_folder(spark) as failure_dir:
        raise ZeroDivisionError
    assert (Path(success_dir).exists(), Path(failure_dir).exists()) == (False, True)


def test_truncated_record_is_treated_as_missing(spark, tmp_path):
    (tmp_path / "record").write_text('{"load": "a", "sta')
    assert read_record(spark, str(tmp_path / "record")) is None


def test_concurrent_actions_inherit_caller_local_properties(spark):
    context = spark.sparkContext
    pool_key = "spark.scheduler.pool"
    context.setLocalProperty(pool_key, "nightly")
    results = run_concurrently(
        spark, lambda: 1, lambda: context.getLocalProperty(pool_key)
    )
    context.setLocalProperty(pool_key, None)
    assert results == [1, "nightly"]


JANUARY = day("2025-01-10")
FEBRUARY = day("2025-02-10")


def counts(spark, *rows):
    return create_local_dataframe(spark, rows, "day date, site string, sales bigint")


def add_up(stored, new):
    return (
        stored.unionByName(new)
        .groupBy("day", "site")
        .agg(F.sum("sales").alias("sales"))
    )


def test_upsert_matches_null_keys_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    sales_table = StoredTable.by_month(spark, str(tmp_path), "day")
    initial_rows = [
        (JANUARY, "a", 1),
        (FEBRUARY, "a", 2),
        (FEBRUARY, None, 3),
        (None, "a", 4),
    ]
    sales_table.upsert("first", counts(spark, *initial_rows), ["day", "site"])
    january_mtimes = get_parquet_mtimes(tmp_path / "month=2025-01-01")
    updates = [(FEBRUARY, None, 30), (FEBRUARY, "b", 5), (None, "b", 6)]
    sales_table.upsert("second/part 1", counts(spark, *updates), ["day", "site"])
    assert_rows_equal(
        read_stored_table(spark, sales_table.path),
        [*initial_rows[:2], initial_rows[3], *updates],
    )
    assert (
        january_mtimes
        and get_parquet_mtimes(tmp_path / "month=2025-01-01") == january_mtimes
    )


@pytest.mark.parametrize("partitions_replaced", [0, 1, 2])
def test_interrupted_load_is_applied_exactly_once(
    spark, tmp_path, monkeypatch, partitions_replaced
):
    sales_table = StoredTable.by_month(spark, str(tmp_path), "day")
    batch_df = counts(spark, (JANUARY, "a", 1), (FEBRUARY, "a", 1))
    sales_table.merge("first", batch_df, add_up)
    original_overwrite = stored_table.overwrite_partitions

    def fail_after_partial_write(df, *args):
        original_overwrite(df.filter(month("day") <= partitions_replaced), *args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stored_table, "overwrite_partitions", fail_after_partial_write)
        sales_table.merge("second", batch_df, add_up)
    assert sales_table.merge("third", counts(spark, (JANUARY, "a", 10)), add_up)
    assert not sales_table.merge("second", batch_df, add_up)
    assert_rows_equal(
        read_stored_table(spark, sales_table.path),
        [(JANUARY, "a", 12), (FEBRUARY, "a", 2)],
    )


def test_empty_load_creates_empty_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_stored_table(spark, str(tmp_path))
    StoredTable.by_hash(spark, str(tmp_path), ["site"], 4).merge(
        "first", counts(spark), add_up
    )
    stored_df = read_stored_table(spark, str(tmp_path))
    assert (stored_df.columns, stored_df.count()) == (["day", "site", "sales"], 0)
