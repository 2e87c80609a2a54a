import json
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_micros
from pyspark.sql.types import StructType

from segmentry.plans import snapshots
from segmentry.reporting import read_report
from segmentry.sources import files, scratch, stored_table
from segmentry.sources.csv_files import read_csv, write_csv
from segmentry.sources.stored_table import MergeOnReadTable, StoredTable
from segmentry.sources.tables import read_by_extension, write_month_partitions
from tests.support import create_df, collect_sorted_tuples

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


@pytest.mark.parametrize("later_amount", [4, 4.5])
def test_monthly_files_are_merged_by_column_name(spark, tmp_path, out, later_amount):
    inbox = tmp_path / "in box"
    (inbox / "201809_parts.parquet").mkdir(parents=True)
    deliveries = {
        "201807_이용 내역+[1]%20.parquet": {
            "id": [1, 1],
            "amount": [3, 3],
            "base_month": ["201806", "201806"],
        },
        "201808.parquet": {"note": ["x"], "amount": [later_amount], "id": [2]},
        "201809_parts.parquet/part-0.parquet": {"id": [3]},
        "201813.parquet": {"id": [4]},
        "201807.parquet.tmp": {"id": [5]},
    }
    for name, columns in deliveries.items():
        pq.write_table(pa.table(columns), inbox / name)

    for _ in range(2):
        merged_df = snapshots.merge_monthly_files(spark, str(inbox), out)
        assert collect_sorted_tuples(
            merged_df.select("id", "base_month", "file_name", "amount", "note"), "id"
        ) == [
            *[(1, "201807", "201807_이용 내역+[1]%20.parquet", 3, None)] * 2,
            (2, "201808", "201808.parquet", later_amount, "x"),
            (3, "201809", "201809_parts.parquet", None, None),
        ]
    names = [Path(name).parts[0] for name in deliveries]
    statuses = ["accepted"] * 3 + ["rejected", "skipped"]
    assert dict(collect_sorted_tuples(read_report(spark, out, "deliveries"))) == dict(
        zip(names, statuses)
    )
    assert collect_sorted_tuples(read_report(spark, out, "shape")) == [(4, 5)]
    assert collect_sorted_tuples(
        read_report(spark, out, "preview"), "id"
    ) == collect_sorted_tuples(merged_df, "id")

    (inbox / "201808.parquet").unlink()
    assert collect_sorted_tuples(
        snapshots.merge_monthly_files(spark, str(inbox), out).select("id"), "id"
    ) == [(1,), (1,), (3,)]


def test_merge_monthly_files_raises_on_empty_directory(spark, tmp_path, out):
    with pytest.raises(ValueError, match="no monthly deliveries"):
        snapshots.merge_monthly_files(spark, str(tmp_path), out)


def test_write_overwrites_only_incoming_month_partitions(out):
    write_month_partitions(
        create_df("base_month string, x int", ("201807", 1), ("000001", 2)), out, "t"
    )
    stored_df = write_month_partitions(
        create_df("base_month string, x int", ("201807", 3), ("", 4)), out, "t"
    )
    assert collect_sorted_tuples(stored_df, "x") == [
        ("000001", 2),
        ("201807", 3),
        ("", 4),
    ]


def test_csv_round_trip_preserves_values(spark, out):
    texts = [
        None,
        "",
        " padded ",
        'say "hi", 서울',
        "back\\slash",
        "two\nlines",
        "nan",
        "#1",
    ]
    df = create_df(
        "text string, id long, x double",
        *((text, n, n / 3 or None) for n, text in enumerate(texts)),
    )
    df = df.withColumn("at", timestamp_micros(col("id") + 1_546_300_800_000_001))
    write_csv(df.limit(1), out, "t")
    reloaded_df = read_csv(spark, write_csv(df, out, "t"), df.schema, multiline=True)
    assert collect_sorted_tuples(reloaded_df, "id") == collect_sorted_tuples(df, "id")


@pytest.mark.parametrize("multiline", [False, True])
@pytest.mark.parametrize("mark", ["", BYTE_ORDER_MARK])
def test_csv_columns_are_resolved_by_name(spark, tmp_path, mark, multiline):
    path = tmp_path / "cohort.csv"
    path.write_text(f"{mark}segment,extra,id\nA,x,1\n,y,2\n", encoding="utf-8")
    schema = StructType.fromDDL("id long, segment string")
    assert collect_sorted_tuples(
        read_csv(spark, str(path), schema, multiline), "id"
    ) == [(1, "A"), (2, None)]
    with pytest.raises(ValueError, match="region"):
        read_csv(spark, str(path), schema.add("region", "string"))


def test_file_format_is_inferred_from_extension(spark, tmp_path):
    (tmp_path / "t.csv").write_text("id,x\n1,0.5\n2,\n")
    assert collect_sorted_tuples(
        read_by_extension(spark, str(tmp_path / "t.csv")), "id"
    ) == [(1, 0.5), (2, None)]
    with pytest.raises(ValueError, match="neither"):
        read_by_extension(spark, str(tmp_path / "t.xlsx"))


def test_load_extract_files_flags_malformed_records(spark, tmp_path, out):
    header = "id,region,employer,amt_credit_b1m,cnt_credit_b1m,util_b1m"
    inbox = tmp_path / "extracts"
    inbox.mkdir()
    # The second data line is intentionally malformed.
    lines = f'{BYTE_ORDER_MARK}{header}\r\n1,서울,"A, ""B""",5,,0.25\r\n\r\n "2",x,y,many,1,1 \r\n'
    (inbox / "first 파일.csv").write_bytes(lines.encode())
    (inbox / "second.csv").write_text(f"{header}\n3,, nan ,-1,2,3\n{header}\n")
    loaded_df = snapshots.load_extract_files(spark, str(inbox), out)
    assert collect_sorted_tuples(loaded_df, "file_name", "valid") == [
        ("first 파일.csv", False, *[None] * 6, ' "2",x,y,many,1,1 '),
        ("first 파일.csv", True, 1, "서울", 'A, "B"', 5, None, 0.25, None),
        ("second.csv", False, *[None] * 6, header),
        ("second.csv", True, 3, None, " nan ", -1, 2, 3.0, None),
    ]


class TestStoredTable:
    SCHEMA = "month int, k int, version int, x int"

    def open(self, spark, out):
        return StoredTable(spark, out, StructType.fromDDL(self.SCHEMA), col("month"))

    def merge(self, table, *rows):
        table.merge(create_df(self.SCHEMA, *rows), ["month", "k"], ["version"])

    def test_merge_is_commutative_and_idempotent(self, spark, out):
        table = self.open(spark, out)
        assert table.read().count() == 0
        self.merge(table, (7, 1, 2, None), (8, 1, 1, 5))
        untouched_files = [
            path for path in table.read().inputFiles() if "part=8" in path
        ]
        for _ in range(3):
            self.merge(table, (7, 1, 1, 9), (7, 2, 1, 3))
        self.merge(table)
        assert collect_sorted_tuples(table.read(), "month", "k") == [
            (7, 1, 2, None),
            (7, 2, 1, 3),
            (8, 1, 1, 5),
        ]
        assert untouched_files and set(untouched_files) <= set(
            table.read().inputFiles()
        )
        assert len(list(Path(out).glob("change-*"))) == 2

    def test_crash_before_manifest_write_leaves_table_unchanged(
        self, spark, out, monkeypatch
    ):
        self.merge(self.open(spark, out), (7, 1, 1, 5))
        with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
            patch.setattr(files, "write_json", lambda *_: 1 / 0)
            self.merge(self.open(spark, out), (7, 1, 2, 6))
        assert collect_sorted_tuples(self.open(spark, out).read()) == [(7, 1, 1, 5)]

    def test_writer_does_not_delete_files_from_other_writers(self, spark, out):
        self.merge(self.open(spark, out), (7, 1, 1, 5))
        existing_paths = set(Path(out).rglob("*"))
        table = self.open(spark, out)
        for version in (2, 3, 4):
            table.replace(create_df(self.SCHEMA, (7, 1, version, 5)))
        assert existing_paths <= set(Path(out).rglob("*"))


def test_small_layers_are_compacted_without_rewriting_base_layer(
    spark, out, monkeypatch
):
    monkeypatch.setattr(stored_table, "MAX_LAYERS", 3)
    base_df = spark.range(20_000).selectExpr("id", "0 AS version")
    table = MergeOnReadTable(spark, out, base_df.schema, ["id"], ["version"])
    assert table.read().isEmpty()
    table.upsert(base_df)
    base_files = set(table.read().inputFiles())
    for version in (3, 1, 5, 5, 2):
        table.upsert(
            spark.range(100 * version)
            .selectExpr("id", f"{version} AS version")
            .filter(f"id % 5 < {version}")
        )
    table.upsert(base_df.limit(0))

    assert base_files < set(table.read().inputFiles())
    assert len({Path(name).parent for name in table.read().inputFiles()}) <= 3
    assert collect_sorted_tuples(
        table.read().groupBy("version").count(), "version"
    ) == [(0, 19_500), (5, 500)]


def test_balance_upsert_skips_completed_deliveries_on_restart(
    spark, tiny_dir, out, monkeypatch
):
    original_merge = snapshots.merge_balance_delivery
    merge_calls = []

    def fail_on_third_call(history, delivery, name):
        merge_calls.append(name)
        if len(merge_calls) == 3:
            raise InterruptedError
        original_merge(history, delivery, name)

    monkeypatch.setattr(snapshots, "merge_balance_delivery", fail_on_third_call)
    with pytest.raises(InterruptedError):
        snapshots.balance_upsert(spark, tiny_dir, out)
    history_df = snapshots.balance_upsert(spark, tiny_dir, out)
    assert len(merge_calls) == len(set(merge_calls)) + 1
    balances_df = spark.read.parquet(f"{tiny_dir}/balance_monthly.parquet")
    latest_df = balances_df.groupBy("id", "base_month").agg(F.max("loaded_at"))
    assert sorted(
        collect_sorted_tuples(history_df.select("id", "base_month", "loaded_at"))
    ) == sorted(collect_sorted_tuples(latest_df))


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
