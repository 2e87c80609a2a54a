"""Recovery tests for streaming jobs: process part of the input, simulate a crash, then restart on the full input."""

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from segmentry.operators.rfm import SIX_MONTH_SPEC, FrozenScorer
from segmentry.operators.rules import TIER_RULES
from segmentry.segments import PROBABILITY_COLUMNS, SEGMENTS
from segmentry.sources.tables import read_table
from segmentry.streaming import monitoring, snapshots
from tests.support import read_pandas, session_setting, collect_sorted_tuples


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def run_with_crash(spark, data_dir, inbox, out):
    def run(job, table_name, **options):
        table = pq.read_table(f"{data_dir}/{table_name}.parquet")
        chunks = np.array_split(np.random.default_rng(0).permutation(len(table)), 3)
        with session_setting("spark.sql.shuffle.partitions", "2"):
            for i in (0, 1):
                pq.write_table(table.take(chunks[i]), inbox / f"early-{i}.parquet")
            job(spark, str(inbox), out, files_per_batch=1, **options)
            # Delete the last micro-batch's commit file so Spark replays it, even though its output was already written.
            for commit_file in Path(out).glob("progress/*/commits/*1*"):
                commit_file.unlink()
            pq.write_table(table.take(chunks[2]), inbox / "late.parquet")
            return job(spark, str(inbox), out, **options)

    return run


def test_spend_merge_processes_rows_exactly_once(spark, data_dir, out, run_with_crash):
    summary_df = run_with_crash(snapshots.merge_arriving_spend, "spend_monthly")
    spend = read_pandas(data_dir, "spend_monthly")
    is_accepted = spend.file_name.str.fullmatch(r"[0-9]{4}(0[1-9]|1[0-2]).*\.parquet")
    assert collect_sorted_tuples(summary_df, "base_month") == [
        (
            month,
            len(rows),
            rows.file_name.nunique(),
            sum(rows.base_month != month),
            rows.amt_lump_r6m.sum(),
        )
        for month, rows in spend[is_accepted].groupby(spend.file_name.str[:6])
    ]
    rejected_counts = dict(
        collect_sorted_tuples(snapshots.refused_files(spark, out).read())
    )
    assert rejected_counts == spend[~is_accepted].file_name.value_counts().to_dict()


def test_keeps_latest_balance_per_customer(data_dir, run_with_crash):
    actual = (
        run_with_crash(snapshots.track_latest_balances, "balance_monthly")
        .orderBy("id")
        .toArrow()
        .to_pandas()
    )
    balances = read_pandas(data_dir, "balance_monthly").sort_values(
        ["id", "base_month", "loaded_at"]
    )
    assert actual.equals(
        balances.drop_duplicates("id", keep="last").reset_index(drop=True)
    )


def test_small_balance_batch_does_not_rewrite_existing_files(
    spark, data_dir, inbox, out
):
    balances = pq.read_table(f"{data_dir}/balance_monthly.parquet")
    pq.write_table(balances[100:], inbox / "history.parquet")
    files_before = set(
        snapshots.track_latest_balances(spark, str(inbox), out).inputFiles()
    )
    pq.write_table(balances[:100], inbox / "news.parquet")
    files_after = set(
        snapshots.track_latest_balances(spark, str(inbox), out).inputFiles()
    )
    assert (
        files_before < files_after
        and spark.read.parquet(*(files_after - files_before)).count() <= 100
    )


@pytest.fixture
def tier_counts(spark, data_dir):
    spend_df = read_table(spark, data_dir, "spend_monthly")
    scored_df = FrozenScorer.fit(
        spend_df.where("base_month = '201807'"), SIX_MONTH_SPEC
    ).transform(spend_df)
    return sorted(
        collect_sorted_tuples(
            scored_df.groupBy("base_month", TIER_RULES.label()).agg(
                count("*"), F.sum("monetary")
            )
        )
    )


def test_tier_counts_use_full_reference_month(data_dir, run_with_crash, tier_counts):
    reference_path = f"{data_dir}/spend_monthly.parquet"
    counts_df = run_with_crash(
        monitoring.count_arriving_tiers, "spend_monthly", yardstick=reference_path
    )
    assert sorted(collect_sorted_tuples(counts_df)) == tier_counts


def test_reference_month_can_arrive_last_and_scorer_is_reused_on_restart(
    spark, data_dir, inbox, out, tier_counts
):
    path = f"{data_dir}/spend_monthly.parquet"
    with session_setting("spark.sql.shuffle.partitions", "2"):
        for name, comparison, reference_path in (
            ("others", "!=", path),
            ("july", "=", "no longer there"),
        ):
            pq.write_table(
                pq.read_table(path, filters=[("base_month", comparison, "201807")]),
                inbox / name,
            )
            counts_df = monitoring.count_arriving_tiers(
                spark, str(inbox), out, reference_path
            )
    assert sorted(collect_sorted_tuples(counts_df)) == tier_counts


def test_confusion_counts_deduplicate_across_batches(data_dir, run_with_crash):
    counts = run_with_crash(
        monitoring.count_arriving_confusions, "class_scores"
    ).toPandas()
    scores = read_pandas(data_dir, "class_scores").drop_duplicates()
    scores = scores[
        scores.segment.isin(SEGMENTS)
        & np.isfinite(scores[list(PROBABILITY_COLUMNS)]).all(axis=1)
    ]
    predicted = np.array(SEGMENTS)[
        scores[list(PROBABILITY_COLUMNS)].to_numpy().argmax(axis=1)
    ]
    expected = scores.groupby(["model", "segment", predicted]).size().to_dict()
    assert (
        counts.set_index(["model", "segment", "predicted"]).n_rows.to_dict() == expected
    )
    np.testing.assert_allclose(counts.groupby(["model", "segment"]).share.sum(), 1)
