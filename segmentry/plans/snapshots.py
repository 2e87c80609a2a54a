"""Jobs that load, merge, join and audit the monthly snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from segmentry.functions.months import utc_month
from segmentry.operators import snapshots
from segmentry.operators.counts import count_by
from segmentry.operators.materialize import collect_small, create_small_df
from segmentry.operators.reshape import preview, select_columns, stack
from segmentry.reporting import log, write_report
from segmentry.sources import extracts, files, schemas
from segmentry.sources.deliveries import list_deliveries, read_deliveries
from segmentry.sources.scratch import resolve_output_dir
from segmentry.sources.stored_table import StoredTable, hash_partition_id
from segmentry.sources.tables import read_table, write_month_partitions, write_table

# Use far more hash partitions than months, so that nearly every month gets its own partition.
_MONTH_PARTITIONS = 65_536


def merge_monthly_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    expected: StructType | str | None = None,
) -> DataFrame:
    """Merge a directory of monthly deliveries into the month-partitioned ``merged`` table and return the stored table.

    The month comes from the file name, so late-arriving rows are assigned their delivery's month. Parquet files
    without a month prefix are rejected with a warning, and other files are skipped. Columns in the ``expected``
    schema are always present. A rerun overwrites the whole table, so a removed file leaves no stale rows.
    Writes the ``deliveries``, ``shape`` and ``preview`` reports.
    """
    listing = list_deliveries(spark, input_dir)
    if listing.rejected:
        log.warning(
            "rejected, as their names start with no month: %s",
            ", ".join(listing.rejected),
        )
    deliveries_df = read_deliveries(spark, input_dir, listing.accepted, expected)
    merged_df = write_month_partitions(
        deliveries_df, output_dir, "merged", keep_other_months=False
    )

    file_statuses = [
        (name, status)
        for status in ("accepted", "rejected", "skipped")
        for name in getattr(listing, status)
    ]
    shape = [(merged_df.count(), len(merged_df.columns))]
    write_report(
        create_small_df(spark, file_statuses, "file_name string, fate string"),
        output_dir,
        "deliveries",
    )
    write_report(
        create_small_df(spark, shape, "n_rows bigint, n_columns int"),
        output_dir,
        "shape",
    )
    write_report(
        preview(merged_df, ["base_month", merged_df.columns[0]]), output_dir, "preview"
    )
    return merged_df


def load_extract_lines(lines_df: DataFrame, output_dir: str) -> DataFrame:
    """Parse headerless extract lines into the ``extract`` table, quarantining malformed ones in ``malformed_lines``.

    Returns the union of both stored tables.
    """
    parsed_df = extracts.parse_lines(lines_df, schemas.EXTRACT)
    valid_df = write_table(
        parsed_df.filter("valid").drop("valid", "bad_line"), output_dir, "extract"
    )
    malformed_df = write_table(
        parsed_df.filter("NOT valid").select("file_name", "bad_line"),
        output_dir,
        "malformed_lines",
    )
    write_report(count_by(malformed_df, "file_name"), output_dir, "malformed_per_file")
    combined_df = stack(
        [
            valid_df.withColumn("valid", lit(True)),
            malformed_df.withColumn("valid", lit(False)),
        ]
    )
    return select_columns(combined_df, parsed_df.columns)


def load_extract_files(
    spark: SparkSession, input_dir: str, output_dir: str
) -> DataFrame:
    """Load a directory of raw CSV feature extracts into a typed table, quarantining malformed lines."""
    return load_extract_lines(extracts.read_lines(spark, input_dir), output_dir)


def csv_extract_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw CSV lines stored in the ``extract_lines`` table, quarantining malformed lines."""
    lines_df = read_table(spark, data_dir, "extract_lines").filter("line_no != 1")
    return load_extract_lines(
        lines_df, resolve_output_dir(spark, output_dir, "extract")
    )


def attach_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every spend snapshot with the customer's segment for that month, keeping unlabelled customers."""
    spend = read_table(spark, data_dir, "spend_monthly").select(
        *schemas.SNAPSHOT_KEYS, "amt_lump_r6m"
    )
    return snapshots.with_member_columns(
        spend, read_table(spark, data_dir, "member_monthly"), matched="matched"
    )


def customer_panel(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join spend, member and balance snapshots into ``customer_panel``, overwriting the affected month partitions."""
    source_dfs = (
        read_table(spark, data_dir, f"{name}_monthly")
        for name in ("spend", "member", "balance")
    )
    panel = snapshots.customer_panel(*source_dfs)
    return write_month_partitions(
        panel, resolve_output_dir(spark, output_dir, "panel"), "customer_panel"
    )


def snapshot_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the snapshot join keys: each customer and month should be unique and have a matching member row."""
    table_names = ("spend_monthly", "member_monthly", "balance_monthly")
    return snapshots.audit_snapshot_keys(
        {name: read_table(spark, data_dir, name) for name in table_names},
        "member_monthly",
    )


def balance_history(spark: SparkSession, folder: str) -> StoredTable:
    """Return the stored table that holds the latest balance for each customer and month."""
    path = files.child(folder, "balance_history")
    return StoredTable(
        spark, path, schemas.BALANCE, hash_partition_id("base_month", _MONTH_PARTITIONS)
    )


def merge_balance_delivery(
    history: StoredTable, delivery: DataFrame, name: str | None = None
) -> None:
    """Upsert one delivery of snapshots and corrections, rewriting only the affected month partitions."""
    history.merge(delivery, schemas.SNAPSHOT_KEYS, ["loaded_at"], name)


def balance_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert balances into the history table, one delivery per calendar month of ``loaded_at``, and return the table.

    A delivery is identified by its month and a fingerprint of its rows, so a restart skips deliveries that
    were already applied but reprocesses any that have gained rows since.
    """
    balances = read_table(spark, data_dir, "balance_monthly")
    history = balance_history(spark, resolve_output_dir(spark, output_dir, "balances"))
    deliveries_df = balances.groupBy(utc_month("loaded_at").alias("month")).agg(
        expr("min(unix_micros(loaded_at)) AS first"),
        expr("max(unix_micros(loaded_at)) AS last"),
        expr(
            "sum(CAST(xxhash64(id, base_month, loaded_at) AS DECIMAL(28))) AS fingerprint"
        ),
    )
    applied_ids = history.applied()
    for month, start_micros, end_micros, fingerprint in sorted(
        collect_small(deliveries_df, "deliveries")
    ):
        delivery_id = f"{month}:{fingerprint}"
        if delivery_id not in applied_ids:
            # Unlike a filter on the derived month, a timestamp range is pushed down to the Parquet scan.
            range_predicate = f"loaded_at BETWEEN timestamp_micros({start_micros}) AND timestamp_micros({end_micros})"
            merge_balance_delivery(
                history, balances.filter(range_predicate), delivery_id
            )
            log.info("merged the balances issued in %s", month)
    return history.read()
