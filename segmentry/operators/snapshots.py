"""Joins and key audits for the monthly spend, member and balance snapshots."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from segmentry.functions.categories import decode_category
from segmentry.operators.joins import (
    get_latest_per_key,
    lookup_join,
    deduplicate_by_key,
)
from segmentry.operators.reshape import select_columns, stack
from segmentry.sources.schemas import SNAPSHOT_KEYS

_INGESTION_COLUMNS = ("file_name", "loaded_at")


def filter_by_month(snapshots: DataFrame, month: str) -> DataFrame:
    """Return the snapshots for the given month."""
    return snapshots.filter(col("base_month") == month)


def get_latest_balances(balances: DataFrame) -> DataFrame:
    """Return the latest version of each balance snapshot, by ``loaded_at``."""
    return get_latest_per_key(balances, SNAPSHOT_KEYS, ["loaded_at"])


def with_member_columns(
    snapshots: DataFrame,
    members: DataFrame,
    columns: Sequence[str] = ("segment",),
    matched: str | None = None,
) -> DataFrame:
    """Left join ``columns`` from the member snapshot for the same customer and month; unmatched rows get nulls.

    If ``matched`` is set, add a boolean column with that name indicating whether the row had a match.
    """
    lookup_df = deduplicate_by_key(
        select_columns(members, SNAPSHOT_KEYS, columns), SNAPSHOT_KEYS
    )
    if matched is None:
        return lookup_join(snapshots, [lookup_df], SNAPSHOT_KEYS)
    return lookup_join(
        snapshots, [lookup_df.withColumn(matched, lit(True))], SNAPSHOT_KEYS
    ).fillna({matched: False})


def customer_panel(
    spend: DataFrame, members: DataFrame, balances: DataFrame
) -> DataFrame:
    """Enrich each spend row with the member snapshot and latest balance for the same month.

    ``has_member`` and ``has_balance`` indicate which lookups matched. Each table is shuffled only once, because
    deduplication leaves the lookups partitioned by the join keys.
    """
    dfs_by_flag = {
        "has_member": deduplicate_by_key(members, SNAPSHOT_KEYS),
        "has_balance": get_latest_balances(balances),
    }
    lookup_dfs = [
        df.drop(*_INGESTION_COLUMNS).withColumn(flag, lit(True))
        for flag, df in dfs_by_flag.items()
    ]
    panel_df = lookup_join(
        spend.drop(*_INGESTION_COLUMNS), lookup_dfs, SNAPSHOT_KEYS
    ).fillna(False, list(dfs_by_flag))
    return select_columns(
        panel_df,
        [name for name in panel_df.columns if name not in dfs_by_flag],
        dfs_by_flag,
    )


def audit_snapshot_keys(
    tables: Mapping[str, DataFrame], member_table: str
) -> DataFrame:
    """Report duplicate and orphaned customer keys per ``table_name`` and month.

    Keys from all tables are counted in a single aggregation, so customers missing from ``member_table``
    are detected without a join.
    """
    table_names = list(tables)
    keys_df = stack(
        [
            tables[name].selectExpr(*SNAPSHOT_KEYS, f"{slot} AS slot")
            for slot, name in enumerate(table_names)
        ]
    )
    counts_sql = ", ".join(
        f"count_if(slot = {slot})" for slot in range(len(table_names))
    )
    key_counts_df = keys_df.groupBy(*SNAPSHOT_KEYS).agg(
        expr(f"array({counts_sql}) AS counts")
    )
    exploded_df = key_counts_df.selectExpr(
        *SNAPSHOT_KEYS,
        f"counts[{table_names.index(member_table)}] > 0 AS has_member",
        "posexplode(counts) AS (slot, n)",
    )
    audit_df = (
        exploded_df.filter("n > 0")
        .groupBy("slot", "base_month")
        .agg(
            expr("sum(n) AS n_rows"),
            expr("count(*) AS n_ids"),
            expr("count_if(n > 1) AS n_repeated_ids"),
            expr("count_if(NOT has_member) AS n_ids_without_member"),
            expr("min_by(id, (-n, id)) AS top_id"),
            expr("max(n) AS top_rows"),
        )
    )
    return audit_df.withColumn(
        "slot", decode_category("slot", table_names)
    ).withColumnRenamed("slot", "table_name")
