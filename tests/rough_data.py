"""Build a copy of the test tables with edge-case rows appended. All edge-case values are synthetic."""

from __future__ import annotations

from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INFINITY = float("nan"), float("inf")

EDGE_CASE_MONTHS = ("201901", "201903", "201813", "2018-7", "", "000001")
EDGE_CASE_FILE_NAMES = (
    "201901_a+b%20[1] {x}*.parquet",
    "201813_x.parquet",
    "201807.PARQUET",
    "２０１８０７.parquet",
    "_201807.parquet",
)
# Deliberately malformed and borderline CSV lines.
EDGE_CASE_LINES = (
    '1,"",""" x"" ",-0,007,-1.50',
    '"2","a,b",nan,"3",,',
    '3,5" disk, padded ,1,2,3',
    "4,a,b,9223372036854775808,1,1",
    "5,a,b,-9223372036854775808,1,1",
    "6,a,b,1,1,1e3",
    "7,a,b,1,1,NaN",
    "8,a,b,+1,1,1",
    "9,a,b,１,1,1",
    "10,a,b, 1,1,1",
    "11,a,b,1.0,1,1",
    "12,a,b,1,1,.5",
    "13,a,b,1,1," + "9" * 400,
    ",a,b,1,1,1",
    ",,,,,",
    '14,"open,b,1,1,1',
    '15,"' + '""' * 20_000 + '",b,1,1,1',
    " ",
)


def _nullify_except(row: dict, *keep_columns: str) -> dict:
    return {
        name: value if name in keep_columns else None for name, value in row.items()
    }


def _make_spend_edge_cases(rows: list[dict]) -> list[dict]:
    first_row = rows[0]
    return [
        *(
            {**row, "base_month": month}
            for month in EDGE_CASE_MONTHS
            for row in rows[:40]
        ),
        *({**first_row, "file_name": name} for name in EDGE_CASE_FILE_NAMES),
        _nullify_except(first_row, "id", "base_month", "file_name", "loaded_at"),
        {
            **first_row,
            "amt_lump_r6m": 2**50,
            "cnt_credit_r6m": -(2**40),
            "months_since_credit": -3,
        },
        *[rows[-1]] * 900,
    ]


def _make_member_edge_cases(rows: list[dict]) -> list[dict]:
    edge_rows = [
        {**row, "base_month": "201901", "segment": segment}
        for row, segment in zip(rows[::97], ("A", "a", "D ", ""))
    ]
    return [
        *edge_rows,
        *edge_rows,
        {**_nullify_except(rows[0], "id"), "base_month": ""},
    ]


def _make_balance_edge_cases(rows: list[dict]) -> list[dict]:
    end_of_january = datetime(2019, 1, 31, 23, 59, 59, 999_999, UTC)
    null_rows = [
        {**_nullify_except(row, "id", "base_month"), "loaded_at": end_of_january}
        for row in rows[::211]
    ]
    return [*null_rows, *null_rows]


def _make_customer_edge_cases(rows: list[dict]) -> list[dict]:
    first_row = rows[0]
    return [
        {**_nullify_except(first_row, "segment"), "id": -first_row["id"]},
        {
            **first_row,
            "id": -first_row["id"] - 1,
            "employer": "\U0001f600",
            "rate_cash": INFINITY,
            "util_sales_r6m": NAN,
        },
        {
            **first_row,
            "id": -first_row["id"] - 2,
            "employer": "～",
            "billed_b5m": -1,
            "amt_offline_r6m": 0,
        },
    ]


def _make_class_score_edge_cases(rows: list[dict]) -> list[dict]:
    uniform_probs = {f"p_{letter}": 0.2 for letter in "abcde"}
    return [
        {**rows[0], **uniform_probs, "id": -1, "segment": "B"},
        {**rows[0], "id": -2, "p_c": INFINITY},
        *[{**rows[0], **uniform_probs, "model": "lonely", "segment": "C", "fold": 7}]
        * 50,
    ]


def _make_stage_score_edge_cases(rows: list[dict]) -> list[dict]:
    return [
        {"id": 1, "stage": "../no positives", "label": 0, "probability": 0.7},
        {"id": 1, "stage": "_hidden", "label": 1, "probability": 0.9},
        {"id": 1, "stage": "unusable", "label": 2, "probability": 0.5},
        {**rows[0], "id": -1, "probability": -INFINITY},
    ]


_EDGE_CASE_BUILDERS = {
    "spend_monthly": _make_spend_edge_cases,
    "member_monthly": _make_member_edge_cases,
    "balance_monthly": _make_balance_edge_cases,
    "train_features": _make_customer_edge_cases,
    "scoring_features": _make_customer_edge_cases,
    "cohort_roster": lambda rows: [
        {**rows[0], "segment": segment}
        for segment in ("D ", "", "A\nB", '"', *"B" * 200)
    ],
    "extract_lines": lambda _: [
        {"file_name": "odd.csv", "line_no": line_no, "line": line}
        for line_no, line in enumerate(EDGE_CASE_LINES, 2)
    ],
    "class_scores": _make_class_score_edge_cases,
    "stage_scores": _make_stage_score_edge_cases,
    "stage_votes": lambda _: [{"id": 1, "pred_e": 1, "pred_ab": 2, "pred_cd": 4}],
}


def write_dirty_copy(source_dir: str, target_dir: Path) -> None:
    """Copy the issuer's tables from ``source_dir`` to ``target_dir``, appending edge-case rows to each."""
    for name, build_edge_cases in _EDGE_CASE_BUILDERS.items():
        table = pq.read_table(Path(source_dir) / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            build_edge_cases(table.to_pylist()), table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_cases]), target_dir / f"{name}.parquet"
        )
