"""DuckDB SQL reference implementations of the roster profile jobs."""

from segmentry.plans.features_sql import MEMBER_RATIO_COLUMNS
from segmentry.plans.profiles_sql import box_stats_sql, cells
from segmentry.plans.snapshots_sql import BALANCE_UPSERT, IS_LABELLED, MEMBERS


def roster_profile_sql(features_query: str) -> str:
    """Build SQL for box plot statistics per roster segment, given a query that returns ``id`` and the features."""
    joined_query = f"SELECT * EXCLUDE (id) FROM cohort_roster JOIN ({features_query}) USING (id) WHERE {IS_LABELLED}"
    return box_stats_sql(cells(joined_query, "segment"))


COHORT_BALANCE_PROFILE = roster_profile_sql(
    f"SELECT * EXCLUDE (base_month, loaded_at) FROM ({BALANCE_UPSERT}) WHERE base_month = '201812'"
)

COHORT_MEMBER_PROFILE = roster_profile_sql(
    f"""SELECT id, sex_code, is_loan_eligible, tenure_months, is_delinquent, cancels_first_year, cancels_total,
               amt_credit_debit_r3m, {MEMBER_RATIO_COLUMNS}
        FROM {MEMBERS} WHERE base_month = '201812'"""
)
