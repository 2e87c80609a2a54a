"""Rule-based customer classification from RFM scores."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import expr

from segmentry.functions.categories import decode_category
from segmentry.functions.columns import quoted
from segmentry.operators.rfm import SCORES


@dataclass(frozen=True)
class RuleSet:
    """Ordered (label, SQL condition) rules over the scores {r}, {f} and {m}. The first matching rule applies."""

    rules: Sequence[tuple[str, str]]
    fallback: str = "other"

    @property
    def labels(self) -> list[str]:
        """The labels in rule order, followed by the fallback. Reports use the same order."""
        return [label for label, _ in self.rules] + [self.fallback]

    def code(self, score_cols: Sequence[str] = SCORES) -> Column:
        """Return the 0-based index of each row's label, given the three score column names."""
        placeholders = dict(zip("rfm", map(quoted, score_cols)))
        branches = " ".join(
            f"WHEN {condition.format(**placeholders)} THEN {code}"
            for code, (_, condition) in enumerate(self.rules)
        )
        return expr(f"CASE {branches} ELSE {len(self.rules)} END")

    def label(self, score_cols: Sequence[str] = SCORES) -> Column:
        """Return each row's label, given the three score column names."""
        return decode_category(self.code(score_cols), self.labels)


# Campaign tiers, based on six-month scores.
TIER_RULES = RuleSet(
    [
        ("vip", "{r} = 4 AND {f} = 4 AND {m} = 4"),
        ("excellent", "{r} = 4 AND {f} >= 3 AND {m} >= 3"),
        ("loyal", "{r} >= 3 AND {f} >= 3 AND {m} >= 2"),
        ("potential_loyal", "{r} >= 3 AND {f} <= 3 AND {m} >= 3"),
        ("new", "{r} = 4 AND {f} <= 2 AND {m} <= 2"),
        ("needs_attention", "{r} >= 2 AND ({f} >= 2 OR {m} >= 2)"),
        ("at_risk", "{r} <= 3 AND {f} <= 2 AND {m} <= 2"),
    ]
)

# Lifecycle classes, based on twelve-month scores.
LIFECYCLE_RULES = RuleSet(
    [
        ("vip", "{r} = 4 AND {f} = 4 AND {m} = 4"),
        ("loyal", "{r} >= 2 AND {f} >= 3 AND {m} = 4"),
        ("potential_loyal", "{r} >= 3 AND {f} <= 3 AND {m} <= 3"),
        ("needs_attention", "{r} >= 3 AND {f} >= 3 AND {m} >= 3"),
        ("about_to_sleep", "{r} = 2 AND {f} <= 3 AND {m} <= 3"),
        ("at_risk", "{r} <= 3 AND {f} >= 2 AND {m} >= 2"),
        ("churned", "{r} <= 2 AND {f} <= 2 AND {m} <= 2"),
    ]
)

# Customer types, based on scores where r measures tenure. Low usage indicates onboarding for a recent
# customer, but churn risk for a long-tenured one.
TENURE_TYPE_RULES = RuleSet(
    [
        ("vip", "{r} >= 3 AND {f} = 4 AND {m} = 4"),
        ("loyal", "{f} >= 3 AND {m} >= 3"),
        ("at_risk", "{r} >= 3 AND {f} <= 2 AND {m} <= 2"),
        ("new", "{r} = 1 AND {f} <= 2 AND {m} <= 2"),
        ("needs_attention", "{f} = 1 OR {m} = 1"),
    ]
)
