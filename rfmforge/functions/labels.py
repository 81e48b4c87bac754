"""Value tiers and behaviour labels for three-digit RFM codes.

A code is the recency, frequency and monetary scores (each 1 to 5) written
in that order, such as ``"543"``.  The label of a code comes from the grid
below; the tier comes from the sum of the three scores.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Tier names and the highest score sum each one covers (sums run 3 to 15).
LOW_TIER = "Low Value Segment"  # sums 3 to 6
MID_TIER = "Mid Value Segment"  # sums 7 to 10
HIGH_TIER = "High Value Segment"  # sums 11 to 15

# Behaviour labels.  Each row is (recency score, frequency scores, labels for
# monetary scores 1, 2, 3, 4 and 5).  The twelve rows cover all 125 codes.
LABEL_GRID = [
    (5, (5,), ("Faithful", "Potential Loyalist", "Loyal", "Loyal", "Champions")),
    (5, (4,), ("Faithful", "Potential Loyalist", "Loyal", "Loyal", "New")),
    (5, (3,), ("Price Sensitive", "Potential Loyalist", "Loyal", "Loyal", "Loyal")),
    (5, (1, 2), ("Price Sensitive", "Price Sensitive", "Faithful", "New", "New")),
    (4, (4, 5), ("Faithful", "Potential Loyalist", "Loyal", "Loyal", "Loyal")),
    (4, (3,), ("Price Sensitive", "Potential Loyalist", "Recent", "Loyal", "Loyal")),
    (4, (1, 2), ("Price Sensitive", "Price Sensitive", "Faithful", "Recent", "Recent")),
    (3, (3, 4, 5), ("Promising", "Potential Loyalist", "Potential Loyalist", "Potential Loyalist", "Potential Loyalist")),
    (3, (1, 2), ("Promising", "Promising", "Faithful", "Faithful", "Promising")),
    (2, (1, 2, 3, 4, 5), ("At Risk", "At Risk", "At Risk", "At Risk", "At Risk")),
    (1, (2, 3, 4, 5), ("Inactive", "Inactive", "Hibernating", "Hibernating", "Hibernating")),
    (1, (1,), ("Inactive", "Inactive", "Hibernating", "Cant Lose Them", "Cant Lose Them")),
]


def label_table() -> dict[str, str]:
    """All 125 codes and their behaviour labels."""
    table: dict[str, str] = {}
    for r, fs, by_m in LABEL_GRID:
        for f in fs:
            for m, name in enumerate(by_m, start=1):
                table[f"{r}{f}{m}"] = name
    return table


def tier_of_sum(total: int) -> str:
    """The value tier of a score sum."""
    if total <= 6:
        return LOW_TIER
    if total <= 10:
        return MID_TIER
    return HIGH_TIER


def tier(score_sum: Column) -> Column:
    """Value tier of the sum of the three scores."""
    return (
        F.when(score_sum <= 6, F.lit(LOW_TIER))
        .when(score_sum <= 10, F.lit(MID_TIER))
        .otherwise(F.lit(HIGH_TIER))
    )


def _sql_text(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def _labels_in_code_order() -> list[str]:
    table = label_table()
    return [table[f"{a}{b}{c}"] for a in range(1, 6) for b in range(1, 6) for c in range(1, 6)]


def behaviour_label(r: Column, f: Column, m: Column) -> Column:
    """Behaviour label of the scores, looked up by position in a 125-entry array.

    Indexing an array literal is a constant-time lookup that stays inside
    whole-stage code generation.  The array is one SQL literal, so building
    it costs a single call into Spark.
    """
    labels = F.expr("array(" + ", ".join(_sql_text(x) for x in _labels_in_code_order()) + ")")
    position = (r - 1) * 25 + (f - 1) * 5 + (m - 1) + 1
    return F.element_at(labels, position.cast("int"))
