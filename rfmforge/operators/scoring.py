"""Scores, codes, tiers and behaviour labels.

Scores compare each measure with its cuts; the first true test wins:

=========== ========= ======================
test        r_score   f_score and m_score
=========== ========= ======================
x <= q20    5         1
x <= q40    4         2
x <= q60    3         3
x <= q80    2         4
otherwise   1         5
=========== ========= ======================

A NULL measure takes the last row.  So a customer whose amounts are all
NULL gets ``m_score`` 5, and a profile alone in its period scores ``511``.
Equal measures get equal scores; equal cuts skip a score (``ntile`` would
not).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rfmforge.functions.labels import behaviour_label, tier
from rfmforge.functions.money import integer_mean
from rfmforge.operators.cutpoints import wide_cuts

SCORE_COLUMNS = ("r_score", "f_score", "m_score", "rfm_score", "rfm_score_avg", "final_rfm_score")
LABEL_COLUMNS = ("segments", "sub_segments")


def _bins(measure: str, prefix: str, ascending: bool) -> Column:
    values = (1, 2, 3, 4) if ascending else (5, 4, 3, 2)
    last = 5 if ascending else 1
    tests = " ".join(f"WHEN {measure} <= _{prefix}{q} THEN {v}" for q, v in zip(("20", "40", "60", "80"), values))
    return F.expr(f"CAST(CASE {tests} ELSE {last} END AS INT)")


def score(profile: DataFrame, cuts: DataFrame, keys: Sequence[str] = (), broadcast_cuts: bool = False) -> DataFrame:
    """Add scores, the three-digit code, the score mean and the score sum.

    ``cuts`` is the long cut table (``keys``, ``measure``, ``q20`` ..).  Without
    ``keys`` it is one row once widened, and is broadcast to every profile row;
    with keys (such as a period id) it is joined on them, broadcast when
    ``broadcast_cuts`` says the caller has checked the table is small.
    """
    keys = tuple(keys)
    wide = wide_cuts(cuts, keys)
    wide = wide.select(*keys, *[F.col(c).alias(f"_{c}") for c in wide.columns if c not in keys])
    if keys:
        joined = profile.join(F.broadcast(wide) if broadcast_cuts else wide, list(keys), "left")
    else:
        joined = profile.crossJoin(F.broadcast(wide))
    r = _bins("recency", "r", ascending=False)
    f = _bins("frequency", "f", ascending=True)
    m = _bins("monetary_value", "m", ascending=True)
    scored = joined.withColumns({"r_score": r, "f_score": f, "m_score": m})
    total = F.col("r_score") + F.col("f_score") + F.col("m_score")
    scored = scored.withColumns(
        {
            "rfm_score": F.concat(
                F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")
            ),
            "rfm_score_avg": integer_mean(total, F.lit(3).cast("long")),
            "final_rfm_score": total.cast("int"),
        }
    )
    return scored.select(*profile.columns, *SCORE_COLUMNS)


def label(scored: DataFrame) -> DataFrame:
    """Add the value tier (``segments``) and behaviour label (``sub_segments``)."""
    return scored.withColumns(
        {
            "segments": tier(F.col("final_rfm_score")),
            "sub_segments": behaviour_label(F.col("r_score"), F.col("f_score"), F.col("m_score")),
        }
    )
