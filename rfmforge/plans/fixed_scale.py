"""Score later customers against stored cut points, so that labels of different periods mean the same."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmforge.operators.cutpoints import quintile_cutpoints
from rfmforge.operators.period import Period
from rfmforge.operators.profile import customer_profile
from rfmforge.operators.scoring import label, score
from rfmforge.sources.workspace import materialize


def store_scale(tx: DataFrame, period: Period, path: str) -> None:
    """Write the cut points of ``period``, with its dates, to a new folder."""
    cuts = quintile_cutpoints(materialize(customer_profile(tx, period)))
    dated = {"start_date": F.lit(period.start), "end_date": F.lit(period.end)}
    cuts.withColumns(dated).coalesce(1).write.parquet(path)


def customers_on_scale(tx: DataFrame, period: Period, path: str) -> DataFrame:
    """The customer table of ``period``, scored against the cut points stored at ``path``.

    A customer's scores depend on its own purchases only.  No value passes a
    test against a NULL cut point.
    """
    cuts = tx.sparkSession.read.parquet(path).drop("start_date", "end_date")
    return label(score(customer_profile(tx, period), cuts))
