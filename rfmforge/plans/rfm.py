"""The whole RFM job: transactions in, customer table and segment summary out.

::

    scan -> map and type roles -> end-bound filter -> profile (one hash aggregate)
         -> exact quintile cuts (bounded, reuses the profile's shuffle)
         -> R, F, M scores -> tier and label -> customer table
                                              \\-> segment summary

Every mapped dimension is a key of both outputs.  Gaps run within the
customer, product and organization; country and customer type only break
ties between rows at the same time.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rfmforge.functions.ids import random_uid, repeatable_uid
from rfmforge.operators.cutpoints import approx_quintile_cutpoints, quintile_cutpoints
from rfmforge.operators.period import Period, explicit, resolve
from rfmforge.operators.profile import customer_profile
from rfmforge.operators.schema import mapped_dimensions, normalize
from rfmforge.operators.scoring import label, score
from rfmforge.operators.summary import segment_summary
from rfmforge.sources.files import read_transactions, write_csv
from rfmforge.sources.workspace import materialize


@dataclass
class RfmResult:
    """The outputs of one RFM run."""

    customers: DataFrame
    summary: DataFrame
    cuts: DataFrame
    period: Period | None


def segments(
    tx: DataFrame,
    period: Period,
    dims: Sequence[str] | None = None,
    gap_dims: Sequence[str] | None = None,
    cut_error: float | None = None,
    store_cuts: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Customer table (profile, scores, tier, label) of canonical transactions.

    ``dims`` defaults to every mapped dimension.  ``cut_error`` switches to
    approximate cuts with that relative rank error.  Returns the table and
    its cut points.  The profile is computed eagerly, once; with
    ``store_cuts`` the cut points are too, for tables that are read several times.
    """
    dims = mapped_dimensions(tx) if dims is None else tuple(dims)
    # The profile feeds three cut aggregates and the scoring; computing it
    # once into the checkpoint folder keeps the transactions to a single scan.
    prof = materialize(customer_profile(tx, period, dims, gap_dims))
    cuts = quintile_cutpoints(prof) if cut_error is None else approx_quintile_cutpoints(prof, relative_error=cut_error)
    if store_cuts:
        cuts = materialize(cuts.coalesce(1), "cuts")
    return label(score(prof, cuts)), cuts


def with_uid(customers: DataFrame, dims: Sequence[str] = (), repeatable: bool = False) -> DataFrame:
    """Put a ``uid`` column first: random per run, or a hash of the grain and period."""
    uid = repeatable_uid("track_id", *dims, "start_date", "end_date") if repeatable else random_uid("track_id", *dims)
    return customers.select(uid.alias("uid"), *customers.columns)


def empty_customers(tx: DataFrame, dims: Sequence[str]) -> DataFrame:
    """A customer table with no rows and the full schema (for a period without sales)."""
    day = explicit("1970-01-01", "1970-01-01")
    customers, _ = segments(tx.where(F.lit(False)), day, dims)
    return customers


def rfm(
    df: DataFrame,
    mapping: Mapping[str, str],
    start: str | None = None,
    end: str | None = None,
    days: int | str | None = None,
    whole_end_day: bool | None = None,
    repeatable_uid: bool = False,
    cut_error: float | None = None,
) -> RfmResult:
    """Turn raw transactions into the customer table and the segment summary.

    ``mapping`` is ``{source column: role}``; it is checked before any data is
    read.  The period is ``start`` to ``end`` (end bound at midnight unless
    ``whole_end_day``), or, when ``days`` is given, the trailing ``days`` up
    to the newest sale with the whole end day counted.
    """
    tx = normalize(df, mapping)
    if days is None and (start is None or end is None):
        raise ValueError("a period needs start and end dates, or trailing days")
    period = resolve(tx, start, end, days, whole_end_day)
    dims = mapped_dimensions(tx)
    if period is None:
        customers = empty_customers(tx, dims)
        cuts = quintile_cutpoints(customers)
    else:
        customers, cuts = segments(tx, period, dims, cut_error=cut_error, store_cuts=True)
    customers = with_uid(customers, dims, repeatable_uid)
    return RfmResult(customers, segment_summary(customers, dims), cuts, period)


def run_rfm_job(
    spark: SparkSession,
    source: str | DataFrame,
    mapping: Mapping[str, str],
    customers_path: str,
    summary_path: str,
    fmt: str = "parquet",
    start: str | None = None,
    end: str | None = None,
    days: int | str | None = None,
    whole_end_day: bool | None = None,
    mode: str = "append",
    single_file: bool = False,
    repeatable_uid: bool = False,
    schema: StructType | str | None = None,
    reader_options: Mapping[str, str] | None = None,
) -> RfmResult:
    """Run the job and write both outputs as CSV with a header.

    Profiles and cut points are computed once into the checkpoint folder; both
    writes and the returned table score that copy, so the written files and
    the returned rows agree (random uids included).  Any error propagates.
    Re-running with ``mode='append'`` adds a second copy to both folders;
    ``PeriodOutputs`` replaces a period instead.  ``schema`` and
    ``reader_options`` say how the files of ``source`` are read.
    """
    df = source if isinstance(source, DataFrame) else read_transactions(spark, source, fmt, schema, **(reader_options or {}))
    result = rfm(df, mapping, start, end, days, whole_end_day, repeatable_uid)
    write_csv(result.customers, customers_path, mode, single_file)
    write_csv(result.summary, summary_path, mode, single_file)
    return result
