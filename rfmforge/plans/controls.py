"""Checks that nothing goes missing between the sources and the customer tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rfmforge.functions.money import partial_sums, rounded_sum
from rfmforge.operators.period import Period
from rfmforge.sources.workspace import materialize

FATES = ("no_time", "before_period", "after_period", "no_customer", "counted")


def account_for_lines(tx: DataFrame, period: Period, customers: DataFrame) -> DataFrame:
    """``fate, lines, without_amount, gross``: what became of every line in a job over ``period``.

    Each line has the first fate of ``FATES`` that applies, and every fate has
    a row.  Raises ``ValueError`` if the job's ``customers`` do not hold
    exactly the counted lines.
    """
    ts = F.col("tranx_date")
    fate = (
        F.when(ts.isNull(), "no_time").when(ts < period.start_ts(), "before_period").when(~period.upper(ts), "after_period")
        .when(F.col("track_id").isNull(), "no_customer").otherwise("counted")
    )
    found = tx.groupBy(fate.alias("fate")).agg(
        F.count("*").alias("lines"), F.count_if(F.col("amount").isNull()).alias("without_amount"), *partial_sums("amount", "gross")
    )
    fates = tx.sparkSession.createDataFrame([(f,) for f in FATES], "fate string")
    none = F.lit(0).cast("long")
    accounts = fates.join(found, "fate", "left").select(
        "fate", F.coalesce("lines", none).alias("lines"), F.coalesce("without_amount", none).alias("without_amount"),
        F.coalesce(rounded_sum("gross"), F.lit(0.0)).alias("gross"),
    )
    accounts = materialize(accounts, "line-accounts")
    counted = accounts.where("fate = 'counted'").first()["lines"]
    held = customers.agg(F.sum("frequency")).first()[0] or 0
    if counted != held:
        raise ValueError(f"{counted} lines of known customers fall in the period, but the customer table holds {held}")
    return accounts


# Tab to carriage return, and the space.
_SPACE = r"[\x09-\x0D\x20]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _bare(spelling: str):
    return F.translate(F.regexp_replace(spelling, f"^{_SPACE}|{_SPACE}$", ""), _UPPER, _LOWER)


def id_spellings(sources: dict[str, DataFrame], registered: DataFrame) -> DataFrame:
    """Every spelling of a customer id in ``sources``, how often each source has it, and the registered id it stands for.

    ``sources`` maps the name of a count to a table with column ``spelling``;
    ``registered`` has ``buyer_id``.  Spellings belong together if they differ only in
    outer white space and the case of A-Z.  Where several registered ids belong together
    with one, only an equal one counts.  NULL and blank ids are left out.
    """
    counts = [
        df.groupBy("spelling").agg(*[F.count(F.lit(1) if name == own else F.lit(None)).alias(name) for name in sources])
        for own, df in sources.items()
    ]
    spellings = reduce(DataFrame.unionByName, counts).groupBy("spelling").agg(*[F.sum(name).alias(name) for name in sources])
    spellings = materialize(spellings.withColumn("bare", _bare("spelling")).where("bare != ''"), "id-spellings")
    together = spellings.groupBy("bare").agg(F.count("*").alias("spellings"))
    known = registered.select("buyer_id", _bare("buyer_id").alias("bare")).distinct()
    only = known.groupBy("bare").agg(F.count("*").alias("ids"), F.min("buyer_id").alias("only_id"))
    equal = known.select(F.col("buyer_id").alias("spelling"), F.col("buyer_id").alias("equal_id"))
    found = spellings.join(together, "bare").join(only, "bare", "left").join(equal, "spelling", "left")
    return found.select("spelling", *sources, "spellings", F.when(F.col("ids") == 1, F.col("only_id")).otherwise(F.col("equal_id")).alias("registered_id"))
