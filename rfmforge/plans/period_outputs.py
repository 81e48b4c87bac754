"""Outputs of the main job kept per period, so that rerunning a period replaces it as a whole."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType

from rfmforge.operators.period import Period
from rfmforge.sources.files import read_csv, write_csv

LOG_SCHEMA = "period string, seq long, folder string, part string"


def _key(period: Period) -> str:
    bounds = [str(period.start_time or period.start), str(period.end_time or period.end)]
    return " ".join([*bounds, "whole end day" if period.whole_end_day else "end at its time"])


class PeriodOutputs:
    """CSV tables under ``root``, one folder for each run of a period.

    A run writes all of its tables into a new folder and then names that
    folder in a commit log.  Readers follow the log, so they see either the
    previous run of a period or the complete new one, also when the new one is
    empty; a run that stops part-way is never seen.  Periods differ if their
    bounds or their end-day rule do.  One writer at a time; earlier folders stay.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root.rstrip("/")

    def _current(self) -> dict[str, Row]:
        """Latest entry of each period (the log has one small row for each period and run)."""
        try:
            log = self.spark.read.schema(LOG_SCHEMA).json(f"{self.root}/log")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return {r["period"]: r for r in log.orderBy("seq").collect()}

    def _commit(self, folder: str, parts: dict[Period, str | None]) -> None:
        """Name ``folder`` as the place of these periods.  One file holds all entries, so readers see all or none."""
        seq = max((r["seq"] for r in self._current().values()), default=0) + 1
        entries = self.spark.createDataFrame([(_key(p), seq, folder, part) for p, part in parts.items()], LOG_SCHEMA)
        entries.coalesce(1).write.mode("append").json(f"{self.root}/log")

    def replace(self, period: Period, customers: DataFrame, summary: DataFrame) -> None:
        """Make these tables the output of ``period``; other periods stay as they are."""
        folder = f"runs/{uuid.uuid4().hex}"
        write_csv(customers, f"{self.root}/{folder}/customers")
        write_csv(summary, f"{self.root}/{folder}/summary")
        self._commit(folder, {period: ""})

    def replace_all(self, periods: Sequence[Period], customers: DataFrame, summary: DataFrame) -> None:
        """Make these tables the output of all ``periods`` at once; others stay as they are.

        ``period_id`` in both is the period's place in ``periods``; it is not stored as a column.
        """
        folder = f"runs/{uuid.uuid4().hex}"
        write_csv(customers, f"{self.root}/{folder}/customers", partition_by=("period_id",))
        write_csv(summary, f"{self.root}/{folder}/summary", partition_by=("period_id",))
        filled = {r[0] for r in summary.select("period_id").distinct().collect()}
        self._commit(folder, {p: f"/period_id={i}" if i in filled else None for i, p in enumerate(periods)})

    def _read(self, table: str, schema: StructType | str) -> DataFrame:
        paths = [f"{self.root}/{r['folder']}/{table}{r['part']}" for r in self._current().values() if r["part"] is not None]
        return read_csv(self.spark, paths, schema) if paths else self.spark.createDataFrame([], schema)

    def customers(self, schema: StructType | str) -> DataFrame:
        """Customer tables of all periods."""
        return self._read("customers", schema)

    def summary(self, schema: StructType | str) -> DataFrame:
        """Segment summaries of all periods."""
        return self._read("summary", schema)
