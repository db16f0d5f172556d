"""The inputs and dates of one run over a folder of tables."""

from __future__ import annotations

import datetime as _dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.catalogue import analysis_window
from shelfwise.sources.partitions import as_date
from shelfwise.sources.tables import read_table


class Run:
    """Tables under ``root`` and the run's dates.

    ``end`` defaults to the newest catalogue snapshot date (one small
    aggregate over the snapshot column); ``start`` follows
    :func:`shelfwise.operators.catalogue.analysis_window`, so a snapshot at
    the end of June analyses July to June.  Views use the 91 days before
    ``end + 1``.
    """

    def __init__(self, spark: SparkSession, root: str, end=None, start=None, years: int = 1):
        self.spark = spark
        self.root = root.rstrip("/")
        self._end = as_date(end) if end is not None else None
        self._start = as_date(start) if start is not None else None
        self.years = years

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def end(self) -> _dt.date:
        if self._end is not None:
            return self._end
        return as_date(self.table("skus").agg(F.max("dt")).first()[0])

    @cached_property
    def start(self) -> _dt.date:
        if self._start is not None:
            return self._start
        return analysis_window(end=self.end, years=self.years)[0]

    @property
    def as_of(self) -> _dt.date:
        return self.end + _dt.timedelta(days=1)
