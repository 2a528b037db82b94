"""Compute refresh timer ticks from event times."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millweir.functions.times import (
    MICROS_PER_SECOND,
    floor_time,
    period_number,
    shift_time,
)
from millweir.sources.tables import create_empty_df

_TICKS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class Timer:
    """Fires at ``first_micros`` and then once per period. Never fires if ``first_micros`` is ``None``."""

    first_micros: int | None
    period_s: int

    @classmethod
    def starting_with(cls, versions_df: DataFrame, period_s: int) -> Timer:
        """Create a timer that starts when the first version of a lookup file is uploaded."""
        return cls(
            versions_df.agg(F.unix_micros(F.min("uploaded_ts"))).first()[0], period_s
        )

    def tick_for(self, timestamp: Column) -> Column:
        """Return the tick in the same epoch-aligned period as ``timestamp``, or null if there is none.

        The tick may fall before or after ``timestamp``.
        """
        if self.first_micros is None:
            return F.lit(None).cast("timestamp")
        tick = shift_time(
            floor_time(timestamp, self.period_s),
            self.first_micros % (self.period_s * MICROS_PER_SECOND),
        )
        return F.when(F.unix_micros(tick) >= self.first_micros, tick)

    def periods_of(self, df: DataFrame, time_col: str) -> range:
        """Return the period numbers from the earliest through the latest value of ``time_col``."""
        first, last = df.agg(
            *(
                period_number(agg_fn(time_col), self.period_s)
                for agg_fn in (F.min, F.max)
            )
        ).first()
        return range(0) if first is None else range(first, last + 1)

    def ticks(
        self, spark: SparkSession, stop_period: int, start_period: int | None = None
    ) -> DataFrame:
        """Return ``tick_ts`` for each tick in ``[start_period, stop_period)``, from the first tick by default."""
        if self.first_micros is None:
            return create_empty_df(spark, "tick_ts timestamp")
        first_period, offset = divmod(
            self.first_micros, self.period_s * MICROS_PER_SECOND
        )
        periods = range(
            first_period if start_period is None else max(first_period, start_period),
            stop_period,
        )
        periods_df = spark.range(
            periods.start,
            periods.stop,
            numPartitions=len(periods) // _TICKS_PER_TASK + 1,
        )
        return periods_df.select(
            F.timestamp_micros(
                F.col("id") * self.period_s * MICROS_PER_SECOND + offset
            ).alias("tick_ts")
        )

    def ticks_between(
        self, spark: SparkSession, earliest_micros: int | None, now_micros: int | None
    ) -> DataFrame:
        """Return all ticks up to and including ``now_micros``.

        If the timer starts at the epoch, ticks begin in the period containing ``earliest_micros``.
        """
        if now_micros is None:
            return create_empty_df(spark, "tick_ts timestamp")
        period_micros = self.period_s * MICROS_PER_SECOND
        first_period = (
            earliest_micros // period_micros if self.first_micros == 0 else None
        )
        ticks_df = self.ticks(spark, now_micros // period_micros + 1, first_period)
        return ticks_df.where(F.unix_micros("tick_ts") <= now_micros)
