"""Resample rows into dense time series with one sum per key and calendar period.

Rows are first aggregated by key and period. Each key then has at most one value per period, regardless of its input
row count, so per-series arrays and window partitions are bounded by the calendar length and cannot be skewed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    inline,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    transform,
    try_element_at,
)

from ordermill.functions.arrays import nonzero_count
from ordermill.functions.nulls import all_not_null
from ordermill.functions.periods import TOTAL_LABEL, Calendar

CHANNEL_KEYS = ("is_total", "series")


def expand_to_channel_and_total(df: DataFrame) -> DataFrame:
    """Emit each row with a non-null channel twice: once for its channel's series and once for the total."""
    series_keys = array(
        struct(lit(False).alias("is_total"), col("channel").alias("series")),
        struct(lit(True).alias("is_total"), lit(TOTAL_LABEL).alias("series")),
    )
    return df.filter(col("channel").isNotNull()).select("*", inline(series_keys))


def resample_to_arrays(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    measures: Mapping[str, Column | str],
    calendar: Calendar,
) -> DataFrame:
    """Return one row per key with data in the calendar, with a zero-filled array of period sums for each measure."""
    period_sums = (
        df.filter(calendar.dates.contains(date_col))
        .filter(all_not_null(*keys, date_col))
        .groupBy(*keys, calendar.position_of(date_col).alias("position"))
        .agg(*[F.sum(measure).alias(name) for name, measure in measures.items()])
    )
    sparse_series = period_sums.groupBy(*keys).agg(
        *[
            map_from_entries(collect_list(struct("position", name))).alias(name)
            for name in measures
        ]
    )

    def to_dense_array(name: str) -> Column:
        positions = sequence(lit(0), lit(len(calendar) - 1))
        return transform(
            positions, lambda position: coalesce(try_element_at(name, position), lit(0))
        )

    return sparse_series.withColumns({name: to_dense_array(name) for name in measures})


def resample_to_rows(
    df: DataFrame,
    keys: Sequence[str],
    date_col: str,
    measures: Mapping[str, Column | str],
    calendar: Calendar,
) -> DataFrame:
    """Return `resample_to_arrays` in long format: one row per key and period, with `position` and a `period` label."""
    arrays = resample_to_arrays(df, keys, date_col, measures, calendar)
    exploded = arrays.select(
        *keys, posexplode(arrays_zip(*measures)).alias("position", "sums")
    )
    return exploded.select(
        *keys, "position", calendar.label_at(col("position")).alias("period"), "sums.*"
    )


@dataclass(frozen=True)
class SeriesSet:
    """Time series that share a calendar. `frame` has one row per series, with its `keys` and a `values` array."""

    frame: DataFrame
    keys: tuple[str, ...]
    calendar: Calendar

    @classmethod
    def from_rows(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        date_col: str,
        measure: str,
        calendar: Calendar,
    ) -> SeriesSet:
        arrays = resample_to_arrays(
            df, keys, date_col, {"values": col(measure).cast("double")}, calendar
        )
        return cls(arrays, tuple(keys), calendar)

    @property
    def length(self) -> int:
        return len(self.calendar)

    @property
    def window(self) -> WindowSpec:
        """Window spec that partitions the output of `points` by series."""
        return Window.partitionBy(*self.keys)

    def with_frame(self, frame: DataFrame) -> SeriesSet:
        return replace(self, frame=frame)

    def active_for(self, min_periods: int) -> SeriesSet:
        """Keep the series that are non-zero in at least `min_periods` periods."""
        return self.with_frame(
            self.frame.filter(nonzero_count(col("values")) >= min_periods)
        )

    def points(self, *extra_columns: str) -> DataFrame:
        """Explode to one row per series and period, with the keys, `extra_columns`, `position`, `value` and `period`."""
        exploded = self.frame.select(
            *self.keys, *extra_columns, posexplode("values").alias("position", "value")
        )
        return exploded.withColumn("period", self.calendar.label_at(col("position")))
