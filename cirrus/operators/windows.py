"""Skew-safe time windows over per-station hourly series.

A plain ``Window.partitionBy('location_id')`` sends a station's whole history to one task, so a
single busy station could hold a third of all rows in one sort. Instead, every hourly window in
this library runs over ``(keys, chunk)`` partitions, where a chunk is a fixed span of hours.
Rows near a chunk edge are copied into the neighbouring chunk as a *halo*, so a frame that
looks back (or ahead) up to ``halo`` hours still sees every row it needs. Only the home copy of
each row is kept afterwards. Each task then holds at most ``chunk_hours + halo`` hours of one
station, whatever the skew, and all frames that share the partition and order spec run in a
single shuffle and sort.

Prefix quantities that are not bounded by a fixed look-back (the previous distinct time, a
running maximum) use a two-level scan: an aggregate per chunk, a small window over chunk
summaries, and a window inside each chunk seeded with the carry from earlier chunks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cirrus.functions.derived import hour_index

DEFAULT_CHUNK_HOURS = 720
HOUR = "_hour"
CHUNK = "_chunk"
HOME = "_home"


def with_hour(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumn(HOUR, hour_index(time_col))


def halo_chunks(df: DataFrame, time_col: str, lookback: int = 0, lookahead: int = 0,
                chunk_hours: int = DEFAULT_CHUNK_HOURS) -> DataFrame:
    """Assign each row to its home chunk plus halo copies.

    Adds ``_hour`` (hours since epoch), ``_chunk`` and ``_home``. A row is copied into the next
    chunk when it lies in the last ``lookback`` hours of its own, and into the previous chunk
    when it lies in the first ``lookahead`` hours.
    """
    if lookback > chunk_hours or lookahead > chunk_hours:
        raise ValueError("halo must not exceed the chunk length")
    out = df if HOUR in df.columns else with_hour(df, time_col)
    home = F.floor(F.col(HOUR) / chunk_hours).cast("long")
    offset = F.col(HOUR) - home * chunk_hours
    targets = [F.struct(home.alias("c"), F.lit(True).alias("h"))]
    if lookback > 0:
        targets.append(F.when(offset >= chunk_hours - lookback,
                              F.struct((home + 1).alias("c"), F.lit(False).alias("h"))))
    if lookahead > 0:
        targets.append(F.when(offset < lookahead,
                              F.struct((home - 1).alias("c"), F.lit(False).alias("h"))))
    exploded = out.withColumn("_t", F.explode(F.filter(F.array(*targets), lambda x: x.isNotNull())))
    return exploded.withColumn(CHUNK, F.col("_t.c")).withColumn(HOME, F.col("_t.h")).drop("_t")


def chunk_window(keys: Sequence[str]) -> WindowSpec:
    """Partition spec shared by every hourly frame: keys plus chunk, ordered by hour."""
    return Window.partitionBy(*keys, CHUNK).orderBy(HOUR)


def at_offset(col: str | Column, w: WindowSpec, k: int) -> Column:
    """Value exactly ``k`` hours away (negative = earlier) within the same series, or NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.first(c).over(w.rangeBetween(k, k))


def full_window_stats(col: str, w: WindowSpec, n: int) -> tuple[Column, Column, Column]:
    """Mean, sample deviation and complete-flag of ``col`` over the previous ``n`` hours."""
    frame = w.rangeBetween(-n, -1)
    c = F.col(col)
    complete = F.count(c).over(frame) == n
    return F.avg(c).over(frame), F.stddev_samp(c).over(frame), complete


def finish(df: DataFrame) -> DataFrame:
    """Keep the home copy of each row and drop the chunk helper columns."""
    return df.filter(F.col(HOME)).drop(HOME, CHUNK, HOUR)


def prefix_max(df: DataFrame, keys: Sequence[str], ts_col: str, value: Column, out_col: str,
               inclusive: bool = False, chunk_seconds: int = DEFAULT_CHUNK_HOURS * 3600) -> DataFrame:
    """Running maximum of ``value`` (a timestamp) over rows of the same key ordered by ``ts_col``.

    ``inclusive`` takes rows up to and including the row's own time, otherwise strictly earlier
    times. A two-level prefix scan: within each (key, time chunk) a running window, and for the
    first rows of a chunk the maximum of every earlier chunk of the key, read from a small
    per-chunk summary.
    """
    micros = F.unix_micros(F.col(ts_col))
    chunk = F.floor(micros / F.lit(chunk_seconds * 1_000_000)).cast("long")
    base = df.withColumn("_us", micros).withColumn("_pc", chunk).withColumn("_v", F.unix_micros(value))
    summary = base.groupBy(*keys, "_pc").agg(F.max("_v").alias("_cmax"))
    carry_w = Window.partitionBy(*keys).orderBy("_pc").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.withColumn("_carry", F.max("_cmax").over(carry_w)).drop("_cmax")
    upper = 0 if inclusive else -1
    inner_w = Window.partitionBy(*keys, "_pc").orderBy("_us").rangeBetween(Window.unboundedPreceding, upper)
    within = base.withColumn("_within", F.max("_v").over(inner_w))
    joined = within.join(carry, on=[*keys, "_pc"], how="left")
    best = F.greatest(F.col("_within"), F.col("_carry"))
    return joined.withColumn(out_col, F.timestamp_micros(best)).drop("_us", "_pc", "_v", "_within", "_carry")


def previous_time(df: DataFrame, keys: Sequence[str], ts_col: str, out_col: str = "prev_time",
                  chunk_seconds: int = DEFAULT_CHUNK_HOURS * 3600) -> DataFrame:
    """Greatest earlier ``ts_col`` value of the same key (strictly before), or NULL."""
    return prefix_max(df, keys, ts_col, F.col(ts_col), out_col, inclusive=False, chunk_seconds=chunk_seconds)
