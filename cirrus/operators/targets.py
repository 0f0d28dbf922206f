"""Multi-horizon targets and naive baselines over the clean panel.

Labels look up the same station exactly ``h`` hours later, never the next row, so gaps give
NULL labels instead of mislabelled rows. All look-ups share one chunked window.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cirrus.config import TASKS, TEMPERATURE_HORIZONS
from cirrus.functions.codes import task_encoding
from cirrus.functions.derived import add_hours
from cirrus.operators.windows import at_offset, chunk_window, finish, halo_chunks

KEYS = ("location_id",)


def _col_name(src: str, offset: int) -> str:
    return f"_at_{src}_{'m' if offset < 0 else 'p'}{abs(offset)}"


def values_at_offsets(panel: DataFrame, lookups: Iterable[tuple[str, int]], time_col: str = "observation_time",
                      keys: Sequence[str] = KEYS) -> tuple[DataFrame, dict[tuple[str, int], str]]:
    """Add the value of each (column, offset hours) of the same series, NULL when absent.

    Returns the frame and the name given to each look-up. One shuffle and sort for all.
    """
    lookups = sorted(set(lookups))
    back = max([-o for _, o in lookups if o < 0], default=0)
    ahead = max([o for _, o in lookups if o > 0], default=0)
    chunked = halo_chunks(panel, time_col, lookback=back, lookahead=ahead)
    w = chunk_window(keys)
    by_offset: dict[int, list[str]] = {}
    for src, off in lookups:
        by_offset.setdefault(off, []).append(src)
    # One frame per distinct offset, carrying every column needed at that offset as a struct.
    frames = [at_offset(F.struct(*[F.col(c) for c in srcs]), w, off).alias(f"_row_{off}")
              for off, srcs in by_offset.items() if off != 0]
    wide = chunked.select("*", *frames)
    names = {}
    cols = []
    for src, off in lookups:
        name = _col_name(src, off)
        names[(src, off)] = name
        cols.append((F.col(f"_row_{off}")[src] if off != 0 else F.col(src)).alias(name))
    out = wide.select(*chunked.columns, *cols)
    return finish(out), names


def task_pairs(tasks: Iterable = TASKS) -> list[tuple[str, str, int]]:
    return [(t.name, t.source, h) for t in tasks for h in t.horizons]


def _pairs_array(pairs: list[tuple[str, str, int]], value_for) -> Column:
    return F.array(*[
        F.struct(F.lit(name).alias("task"), F.lit(h).cast("int").alias("horizon_hours"),
                 task_encoding(F.lit(name), value_for(src, h)).alias("value"))
        for name, src, h in pairs
    ])


def build_targets(panel: DataFrame, tasks: Iterable = TASKS) -> DataFrame:
    """Long-form labels: one row per panel row and task-horizon pair."""
    pairs = task_pairs(tasks)
    wide, names = values_at_offsets(panel, [(src, h) for _, src, h in pairs])
    arr = _pairs_array(pairs, lambda src, h: F.col(names[(src, h)]))
    return wide.select("location_id", "observation_time", F.inline(arr)).withColumnRenamed("value", "label")


def label_column(task: str, horizon: int) -> str:
    """The column of ``wide_targets`` that holds a task's label at a horizon."""
    return f"label_{task}_{horizon}h"


def wide_targets(panel: DataFrame, tasks: Iterable = TASKS) -> DataFrame:
    """One row per panel row with the labels of ``build_targets`` as columns."""
    pairs = task_pairs(tasks)
    wide, names = values_at_offsets(panel, [(src, h) for _, src, h in pairs])
    return wide.select("location_id", "observation_time", *[
        task_encoding(F.lit(name), F.col(names[(src, h)])).alias(label_column(name, h)) for name, src, h in pairs])


def persistence_forecast(panel: DataFrame, tasks: Iterable = TASKS) -> DataFrame:
    """The current value, encoded per task, as the forecast for every horizon."""
    pairs = task_pairs(tasks)
    arr = _pairs_array(pairs, lambda src, h: F.col(src))
    out = panel.select("location_id", "observation_time", F.inline(arr))
    return out.select(
        "location_id", "observation_time", "task", "horizon_hours",
        add_hours(F.col("observation_time"), F.col("horizon_hours")).alias("valid_time"),
        F.col("value").alias("forecast"))


def seasonal_offset(h: int, m: int) -> int:
    """Offset from the issue hour to the latest same-phase hour not after it."""
    return h - m * math.ceil(h / m)


def seasonal_naive_forecast(panel: DataFrame, horizons: Sequence[int] = TEMPERATURE_HORIZONS,
                            seasons: Sequence[int] = (24, 168), column: str = "temperature_2m") -> DataFrame:
    """Value one season before the valid time, for each horizon and season."""
    lookups = [(column, seasonal_offset(h, m)) for h in horizons for m in seasons]
    wide, names = values_at_offsets(panel.select("location_id", "observation_time", column), lookups)
    arr = F.array(*[
        F.struct(F.lit(h).cast("int").alias("horizon_hours"), F.lit(m).cast("int").alias("season_hours"),
                 F.col(names[(column, seasonal_offset(h, m))]).alias("forecast"))
        for h in horizons for m in seasons
    ])
    return wide.select("location_id", "observation_time", F.inline(arr))


def persistence_skill(panel: DataFrame, horizon: int = 24, column: str = "temperature_2m") -> DataFrame:
    """Per station, how well the value now predicts the value ``horizon`` hours later.

    The pair look-up is an equi-join on (station, hour), so the shuffle is spread by hour and
    a busy station is not funnelled into one task.
    """
    now = panel.select("location_id", "observation_time", F.col(column).alias("forecast")) \
        .filter(F.col("forecast").isNotNull())
    later = panel.select("location_id", add_hours(F.col("observation_time"), -horizon).alias("observation_time"),
                         F.col(column).alias("actual")).filter(F.col("actual").isNotNull())
    err = F.col("forecast") - F.col("actual")
    return now.join(later, ["location_id", "observation_time"]).groupBy("location_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(err).alias("bias"),
    )
