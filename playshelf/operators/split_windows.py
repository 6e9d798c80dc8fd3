"""Window aggregates for groups that may be too large for one task.

A regular window sends all rows of a key to one task. Here, hot keys are split into buckets. Only
one summary row per bucket passes through the key's window, and is then joined back by bucket.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from playshelf.operators.hot_keys import is_hot

# Maps each name to its aggregate function and a null-safe function to merge two partial results.
_FUNCTIONS = {
    "min": (F.min, F.least),
    "max": (F.max, F.greatest),
    "sum": (F.sum, lambda left, right: F.coalesce(left + right, left, right)),
}


class WindowAggregate(NamedTuple):
    """An aggregate of `value` over all rows of a key, or those before or after the current row."""

    frame: Literal["all", "before", "after"]
    function: Literal["min", "max", "sum"]
    value: Column | str


@dataclass(frozen=True)
class SplitWindow:
    """A window partitioned by `key`, with `hot_keys` split into buckets by `piece`.

    `piece` is a non-null SQL expression. For the 'before' and 'after' frames it must be
    non-decreasing along `order`, such as a timestamp's date; for 'all' it may be any salt.
    """

    key: str
    hot_keys: Sequence[int]
    piece: str
    order: Sequence[str] = ()

    def aggregate(self, df: DataFrame, **aggregates: WindowAggregate) -> DataFrame:
        """Add a column for each aggregate."""
        if not self.hot_keys:
            return df.withColumns(self._within([self.key], aggregates))

        is_hot_key = is_hot(self.key, self.hot_keys)
        bucketed = df.withColumn(
            "_piece", F.when(is_hot_key, F.expr(self.piece)).otherwise(0)
        )
        bucket_keys = [self.key, "_piece"]
        within_bucket = self._within(bucket_keys, aggregates)
        per_bucket, across_buckets, combined = [], [], []
        for name, (frame, function, value) in aggregates.items():
            agg_func, combine = _FUNCTIONS[function]
            per_bucket.append(agg_func(value).alias(name))
            summary_window = _build_window_spec([self.key], ["_piece"], frame)
            across_buckets.append(agg_func(name).over(summary_window).alias(name))
            merge = F.coalesce if frame == "all" else combine
            combined.append(merge(F.col(name), within_bucket[name]).alias(name))
        summaries = bucketed.where(is_hot_key).groupBy(*bucket_keys).agg(*per_bucket)
        joined = bucketed.join(
            summaries.select(*bucket_keys, *across_buckets), bucket_keys, "left"
        )
        return joined.select(*df.columns, *combined)

    def _within(
        self, keys: Sequence[str], aggregates: dict[str, WindowAggregate]
    ) -> dict[str, Column]:
        return {
            name: _FUNCTIONS[function][0](value).over(
                _build_window_spec(keys, self.order, frame)
            )
            for name, (frame, function, value) in aggregates.items()
        }


def as_of_join(
    events: DataFrame,
    states: DataFrame,
    key: str,
    *,
    event_time: str,
    state_time: str,
    hot_keys: Sequence[int],
    span: int,
    then_by: Sequence[str] = (),
    tasks: int | None = None,
) -> DataFrame:
    """Join each event to its key's latest state at or before the event time, or nulls if none.

    `states` has one row per key and integer time. Events and states are unioned into one timeline,
    so cost grows with the sum of their sizes, not the product. Hot keys are split into time buckets
    of width `span`.

    Without hot keys, the result is partitioned by key (into `tasks` partitions if given) and sorted
    by key, time and the event columns `then_by`. A window in that order needs no shuffle or sort.
    """
    state = F.struct(
        state_time, *[c for c in states.columns if c not in (key, state_time)]
    )
    changes = states.select(
        key, F.col(state_time).alias(event_time), state.alias("_state")
    )
    timeline = events.unionByName(changes, allowMissingColumns=True)
    if tasks and not hot_keys:
        timeline = timeline.repartition(tasks, key)
    timeline = timeline.withColumn("_event", F.isnull("_state"))
    # State rows have null `then_by` columns, so they sort before all events with the same time.
    order_by = [event_time, *then_by, "_event"]
    window = SplitWindow(key, hot_keys, f"`{event_time}` div {span}", order_by)
    filled = window.aggregate(
        timeline, _in_force=WindowAggregate("before", "max", "_state")
    )
    return filled.where("_event").select(*events.columns, "_in_force.*")


def _build_window_spec(
    keys: Sequence[str], order_by: Sequence[str], frame: str
) -> WindowSpec:
    window = Window.partitionBy(*keys)
    if frame == "all":
        return window
    # Spark recomputes a frame of following rows for every row, so "after" reverses the order.
    direction = F.asc if frame == "before" else F.desc
    return window.orderBy(*map(direction, order_by)).rowsBetween(
        Window.unboundedPreceding, -1
    )
