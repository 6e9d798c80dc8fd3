"""Exact row numbers, ranks, running totals and medians without sorting a group in one task.

Rows are range-partitioned and materialized to scratch storage, which keeps partition assignments
stable across task retries. Each partition then needs only the totals of the preceding partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playshelf.operators.spread import skew_join
from playshelf.sources.scratch import materialize

Order = Sequence[Column | str]


def with_position(df: DataFrame, order_by: Order) -> DataFrame:
    """Add `position`, a global 1-based row number in the given order."""
    id_cols = {
        "_slice": F.spark_partition_id(),
        "_serial": F.monotonically_increasing_id(),
    }
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = materialize(sorted_df.withColumns(id_cols), "sorted")
    # `_serial` is consecutive within a partition, so each partition needs at most one offset.
    running_count = F.sum("_rows").over(Window.orderBy("_slice"))
    offsets = (
        numbered.groupBy("_slice")
        .agg(F.count("*").alias("_rows"), F.max("_serial").alias("_last"))
        .select("_slice", (running_count - F.col("_last")).alias("_shift"))
    )
    position = (F.col("_serial") + F.col("_shift")).alias("position")
    return numbered.join(F.broadcast(offsets), "_slice").select(*df.columns, position)


def with_running_totals(
    df: DataFrame, group: Sequence[str], order_by: Order, *measures: str
) -> DataFrame:
    """Add a running total and a group total for each non-null column in `measures`.

    `<measure>_so_far` includes the current row, and `<measure>_in_all` covers the whole group.
    """
    ranged = df.repartitionByRange(*group, *order_by).withColumn(
        "_slice", F.spark_partition_id()
    )
    staged = materialize(ranged, "sliced")
    join_key = F.struct("_slice", *group).alias("_piece")

    group_window = Window.partitionBy(*group)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    # Only a partition's first and last groups can span partitions, so each yields at most two rows.
    boundary_totals = (
        staged.groupBy("_slice", *group)
        .agg(*[F.sum(name).alias(name) for name in measures])
        .select(
            join_key,
            F.count("*").over(group_window).alias("_slices"),
            *[
                F.sum(name).over(preceding_window).alias(f"_earlier_{name}")
                for name in measures
            ],
            *[
                F.sum(name).over(group_window).alias(f"_total_{name}")
                for name in measures
            ],
        )
        .where("_slices > 1")
    )

    window = Window.partitionBy("_slice", *group)
    cumulative = window.orderBy(*order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    sums = []
    for name in measures:
        offset = F.coalesce(f"_earlier_{name}", F.lit(0))
        sums.append((offset + F.sum(name).over(cumulative)).alias(f"{name}_so_far"))
        sums.append(
            F.coalesce(f"_total_{name}", F.sum(name).over(window)).alias(
                f"{name}_in_all"
            )
        )
    # Each partition was written as one file and gets its own task; hashing would cause collisions.
    num_partitions = max(
        len(staged.inputFiles()), df.sparkSession.sparkContext.defaultParallelism
    )
    partitioned = staged.repartitionById(num_partitions, "_slice")
    joined = partitioned.select("*", join_key).join(
        F.broadcast(boundary_totals), "_piece", "left"
    )
    return joined.select(*df.columns, *sums)


def with_rank(
    df: DataFrame, group: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Add `rank` within each group by descending `value_cols`, leaving gaps after ties.

    Nulls rank last and tie. Ties are counted before sorting, and rows that share a frequent value
    stay distributed across tasks.
    """
    keys = [*group, *value_cols]
    counts = df.groupBy(*keys).agg(F.count("*").alias("n_rows"))
    # Wrap the keys in a struct to make the join null-safe.
    join_key = F.struct(*keys).alias("_tie")
    ranks = with_running_totals(
        counts, group, list(map(F.desc, value_cols)), "n_rows"
    ).select(join_key, "n_rows", F.expr("n_rows_so_far - n_rows + 1 AS rank"))
    ranked = skew_join(df.select("*", join_key), ranks, ["_tie"], df.columns, "left")
    return ranked.select(*df.columns, "rank")


def aggregate_median_and_sums(
    df: DataFrame, group: Sequence[str], value: str, **measures: Column | str
) -> DataFrame:
    """Compute each group's exact `median` and `count` of non-null values, and each measure's sum.

    For an even count, the median is the mean of the two middle values. Uses one pass over `df`.
    """
    value_totals = df.groupBy(*group, value).agg(
        F.count(value).alias("count"),
        *[F.sum(measure).alias(name) for name, measure in measures.items()],
    )
    is_middle_value = F.expr(
        "count_in_all BETWEEN 2 * (count_so_far - count) AND 2 * count_so_far"
    )
    return (
        with_running_totals(value_totals, group, [value], "count")
        .groupBy(*group)
        .agg(
            F.avg(F.when(is_middle_value, F.col(value))).alias("median"),
            *[F.sum(name).alias(name) for name in ("count", *measures)],
        )
    )


def top_n_per_group(
    df: DataFrame, group: Sequence[str], order_by: Order, n: int
) -> DataFrame:
    """Return the first `n` rows of each group with their 1-based `position`."""
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if n <= threshold:
        # Up to this threshold, Spark limits each group to `n` rows per task before the shuffle.
        position = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
        return df.withColumn("position", position).where(F.col("position") <= n)
    numbered = with_running_totals(
        df.withColumn("_rows", F.lit(1)), group, order_by, "_rows"
    )
    top_rows = numbered.where(F.col("_rows_so_far") <= n)
    return top_rows.select(
        *df.columns, F.col("_rows_so_far").cast("int").alias("position")
    )
