"""Store loads with evolving schemas as one table and profile their columns."""

from collections import defaultdict
from collections.abc import Collection, Iterable, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from playshelf.concurrency import run_concurrently
from playshelf.operators.lookups import broadcast_if_small
from playshelf.plans.games import number_loads
from playshelf.sources.constants import constant_rows
from playshelf.sources.inputs import read_all_columns
from playshelf.sources.partitioned import (
    BY_LOAD,
    PartitionedTable,
    Partitioning,
    read_folders,
)
from playshelf.sources.scratch import materialize, output_folder

# The loads that contain a value are tracked in a bigint bitmask.
_LOADS_PER_MASK = 64

# An all-null helper column whose null count gives the row count.
_BLANK = "_blank"


def games_field_addition(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Add a load with new columns to the stored loads, and profile each column per load.

    Only new or changed loads are written. A load added on a previous night keeps its own
    schema when it later appears in the history.
    """
    root = f"{output_folder(spark, output_dir)}/history/game_loads"
    history = read_all_columns(spark, data_dir, "games_history")
    current_load = read_all_columns(spark, data_dir, "games")
    # Manually patched rows have alphabetic load ids, which sort after the real, numeric one.
    current_load_id = str(current_load.agg(F.min("load_id")).first()[0])
    added_table = PartitionedTable(
        spark, f"{root}/added", Partitioning("night", F.lit(current_load_id))
    )
    history_table = PartitionedTable(spark, f"{root}/earlier", BY_LOAD)
    other_loads = _read_with_merged_schema(
        spark, added_table.folders(set(added_table.partitions()) - {current_load_id})
    )

    def write_history() -> None:
        to_write = history
        if stored_fingerprints := _compute_load_fingerprints(
            other_loads + _read_with_merged_schema(spark, history_table.folders()),
            history.columns,
        ):
            incoming_fingerprints = _compute_load_fingerprints(
                [history], history.columns
            )
            to_write = history.where(
                _is_in_loads(
                    id
                    for id in incoming_fingerprints
                    if incoming_fingerprints[id] != stored_fingerprints.get(id)
                )
            )
        history_table.replace_partitions(to_write)

    def write_current_load() -> None:
        stored_fingerprints = _compute_load_fingerprints(
            _read_with_merged_schema(spark, added_table.folders([current_load_id])),
            current_load.columns,
        )
        if (
            not stored_fingerprints
            or stored_fingerprints
            != _compute_load_fingerprints([current_load], current_load.columns)
        ):
            added_table.replace_partitions(current_load)

    run_concurrently(spark, [write_history, write_current_load])
    is_superseded = _is_in_loads(history_table.partitions())
    stored_dfs = _read_with_merged_schema(
        spark, history_table.folders() + added_table.folders([current_load_id])
    )
    stored_dfs += [df.where(~is_superseded) for df in other_loads]
    # An empty load writes no files, but its columns must still be included.
    union_by_name = partial(DataFrame.unionByName, allowMissingColumns=True)
    loads = reduce(
        union_by_name, [history.limit(0), current_load.limit(0), *stored_dfs]
    )
    return profile_columns(
        loads, history.columns, _get_stored_load_ids(history_table, added_table)
    )


def profile_columns(
    loads: DataFrame,
    original_columns: Collection[str],
    load_ids: DataFrame | None = None,
) -> DataFrame:
    """Return row, non-null and exact distinct counts per load and column, flagging added columns.

    If given, `load_ids` must contain every load_id in `loads`. It avoids an extra scan of `loads`.
    """
    load_numbers = number_loads(loads if load_ids is None else load_ids).toDF(
        "_load_id", "_load"
    )
    load_numbers = broadcast_if_small(materialize(load_numbers, "load-numbers"))
    padded = loads.withColumn(_BLANK, F.lit(None).cast("bigint"))
    numbered = padded.join(load_numbers, F.expr("load_id <=> _load_id"))
    # Scan once per data type, so each column is read once. Numeric columns share a scan;
    # including the string columns would double the size of each task's hash table.
    columns_by_type = defaultdict(list)
    for field in padded.drop("load_id").schema:
        type_key = (
            NumericType if isinstance(field.dataType, NumericType) else field.dataType
        )
        columns_by_type[type_key].append(field.name)
    counts = reduce(
        DataFrame.union,
        [_count_distinct_values(numbered, c) for c in columns_by_type.values()],
    )
    return (
        counts.withColumn("row_count", F.max("nulls").over(Window.partitionBy("_load")))
        .where(F.col("column_name") != _BLANK)
        .join(load_numbers, "_load")
        .selectExpr(
            "_load_id AS load_id",
            "column_name",
            "row_count",
            "row_count - nulls AS filled_rows",
            "if(_load_id IS NULL, 0, distinct_values) AS distinct_values",
        )
        .withColumn("added", ~F.col("column_name").isin(*original_columns))
    )


def _get_stored_load_ids(
    history_table: PartitionedTable, added_table: PartitionedTable
) -> DataFrame:
    """Return all stored load ids, scanning only partitions that are not named after their load."""
    partition_ids = constant_rows(
        history_table.spark,
        [[id] for id in history_table.partitions()],
        load_id="string",
    )
    folders_to_scan = history_table.folders([""]) + added_table.folders()
    return partition_ids.union(
        read_folders(history_table.spark, folders_to_scan, partition_ids.schema)
    )


def _read_with_merged_schema(
    spark: SparkSession, folders: list[str]
) -> list[DataFrame]:
    """Read `folders` with schema merging into a one-element list, or [] if there are no folders."""
    return [read_folders(spark, folders, None)] if folders else []


def _is_in_loads(load_ids: Iterable[str]) -> Column:
    return F.col("load_id").isin(list(load_ids))


def _compute_load_fingerprints(
    dfs: Iterable[DataFrame], columns: Sequence[str]
) -> dict[str, tuple]:
    """Return each load's row count and checksum of `columns`. Later DataFrames take precedence."""
    fingerprints = {}
    for df in dfs:
        checksum = F.xxhash64(*(name for name in columns if name in df.columns))
        totals = df.groupBy("load_id").agg(
            F.count("*"), F.sum(checksum.cast("decimal(38)"))
        )
        fingerprints |= {load_id: tuple(sums) for load_id, *sums in totals.collect()}
    return fingerprints


def _count_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the distinct values and nulls per `_load` for each of `columns`.

    Most values repeat in every load, so each is shuffled once with a bitmask of its loads instead
    of once per load. A mask starts at load number `base`; nulls get a separate mask per load.
    """
    unpivoted = _unpivot_columns(df, columns)
    value_columns = unpivoted.drop("_load", "place").columns
    is_null = " AND ".join(f"{name} IS NULL" for name in value_columns)
    set_bits = (
        f"filter(sequence(0, {_LOADS_PER_MASK - 1}), at -> bit_get(mask, at) = 1)"
    )
    num_columns = len(columns)
    return (
        unpivoted.withColumn(
            "base", F.expr(f"_load - if({is_null}, 0, _load % {_LOADS_PER_MASK})")
        )
        # Pack base and column index into one key to keep the hashed and shuffled rows narrow.
        .groupBy(F.expr(f"base * {num_columns} + place AS slot"), *value_columns)
        .agg(
            F.expr("bit_or(shiftleft(1L, _load - base)) AS mask"),
            F.expr(f"count_if({is_null}) AS nulls"),
        )
        .groupBy(
            F.expr(f"slot div {num_columns} AS base"),
            F.expr(f"slot % {num_columns} AS place"),
            "mask",
        )
        .agg(F.expr("count_if(nulls = 0) AS count"), F.sum("nulls").alias("nulls"))
        .withColumn("at", F.explode(F.expr(set_bits)))
        .groupBy(
            F.expr("base + at AS _load"),
            F.lit(columns)[F.col("place")].alias("column_name"),
        )
        .agg(F.sum("count").alias("distinct_values"), F.sum("nulls").alias("nulls"))
    )


def _unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to rows of `_load`, column index (`place`) and one value column per data type."""
    types = {name: df.schema[name].dataType for name in columns}

    def build_cell_struct(index: int, name: str) -> Column:
        values = [
            (F.col(name) if dtype == types[name] else F.lit(None).cast(dtype)).alias(
                f"value_{n}"
            )
            for n, dtype in enumerate(dict.fromkeys(types.values()))
        ]
        return F.struct(F.lit(index).alias("place"), *values)

    cells = F.array(
        *(build_cell_struct(index, name) for index, name in enumerate(columns))
    )
    return df.select("_load", F.inline(cells))
