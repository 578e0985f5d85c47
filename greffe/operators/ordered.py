"""Skew-tolerant row numbers, running totals, previous values and quantiles per group.

A window function processes a whole group in one task, and a single company or sector may account for a third
of a table. Rows are therefore range-partitioned by group and sort order, which splits a large group across
consecutive partitions. Windows run per partition and are then combined with the carry-over from earlier ones.

Range partitioning reads its input twice, first to sample it. Materialize expensive inputs before passing them in.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from greffe.operators.keyed import lookup
from greffe.sources.workspace import checkpoint

Order = Sequence[Column | str]


def with_preceding_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add aggregates over the preceding rows in each group, excluding the current row.

    Each expression in ``totals`` is summed over those rows, defaulting to 0. Each expression in ``previous``
    takes its last non-null value among them. ``order_by`` should be unique within a group.
    """
    totals, previous = dict(totals or {}), dict(previous or {})
    values = totals | previous
    partition_keys = ["_slice", *keys]

    def build_running_agg(
        name: str, value: Column | str, window: WindowSpec, frame_end: int
    ) -> Column:
        agg_expr = F.sum(value) if name in totals else F.last(value, ignorenulls=True)
        return agg_expr.over(window.rowsBetween(Window.unboundedPreceding, frame_end))

    local_window = Window.partitionBy(*partition_keys).orderBy(*order_by)
    running_aggs = F.struct(
        *(
            build_running_agg(name, value, local_window, 0).alias(name)
            for name, value in values.items()
        )
    )
    # Partition boundaries come from a sample, so checkpoint to keep them stable across both reads below.
    partitioned = checkpoint(
        df.repartitionByRange(*keys, *order_by)
        .withColumn("_slice", F.spark_partition_id())
        .select(
            "*",
            *(
                build_running_agg(name, value, local_window, -1).alias(name)
                for name, value in values.items()
            ),
            F.when(F.lead("_slice").over(local_window).isNull(), running_aggs).alias(
                "_at_end"
            ),
        )
    )

    carry_window = Window.partitionBy(*keys).orderBy("_slice")
    carry_aggs = F.struct(
        *(
            build_running_agg(name, f"_at_end.{name}", carry_window, -1).alias(name)
            for name in values
        )
    )
    carry_df = (
        partitioned.filter("_at_end IS NOT NULL")
        .select(
            *partition_keys,
            carry_aggs.alias("_carry"),
            F.lag("_slice").over(carry_window).alias("_continues"),
        )
        .filter("_continues IS NOT NULL")
        .drop("_continues")
    )
    merged_cols = {
        name: F.expr(f"coalesce({name}, 0) + coalesce(_carry.{name}, 0)")
        for name in totals
    }
    merged_cols |= {name: F.coalesce(name, f"_carry.{name}") for name in previous}
    # Safe to broadcast: only a partition's first group can have a carry-over, so at most one row per shuffle partition.
    return (
        lookup(partitioned, F.broadcast(carry_df), partition_keys)
        .withColumns(merged_cols)
        .drop("_slice", "_at_end", "_carry")
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Order, output_col: str = "position"
) -> DataFrame:
    """Add a 1-based row number within each group."""
    return with_preceding_values(
        df, keys, order_by, totals={output_col: F.lit(1)}
    ).withColumn(output_col, F.col(output_col) + 1)


def get_top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, n: int, rank_col: str = "rank"
) -> DataFrame:
    """Return the first ``n`` rows of each group with a 1-based rank.

    Up to ``windowGroupLimitThreshold``, Spark limits each group to ``n`` rows per task before the shuffle,
    so a plain window is safe. Larger values of ``n`` use the range-partitioned ``with_row_number``.
    """
    if n <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    else:
        ranked = with_row_number(df, keys, order_by, rank_col)
    return ranked.filter(F.col(rank_col) <= n).withColumn(
        rank_col, F.col(rank_col).cast("int")
    )


def compute_value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Compute the row counts ``n_equal``, ``n_lower`` and ``n_values`` per group and distinct non-null value."""
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("n_equal"))
    )
    ranks = with_preceding_values(
        counts, keys, [value_col], totals={"n_lower": F.col("n_equal")}
    )
    group_sizes = ranks.groupBy(*keys).agg(F.sum("n_equal").alias("n_values"))
    return lookup(ranks, group_sizes, keys)


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute ``n_values`` and the named quantiles per group, using linear interpolation.

    Avoids Spark's built-in ``percentile``, which holds all distinct values of a group in one task's memory.
    """

    def build_value_at_sql(index_sql: str) -> str:
        return f"max(IF({index_sql} BETWEEN n_lower AND n_lower + n_equal - 1, `{value_col}`, NULL))"

    def build_quantile_expr(fraction: float) -> Column:
        index_sql = f"({fraction}d * (n_values - 1))"
        lower = build_value_at_sql(f"floor{index_sql}")
        upper = build_value_at_sql(f"ceil{index_sql}")
        return F.expr(
            f"{lower} + ({index_sql} - floor{index_sql}) * ({upper} - {lower})"
        )

    quantile_cols = [
        build_quantile_expr(fraction).alias(name)
        for name, fraction in quantiles.items()
    ]
    return (
        compute_value_ranks(df, keys, value_col)
        .groupBy(*keys, "n_values")
        .agg(*quantile_cols)
    )
