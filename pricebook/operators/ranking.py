"""Exact ``rank()`` (ties share a rank and leave a gap) computed in parallel.

A plain ``rank().over(Window.partitionBy(k).orderBy(v))`` sorts every row of a
group in a single task.  A comparison has one row per holding and very few
stake sizes, so one stake would hold nearly every row.  Here the rank is built
from three parallel steps instead:

1. collapse rows to distinct (group, value) pairs with their counts (map-side
   partial aggregation, so a value shared by many rows costs one row);
2. cut each group's distinct values into ranges at approximate quantiles, rank
   within each range and add the number of rows in the ranges above it;
3. join the ranks back on (group, value).

Ties never straddle ranges, because a range is a function of the value, so the
result is exact.  Null values rank after every non-null value of their group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_RANGES = 64


def rank_descending(df: DataFrame, group_cols: Sequence[str], value_col: str, rank_col: str = "rank",
                    ranges: int = DEFAULT_RANGES) -> DataFrame:
    """Add ``rank_col`` = 1 + number of rows of the same group with a strictly greater value.

    A null value gets 1 + the number of non-null values of its group, as
    ``rank()`` with ``desc_nulls_last`` would give.
    """
    group_cols = list(group_cols)
    value = F.col(value_col)

    counts = df.groupBy(*group_cols, value_col).agg(F.count(F.lit(1)).alias("_n"))
    non_null = counts.where(value.isNotNull())

    # Range boundaries per group: quantiles of the distinct values.
    quantiles = [i / ranges for i in range(1, ranges)]
    bounds = non_null.groupBy(*group_cols).agg(
        F.percentile_approx(value, quantiles, 10_000).alias("_bounds")
    )
    placed = non_null.join(bounds, group_cols, "inner").withColumn(
        "_range", F.size(F.filter("_bounds", lambda b: b > F.col(value_col)))
    ).drop("_bounds")

    # Rows in the ranges above each range (range 0 holds the greatest values).
    per_range = placed.groupBy(*group_cols, "_range").agg(F.sum("_n").alias("_range_rows"))
    above = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_range.select(
        *group_cols, "_range", F.coalesce(F.sum("_range_rows").over(above), F.lit(0)).alias("_offset")
    )

    within = Window.partitionBy(*group_cols, "_range").orderBy(value.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranked_values = (
        placed.join(offsets, [*group_cols, "_range"], "inner")
        .select(
            *group_cols,
            value_col,
            (F.lit(1) + F.col("_offset") + F.coalesce(F.sum("_n").over(within), F.lit(0))).alias("_rank"),
        )
    )

    null_ranks = counts.groupBy(*group_cols).agg(
        (F.lit(1) + F.coalesce(F.sum(F.when(value.isNotNull(), F.col("_n"))), F.lit(0))).alias("_rank"),
        F.max(F.when(value.isNull(), F.lit(True))).alias("_has_null"),
    ).where(F.col("_has_null")).select(*group_cols, F.lit(None).cast(df.schema[value_col].dataType).alias(value_col), "_rank")

    # Fresh names on the rank side keep the join unambiguous: both sides descend from ``df``.
    keys = [f"_k{i}" for i in range(len(group_cols))]
    ranks = ranked_values.unionByName(null_ranks).select(
        *[F.col(c).alias(k) for c, k in zip(group_cols, keys)], F.col(value_col).alias("_v"), "_rank"
    )
    cond = [F.col(c).eqNullSafe(F.col(k)) for c, k in zip(group_cols, keys)]
    cond.append(F.col(value_col).eqNullSafe(F.col("_v")))
    joined = df.join(ranks, cond, "left")
    return joined.select(*df.columns, F.col("_rank").cast("int").alias(rank_col))
