"""Distributed prefix sums over range-partitioned data."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, spark_partition_id, zeroifnull

from curbline.sources.scratch import materialize


def with_prefix_sums(
    df: DataFrame,
    value_exprs: Mapping[str, str],
    order_by: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """For each column name and SQL expression in `value_exprs`, add its exclusive prefix sum within the `by` group.

    The rows are range-partitioned, so a large group spans many partitions. Each partition is summed independently, and
    only its total is propagated to later ones. `order_by` must have no ties, and the `by` columns must not be null.
    """
    # Materialize because range boundaries are sampled and would otherwise differ between the two reads below.
    partitioned = materialize(
        df.repartitionByRange(*by, *order_by).withColumn(
            "stretch", spark_partition_id()
        )
    )
    partition_keys = [*by, "stretch"]
    preceding_partitions = (
        Window.partitionBy(*by)
        .orderBy("stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*(F.expr(f"sum({expr}) AS {name}") for name, expr in value_exprs.items()))
        .select(
            *partition_keys,
            *(
                F.sum(name).over(preceding_partitions).alias(f"carried_{name}")
                for name in value_exprs
            ),
        )
        .dropna()
    )
    preceding_rows = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_sums = [
        (
            zeroifnull(F.sum(F.expr(expr)).over(preceding_rows))
            + zeroifnull(f"carried_{name}")
        ).alias(name)
        for name, expr in value_exprs.items()
    ]
    # Only a partition's first group can start in an earlier partition, so at most one row per partition is broadcast.
    return partitioned.join(
        broadcast(partition_offsets), partition_keys, "left"
    ).select(*df.columns, *prefix_sums)
