"""Last-write-wins deduplication for feeds with duplicate, late or out-of-order records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by, struct

from curbline.operators.joins import broadcast_if_small
from curbline.sources.scratch import materialize_with_metrics


def get_latest_versions(
    df: DataFrame, key: str | list[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest version of each key, ordered by the `order_by` columns with nulls first."""
    latest = max_by(struct(*df.columns), struct(*order_by))
    return df.groupBy(key).agg(latest.alias("latest")).select("latest.*")


def compute_changelog(
    existing: DataFrame, updates: DataFrame, key: str, order_by: Sequence[str]
) -> DataFrame:
    """Return the changelog for `updates`: each new latest version with `weight` 1, and the one it supersedes with -1.

    Stale and duplicate updates produce no rows, so the net result is independent of arrival order and batch
    boundaries. `existing` may contain multiple versions per key, and the key must be an integer. It only needs the
    key and `order_by` columns; any columns it omits are not read and are null in the superseded versions.
    """
    updates, metrics = materialize_with_metrics(
        get_latest_versions(updates, key, order_by)
    )
    matched = existing.join(
        broadcast_if_small(updates.select(key), metrics["rows"]), key, "left_semi"
    )
    current = get_latest_versions(matched, key, order_by).to(updates.schema)

    def build_sort_key(alias: str) -> str:
        return f"struct({', '.join(f'{alias}.{name}' for name in order_by)})"

    return (
        updates.selectExpr(key, "struct(*) AS new")
        .join(current.selectExpr(key, "struct(*) AS old"), key, "left")
        .where(f"old IS NULL OR {build_sort_key('new')} > {build_sort_key('old')}")
        .selectExpr("explode(map(1, new, -1, old)) AS (weight, version)")
        .where("version IS NOT NULL")
        .select("version.*", "weight")
    )
