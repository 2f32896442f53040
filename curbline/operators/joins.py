"""Skew-resistant joins that broadcast only tables known to be small."""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc,
    expr,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, NumericType, StringType

from curbline.sources.scratch import materialize, materialize_with_metrics

BROADCAST_BYTES_KEY = "spark.curbline.broadcastBytes"
ROWS_PER_TASK_KEY = "spark.curbline.rowsPerTask"
MAX_HOT_KEYS = 10_000
_BYTES_PER_FIELD = 8
_NUM_COUNT_BUCKETS = 8192


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(32 * 2**20)))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per task for a single key or graph block."""
    return int(spark.conf.get(ROWS_PER_TASK_KEY, "1000000"))


def fits_in_memory(
    df: DataFrame, max_rows: float, variable_bytes: float = 0, num_partitions: int = 1
) -> bool:
    """Return whether each of `num_partitions` equal partitions of the table is within the broadcast threshold."""
    threshold = _get_broadcast_threshold(df.sparkSession)
    return (
        max_rows * _BYTES_PER_FIELD * (len(df.columns) + 1) + variable_bytes
        <= threshold * num_partitions
    )


def broadcast_if_small(
    df: DataFrame, max_rows: float, variable_bytes: float = 0
) -> DataFrame:
    """Hint a broadcast join if a guaranteed upper bound on the table's size allows it, otherwise a sort-merge join."""
    return (
        broadcast(df)
        if fits_in_memory(df, max_rows, variable_bytes)
        else df.hint("merge")
    )


def hint_shuffle_join(
    df: DataFrame, max_rows: float, variable_bytes: float = 0
) -> DataFrame:
    """Hint a shuffle hash join if each partition fits in memory, otherwise a sort-merge join. Assumes no key skew."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.hint(
        "shuffle_hash"
        if fits_in_memory(df, max_rows, variable_bytes, num_partitions)
        else "merge"
    )


def variable_bytes_sql(df: DataFrame) -> str:
    """Return SQL for the total bytes in string, binary and numeric array columns, to measure at materialization."""
    size_exprs = ["0L"]
    for field in df.schema:
        data_type = field.dataType
        if isinstance(data_type, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length({field.name}), 0)")
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            size_exprs.append(
                f"{_BYTES_PER_FIELD} * coalesce(array_size({field.name}), 0)"
            )
        elif not isinstance(data_type, AtomicType):
            raise TypeError(
                f"the size of {field.name}, a {data_type.simpleString()}, cannot be measured"
            )
    return f"coalesce(sum({' + '.join(size_exprs)}), 0)"


def count_by_key(
    rows: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per distinct key, with its row count as `copies`. See `KeyedResults`."""
    return rows.groupBy(*keys).agg(count("*").alias("copies"), *aggregates)


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return `count_by_key` rows for up to `MAX_HOT_KEYS` of the most frequent keys above the rows-per-task limit.

    Rows are first counted in a fixed number of hash buckets, so only keys in buckets above the limit are shuffled.
    """
    is_hot = f"copies > {get_rows_per_task(rows.sparkSession)}"
    bucketed = rows.select(
        *keys, pmod(xxhash64(*keys), lit(_NUM_COUNT_BUCKETS)).alias("_bucket")
    )
    hot_buckets = count_by_key(bucketed, ["_bucket"]).where(is_hot)
    candidates = bucketed.join(broadcast(hot_buckets), "_bucket", "left_semi")
    return (
        count_by_key(candidates, keys)
        .where(is_hot)
        .orderBy(desc("copies"), *keys)
        .limit(MAX_HOT_KEYS)
    )


class KeyedResults:
    """Results computed once per distinct key, materialized with size metrics for joining back to the source rows.

    `results` must keep the `copies` column from `count_by_key` and may have several rows per key. Set `partial` if a
    hot key, such as a geocoder's fallback location for failed lookups, may have no result.
    """

    def __init__(
        self, results: DataFrame, keys: Sequence[str], partial: bool = False
    ) -> None:
        self._keys, self._partial = list(keys), partial
        self._measures = {
            "rows": "count(*)",
            "variable_bytes": variable_bytes_sql(results),
            "copies": "coalesce(sum(copies), 0)",
            "most_copies": "coalesce(max(copies), 0)",
        }
        self._stored, self._size = materialize_with_metrics(results, **self._measures)

    def where(self, condition: str) -> KeyedResults:
        """Filter the results by a SQL condition, so that a join to a subset of the rows moves less data."""
        filtered = copy(self)
        filtered._stored = self._stored.where(condition)
        if not self.are_broadcast:
            filtered._size = dict(
                zip(
                    self._measures,
                    filtered._stored.selectExpr(*self._measures.values()).first(),
                )
            )
        return filtered

    @property
    def columns(self) -> list[str]:
        return self._stored.columns

    @property
    def are_broadcast(self) -> bool:
        return fits_in_memory(
            self._stored, self._size["rows"], self._size["variable_bytes"]
        )

    def join_to(self, rows: DataFrame, row_id: str) -> DataFrame:
        """Inner join the results to `rows`, broadcasting them if they are small and using `shuffle_to` otherwise."""
        if self.are_broadcast:
            return rows.join(broadcast(self._stored.drop("copies")), self._keys)
        return self.shuffle_to(rows, row_id)

    def shuffle_to(self, rows: DataFrame, row_id: str) -> DataFrame:
        """Inner join the results to `rows`, shuffling both sides.

        Hot keys are salted with a hash of `row_id`, using enough salts to balance their rows across tasks. Rows of
        hot keys that have no result are dropped before the shuffle.
        """
        spark = rows.sparkSession
        size_bounds = (self._size["rows"], self._size["variable_bytes"])
        if self._partial:
            input_hot_keys = find_hot_keys(rows, self._keys)
            unmatched_keys = input_hot_keys.join(
                self._stored, self._keys, "left_anti"
            ).select(struct(*self._keys).alias("_stray"))
            rows = rows.join(
                broadcast(materialize(unmatched_keys)),
                struct(*self._keys) == col("_stray"),
                "left_anti",
            )

        # At most MAX_HOT_KEYS keys can exceed this threshold, which bounds the size of the broadcast below.
        skew_threshold = max(
            get_rows_per_task(spark), self._size["copies"] // MAX_HOT_KEYS
        )
        if self._size["most_copies"] <= skew_threshold:
            return rows.join(
                hint_shuffle_join(self._stored.drop("copies"), *size_bounds), self._keys
            )
        num_salts_sql = f"ceil(copies / {skew_threshold})"
        hot_keys = (
            self._stored.where(f"copies > {skew_threshold}")
            .selectExpr(*self._keys, f"{num_salts_sql} AS _salts")
            .distinct()
        )
        salted_rows = rows.join(broadcast(hot_keys), self._keys, "left").selectExpr(
            "*", f"pmod(xxhash64({row_id}), coalesce(_salts, 1)) AS _salt"
        )
        salted_results = self._stored.selectExpr(
            "*", f"explode(sequence(0L, {num_salts_sql} - 1)) AS _salt"
        ).drop("copies")
        return salted_rows.join(
            hint_shuffle_join(salted_results, *size_bounds), [*self._keys, "_salt"]
        ).drop("_salts", "_salt")


def join_keyed_results(
    rows: DataFrame,
    results: DataFrame,
    keys: Sequence[str],
    row_id: str,
    partial: bool = False,
) -> DataFrame:
    """Join per-key results back to `rows`. A shortcut for `KeyedResults` that are used only once."""
    return KeyedResults(results, keys, partial).join_to(rows, row_id)


def spread_join(
    rows: DataFrame, side: DataFrame, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Inner join `side` to `rows`, handling key skew in `rows`. Scans `rows` more than once."""
    return join_keyed_results(
        rows,
        count_by_key(rows, keys).join(side, list(keys)),
        keys,
        row_id,
        partial=True,
    )


def anti_join_keys(rows: DataFrame, keys: DataFrame, max_keys: int) -> DataFrame:
    """Anti join `rows` on the single column of `keys`, which must have the same type on both sides.

    If `keys` is too large to broadcast, a bitmap of its hashes is broadcast as a Bloom filter, and only the rows that
    might match are shuffled.
    """
    (key,) = keys.columns
    if fits_in_memory(keys, max_keys):
        return rows.join(broadcast(keys), key, "left_anti")
    num_words = max(
        min(
            max_keys,
            _get_broadcast_threshold(rows.sparkSession) // (3 * _BYTES_PER_FIELD),
        ),
        1,
    )
    word_index = expr(f"pmod(xxhash64({key}) >> 6, {num_words})")
    bit_mask = f"shiftleft(1L, int(xxhash64({key}) & 63))"
    bitmap = materialize(
        keys.groupBy(word_index.alias("_word")).agg(
            expr(f"bit_or({bit_mask}) AS _bits")
        )
    )
    rows_with_bits = rows.join(broadcast(bitmap), word_index == col("_word"), "left")
    might_match = expr(f"(coalesce(_bits, 0L) & {bit_mask}) != 0")
    false_positives = (
        rows_with_bits.where(might_match)
        .select(rows.columns)
        .join(keys.hint("merge"), key, "left_anti")
    )
    return false_positives.unionByName(
        rows_with_bits.where(~might_match).select(rows.columns)
    )
