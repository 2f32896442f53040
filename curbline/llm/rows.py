"""Row keys, and helpers that join results computed on narrow DataFrames back to the full document rows.

Data that grows with the corpus is shuffled and never broadcast, so a sample run uses the same plan as a full run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, isnull, lit, pmod, xxhash64

from curbline.operators.joins import KeyedResults, broadcast_if_small, hint_shuffle_join
from curbline.sources.scratch import materialize, materialize_with_metrics

# Sentinel for a null id, so that rows without an id sort last.
MAX_ID = 2**63 - 1
_KEY_BYTES = 32
# Maximum number of 64-bit words in the Bloom filter, which bounds its broadcast size.
_BLOOM_FILTER_WORDS = 2**20


def row_key(columns: Sequence[str] = ("doc_id", "text")) -> Column:
    """Build a non-null key that sorts by `doc_id` and is shared only by rows that match on all the given columns."""
    values = [col("`" + name.replace("`", "``") + "`") for name in columns]
    content_hash = xxhash64(
        *(part for value in values for part in (value.isNull(), value.cast("string")))
    )
    return F.struct(
        expr(f"coalesce(bigint(doc_id), {MAX_ID}L) AS id"), content_hash.alias("hash")
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select each row's `row_key` as `doc`, along with its `text`."""
    return docs.select(row_key().alias("doc"), "text")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to `name` until it doesn't collide with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand the fields of a struct into top-level columns, replacing any columns with the same names."""
    struct_col = unique_column_name(df, "record")
    df = df.withColumn(struct_col, struct)
    return df.withColumns(
        {
            field: col(struct_col)[field]
            for field in df.schema[struct_col].dataType.names
        }
    ).drop(struct_col)


def materialize_for_join(df: DataFrame, nested_bytes: str = "0") -> DataFrame:
    """Materialize a join side that doesn't grow with the corpus, and add a broadcast hint if it is small enough.

    `nested_bytes` is a SQL expression for the size of a row in excess of eight bytes per column.
    """
    materialized, metrics = materialize_with_metrics(
        df, nested=f"coalesce(sum({nested_bytes}), 0)"
    )
    return broadcast_if_small(materialized, metrics["rows"], metrics["nested"])


def salted_join(
    df: DataFrame, results: DataFrame, keys: Sequence[str], row_id: str
) -> DataFrame:
    """Join `df` to results computed once per distinct key, salting the hot keys. See `KeyedResults`."""
    return KeyedResults(results, keys).shuffle_to(df, row_id)


def apply_bloom_filter(
    df: DataFrame, known_keys: DataFrame, key_hash: str, passing: bool = True
) -> DataFrame:
    """Keep the rows whose key may be in `known_keys`, or all other rows if `passing` is false, without shuffling `df`.

    `key_hash` is a SQL expression valid on both DataFrames. False positives are rare below tens of millions of keys.
    """
    word_index = f"shiftright({key_hash}, 6) & {_BLOOM_FILTER_WORDS - 1}"
    bit_mask = f"shiftleft(1L, int({key_hash} & 63))"
    word_col = unique_column_name(df, "word")
    bits_col = unique_column_name(df, "bits")
    bloom_filter = known_keys.groupBy(expr(f"{word_index} AS {word_col}")).agg(
        expr(f"bit_or({bit_mask}) AS {bits_col}")
    )
    joined = df.join(
        broadcast(bloom_filter),
        expr(f"({word_index}) = {word_col}"),
        "inner" if passing else "left",
    )
    return joined.where(
        f"(coalesce({bits_col}, 0) & {bit_mask}) {'!=' if passing else '='} 0"
    ).drop(word_col, bits_col)


def join_texts(doc_keys: DataFrame, docs: DataFrame) -> DataFrame:
    """Add `text` to each row of `doc_keys`, whose `doc` column references a small subset of `docs` by `row_key`."""
    doc_keys = materialize(doc_keys)
    return (
        apply_bloom_filter(select_keyed_texts(docs), doc_keys, "doc.hash")
        .dropDuplicates(["doc"])
        .join(doc_keys.hint("merge"), "doc")
    )


def anti_join_docs(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop the few rows whose `row_key` is in the `doc` column of `excluded`. Most other rows skip the shuffle."""
    key_col = unique_column_name(docs, "doc")
    match_col = unique_column_name(docs, "match")
    keyed = docs.withColumn(key_col, row_key())
    excluded = materialize(excluded.selectExpr(f"doc AS {key_col}"))
    # Avoid an anti join: the optimizer would push it below the Bloom filter and shuffle every row.
    candidates = apply_bloom_filter(keyed, excluded, f"{key_col}.hash")
    joined = candidates.join(
        excluded.toDF(match_col).hint("merge"), col(key_col) == col(match_col), "left"
    )
    false_positives = joined.where(isnull(match_col)).drop(match_col)
    return (
        apply_bloom_filter(keyed, excluded, f"{key_col}.hash", passing=False)
        .unionByName(false_positives)
        .drop(key_col)
    )


def join_results(
    docs: DataFrame, results: DataFrame, name: str, nested_bytes: str = "0"
) -> DataFrame:
    """Left join `results`, which must be unique on `doc`, to `docs` by `row_key` as the struct column `name`."""
    materialized, metrics = materialize_with_metrics(
        results, nested=f"coalesce(sum({_KEY_BYTES} + {nested_bytes}), 0)"
    )
    right = hint_shuffle_join(materialized, metrics["rows"], metrics["nested"]).select(
        F.struct("*").alias(name)
    )
    key_col = unique_column_name(docs, f"{name}_key")
    return (
        docs.withColumn(key_col, row_key())
        .join(right, col(key_col) == col(f"{name}.doc"), "left")
        .drop(key_col)
    )


def join_results_deduplicated(
    docs: DataFrame, results: DataFrame, name: str, key: Column
) -> DataFrame:
    """Deduplicate `docs` on `key` and inner join `results` as the struct column `name`.

    `results` holds the value of `key` in `doc`, and the number of rows with that key in `copies`.
    """
    materialized, metrics = materialize_with_metrics(
        results, repeated="count_if(copies > 1)"
    )
    right = hint_shuffle_join(
        materialized, metrics["rows"], _KEY_BYTES * metrics["rows"]
    ).select(F.struct("*").alias(name))
    key_col = unique_column_name(docs, f"{name}_key")
    keyed = docs.withColumn(key_col, key)
    if metrics["repeated"]:
        keyed = keyed.dropDuplicates([key_col])
    return keyed.join(right, col(key_col) == col(f"{name}.doc")).drop(key_col)


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Take a uniform sample, independent of partitioning, of up to `max_rows` rows with the lowest `key_cols` hash."""
    row_count = df.count()
    unit_hash = pmod(xxhash64(lit("sample"), *key_cols), lit(2**53)) / 2**53
    # Prefilter to keep the final top-k step small regardless of the number of partitions.
    candidates = df.where(unit_hash < (2 * max_rows + 100) / max(row_count, 1))
    return candidates.orderBy(unit_hash, *key_cols).limit(max_rows)
