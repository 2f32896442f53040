"""Mix sources according to target weights, with exact token budgets.

Each source is read in a fixed random order for as many epochs as its budget requires. Prefix sums of the token
counts in that order determine how many tokens each document contributes to the final, partial epoch. They are
computed on a narrow projection, so the texts are never sorted.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from curbline.functions.literals import sql_double
from curbline.llm.prefix_sums import with_prefix_sums
from curbline.llm.rows import (
    join_results_deduplicated,
    salted_join,
    row_key,
    unique_column_name,
)
from curbline.operators.joins import count_by_key
from curbline.sources.scratch import materialize, materialize_with_metrics

# Non-null join key, so that rows with a null source are treated as a source of their own.
_SOURCE_KEY_SQL = "coalesce(concat('=', source), '') AS source_key"


def token_count(text_column: str = "text") -> Column:
    """Count the tokens separated by ASCII whitespace, returning 0 for null."""
    return expr(rf"bigint(regexp_count(coalesce({text_column}, ''), '\\S+'))")


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    total_ratio: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
    epoch_column: str | None = "epoch",
) -> DataFrame:
    """Return the mixed corpus. See `plan_mix` for the arguments and `apply_mix` for the result."""
    return apply_mix(
        docs, plan_mix(docs, weights, total_ratio, max_epochs, seed), epoch_column
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    total_ratio: float = 1.0,
    max_epochs: float = 4.0,
    seed: int = 0,
) -> DataFrame:
    """Compute how many tokens to sample from each distinct row.

    The plan includes `doc_id`, `source`, `size`, `copies`, `source_size`, `target` and `taken` (the tokens sampled).

    A budget of `total_ratio` times the corpus token count is split across sources by `weights` (`source`, `weight`).
    Each target is capped at `max_epochs` times the source's size, and the excess is redistributed by weight to sources
    with spare capacity. Each source contributes its target rounded to a whole token. The plan is deterministic for the
    same rows and `seed`.

    A null source is treated like any other. Sources without a positive weight, null texts and texts without tokens
    contribute nothing. Duplicate rows are each counted, and ids may be null.
    """
    if total_ratio < 0 or max_epochs <= 0:
        raise ValueError(
            "total_ratio must not be negative, and max_epochs must be positive"
        )
    if not isinstance(weights, DataFrame):
        rows = [(source, float(weight)) for source, weight in weights.items()]
        weights = docs.sparkSession.createDataFrame(
            rows, "source string, weight double"
        )

    metadata = docs.select(
        row_key(docs.columns).alias("doc"),
        "doc_id",
        "source",
        token_count().alias("size"),
    )
    doc_sizes = materialize(
        count_by_key(metadata, metadata.columns).selectExpr(
            "*", _SOURCE_KEY_SQL, f"xxhash64({seed}L, doc) AS draw"
        )
    )
    targets = _compute_token_targets(doc_sizes, weights, total_ratio, max_epochs)
    doc_offsets = with_prefix_sums(
        doc_sizes, {"before": "size * copies"}, ["draw", "doc"], by=["source_key"]
    )
    full_epochs = "(budget DIV source_size) * size * copies"
    last_epoch = "least(greatest(budget % source_size - before, 0), size * copies)"
    return salted_join(doc_offsets, targets, ["source_key"], "doc").selectExpr(
        *metadata.columns,
        "copies",
        "source_size",
        "target",
        f"IF(size > 0, {full_epochs} + {last_epoch}, 0) AS taken",
    )


def _compute_token_targets(
    doc_sizes: DataFrame, weights: DataFrame, total_ratio: float, max_epochs: float
) -> DataFrame:
    weight_by_key = (
        weights.selectExpr(_SOURCE_KEY_SQL, "weight")
        .groupBy("source_key")
        .agg(F.max("weight").alias("given"))
    )
    sources, metrics = materialize_with_metrics(
        count_by_key(
            doc_sizes, ["source_key"], expr("sum(size * copies) AS source_size")
        )
        .join(weight_by_key, "source_key", "left")
        .selectExpr(
            "*",
            "greatest(double(given), 0D) AS weight",
            f"{sql_double(max_epochs)} * source_size AS room",
        ),
        tokens="coalesce(sum(source_size), 0)",
    )

    # Water-filling: raise the tokens per unit of weight until no more sources reach their cap.
    # Each iteration caps at least one more source.
    tokens_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = f"room < weight * {sql_double(tokens_per_weight)}"
        num_capped, capped_tokens, uncapped_weight = sources.selectExpr(
            f"count_if({is_capped})",
            f"sum(IF({is_capped}, room, 0))",
            f"sum(IF({is_capped}, 0, weight))",
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            break
        tokens_per_weight = (
            total_ratio * metrics["tokens"] - capped_tokens
        ) / uncapped_weight
        prev_num_capped = num_capped

    return sources.withColumn(
        "target", expr(f"least(room, weight * {sql_double(tokens_per_weight)})")
    ).selectExpr(
        "source_key",
        "copies",
        "source_size",
        "target",
        "least(bigint(round(target)), floor(room)) AS budget",
    )


def apply_mix(
    docs: DataFrame, plan: DataFrame, epoch_column: str | None = "epoch"
) -> DataFrame:
    """Select and repeat rows according to `plan`, which must have been computed from the same `docs`.

    If set, `epoch_column` holds the zero-based epoch. At most one text per source is truncated, at a token boundary.
    """
    allocation_col = unique_column_name(docs, "share")
    repeat_col = unique_column_name(docs, "repetition")
    allocations = plan.where("taken > 0").select("doc", "copies", "size", "taken")
    remaining_tokens = f"{allocation_col}.taken - {repeat_col} * {allocation_col}.size"
    truncated_text = rf"array_join(slice(split(text, '(?<=\\S)(?=\\s)'), 1, int({remaining_tokens})), '')"
    column_exprs = {
        "text": f"IF({remaining_tokens} < {allocation_col}.size, {truncated_text}, text)"
    }
    if epoch_column:
        column_exprs[epoch_column] = f"int({repeat_col} DIV {allocation_col}.copies)"
    return (
        join_results_deduplicated(
            docs, allocations, allocation_col, row_key(docs.columns)
        )
        .withColumn(
            repeat_col,
            expr(
                f"explode(sequence(0L, ({allocation_col}.taken - 1) DIV {allocation_col}.size))"
            ),
        )
        .withColumns({name: expr(sql) for name, sql in column_exprs.items()})
        .drop(allocation_col, repeat_col)
    )
