"""Benchmark contamination detection using SimHash over item-length sliding windows. Uses only built-in Spark SQL.

1. Shingles are weighted by inverse document frequency across items, which down-weights benchmark boilerplate.
2. Every word sequence with the length of some item is a window. Windows whose total weight of benchmark shingles is too
   low to reach the threshold are pruned before fingerprinting, which does not affect the result.
3. Windows and items get 64-bit SimHash fingerprints, which are split into blocks. Two fingerprints within the radius
   nearly match in at least one block, so an equi-join finds all such pairs (Norouzi, Punjani and Fleet, "Fast search in
   Hamming space with multi-index hashing", 2012).
4. Candidate pairs are verified using the exact weighted Jaccard similarity of their shingle multisets.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, expr

from curbline.functions.literals import sql_double
from curbline.llm.rows import (
    join_results,
    select_keyed_texts,
    apply_bloom_filter,
    unique_column_name,
    materialize_for_join,
    join_texts,
    anti_join_docs,
)
from curbline.sources.scratch import materialize_with_metrics

_SIMHASH_BITS = 64
_WORDS_SQL = r"regexp_extract_all(lower(text), '[\\p{L}\\p{M}\\p{N}]+', 0)"


@dataclass(frozen=True)
class ContaminationConfig:
    """Parameters for matching document windows to benchmark items.

    Attributes:
        shingle_words: Number of words per shingle. Words are lower-cased runs of letters and digits. A shorter item
            forms a single shingle, so it requires an exact match.
        threshold: Minimum weighted Jaccard similarity.
        radius: Maximum Hamming distance between fingerprints. Identical passages have distance 0, and passages with a
            similarity of 0.8 have a distance of about 10, plus or minus 3.
        blocks: Number of blocks per fingerprint. An item is indexed under all values within `radius // blocks` bits
            of each block.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 17
    blocks: int = 6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words must be at least 1, and threshold above 0 and at most 1"
            )
        if not (
            0 <= self.radius <= _SIMHASH_BITS and 2 <= self.blocks <= _SIMHASH_BITS
        ):
            raise ValueError(
                f"radius must be from 0 to {_SIMHASH_BITS}, and blocks from 2 to {_SIMHASH_BITS}"
            )


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Add a `contaminated` flag and a `leaks` array of the `benchmark` items (`item_id`, `text`) in each document.

    Each leak has the `item_id` and, for the most similar window, its `first_word` (0-based), `n_words`, `hamming`
    distance and `similarity`. Ties go to the earliest window, and items with identical words are deduplicated to the
    lowest id.

    Documents and items that are null or have no words match nothing. Each row is evaluated on its own text, even if
    its id is null or duplicated.
    """
    result_col = unique_column_name(docs, "found")
    joined = join_results(
        docs,
        _find_leaks(docs, benchmark, config),
        result_col,
        nested_bytes="56 * size(leaks)",
    )
    columns = {
        "contaminated": col(result_col).isNotNull(),
        "leaks": expr(f"coalesce({result_col}.leaks, array())"),
    }
    return joined.withColumns(columns).drop(result_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: ContaminationConfig = ContaminationConfig(),
) -> DataFrame:
    """Drop the rows that `mark_contamination` would flag as contaminated."""
    return anti_join_docs(docs, _find_leaks(docs, benchmark, config))


def _find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: ContaminationConfig
) -> DataFrame:
    items, metrics = materialize_with_metrics(
        benchmark.selectExpr("item_id", f"{_WORDS_SQL} AS words")
        .groupBy("words")
        .agg(F.min("item_id").alias("item_id"))
        .where("size(words) > 0")
        .selectExpr(
            "monotonically_increasing_id() AS item",
            "item_id",
            "size(words) AS n_words",
            "words",
        ),
        widths=f"collect_set(least(n_words, {config.shingle_words}))",
    )
    shingle_sizes = sorted(metrics["widths"]) or [config.shingle_words]
    item_keys = ["item", "item_id", "n_words"]
    window_keys = ["doc", "first_word", "n_words"]

    item_shingles = _explode_shingles(items, item_keys, config.shingle_words)
    idf_sql = f"1 + floor(log2({max(metrics['rows'], 1)} / coalesce(holders, 1)))"
    item_frequencies = materialize_for_join(
        item_shingles.groupBy("shingle").agg(count_distinct("item").alias("holders"))
    )

    def add_idf_weights(shingles: DataFrame) -> DataFrame:
        return shingles.join(item_frequencies, "shingle", "left").withColumn(
            "weight", expr(idf_sql)
        )

    item_fingerprints = materialize_for_join(
        _compute_simhashes(add_idf_weights(item_shingles), item_keys),
        "16 * size(masses)",
    )
    # Repartition while each window is still a single row, so that its shingles are aggregated without another shuffle.
    windows = _find_candidate_windows(
        docs, add_idf_weights(item_shingles), shingle_sizes, config
    ).repartition(*window_keys)
    window_fingerprints = _compute_simhashes(
        add_idf_weights(_explode_shingles(windows, window_keys, config.shingle_words)),
        window_keys,
    )

    intersection_sql = "map_values(map_zip_with(masses, item_masses, (shingle, x, y) -> least(coalesce(x, 0), coalesce(y, 0))))"
    best_match_sql = (
        "max(struct(similarity, -first_word AS earliness, hamming)) AS best"
    )
    leak_sql = "struct(item_id, -best.earliness AS first_word, n_words, best.hamming, best.similarity)"
    return (
        join_within_hamming_radius(window_fingerprints, item_fingerprints, config)
        .join(
            item_fingerprints.selectExpr(
                "item", "item_id", "masses AS item_masses", "total AS item_total"
            ),
            "item",
        )
        .withColumn(
            "shared",
            expr(f"aggregate({intersection_sql}, 0L, (so_far, mass) -> so_far + mass)"),
        )
        .withColumn("similarity", expr("shared / (total + item_total - shared)"))
        .groupBy("doc", *item_keys)
        .agg(expr(best_match_sql))
        .where(f"best.similarity >= {sql_double(config.threshold)}")
        .groupBy("doc")
        .agg(expr(f"sort_array(collect_list({leak_sql})) AS leaks"))
    )


def _shingle_hash_sql(shingle_size: int) -> str:
    """Return SQL that hashes up to `shingle_size` elements of `words`, starting at position `at`."""
    return f"xxhash64({', '.join(f'get(words, at + {offset})' for offset in range(shingle_size))})"


def _explode_shingles(
    passages: DataFrame, keys: Sequence[str], shingle_size: int
) -> DataFrame:
    positions_sql = (
        f"explode(sequence(0, greatest(array_size(words) - {shingle_size}, 0))) AS at"
    )
    return passages.selectExpr(*keys, "words", positions_sql).selectExpr(
        *keys, "at", f"{_shingle_hash_sql(shingle_size)} AS shingle"
    )


def _compute_simhashes(shingles: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each passage's SimHash `fingerprint`, its shingle `masses` (weight times count) and their `total`."""
    # Each sum packs the vote counts for two bits into the lower and upper halves of a long.
    half_bits = _SIMHASH_BITS // 2
    pair_mask = 2 ** (_SIMHASH_BITS // 2) + 1
    votes_sql = ", ".join(
        f"sum(mass * (shiftright(shingle, {bit}) & {pair_mask}L))"
        for bit in range(half_bits)
    )
    majority_sql = f"2 * (shiftright(votes[bit % {half_bits}], bit - bit % {half_bits}) & {2**half_bits - 1}L) > total"
    fingerprint_sql = f"aggregate(sequence(0, {_SIMHASH_BITS - 1}), 0L, (bits, bit) -> bits | IF({majority_sql}, shiftleft(1L, bit), 0L))"
    return (
        shingles.groupBy(*keys, "shingle")
        .agg(F.sum("weight").alias("mass"))
        .groupBy(*keys)
        .agg(
            expr(f"array({votes_sql}) AS votes"),
            expr("sum(mass) AS total"),
            expr("map_from_entries(collect_list(struct(shingle, mass))) AS masses"),
        )
        .selectExpr(*keys, f"{fingerprint_sql} AS fingerprint", "masses", "total")
    )


def _find_candidate_windows(
    docs: DataFrame,
    item_shingles: DataFrame,
    shingle_sizes: Sequence[int],
    config: ContaminationConfig,
) -> DataFrame:
    """Return the `words` of every window with enough benchmark shingle weight to reach the threshold for some item."""
    min_weight_sql = f"{sql_double(config.threshold * (1 - 1e-9))} * sum(weight) OVER (PARTITION BY item) AS needed"
    shingle_lookup = materialize_for_join(
        item_shingles.selectExpr("shingle", "n_words", "weight", min_weight_sql)
        .groupBy("shingle", "n_words", "weight")
        .agg(F.min("needed").alias("needed"))
    )
    tokenized_docs = select_keyed_texts(docs).selectExpr(
        "doc", f"{_WORDS_SQL} AS words"
    )
    doc_shingles = reduce(
        DataFrame.unionByName,
        (_explode_shingles(tokenized_docs, ["doc"], size) for size in shingle_sizes),
    )
    # Even if the benchmark is too large to broadcast, the Bloom filter drops nearly all non-matches before the shuffle.
    matched_shingles = (
        apply_bloom_filter(doc_shingles, item_shingles, "shingle")
        .join(shingle_lookup, "shingle")
        .select("doc", "n_words", "at", "weight", "needed")
        .distinct()
    )
    candidate_spans = (
        matched_shingles.withColumn(
            "in_document", expr("sum(weight) OVER (PARTITION BY doc, n_words)")
        )
        .where("in_document >= needed")
        .withColumn("reach", expr(f"greatest(n_words - {config.shingle_words}, 0)"))
        .selectExpr("*", "explode(sequence(greatest(at - reach, 0), at)) AS first_word")
        .groupBy("doc", "n_words", "first_word")
        .agg(expr("sum(weight) >= min(needed) AS possible"))
        .where("possible")
        .groupBy("doc")
        .agg(expr("collect_list(struct(first_word, n_words)) AS spans"))
    )
    return (
        join_texts(candidate_spans, docs)
        .selectExpr("doc", "spans", f"{_WORDS_SQL} AS words")
        .selectExpr("doc", "words", "inline(spans)")
        .where("first_word + n_words <= size(words)")
        .selectExpr(
            "doc",
            "first_word",
            "n_words",
            "slice(words, first_word + 1, n_words) AS words",
        )
    )


def join_within_hamming_radius(
    windows: DataFrame, items: DataFrame, config: ContaminationConfig
) -> DataFrame:
    """Join each window, once, to every `item` with the same `n_words` whose `fingerprint` is within the radius."""
    boundaries = [
        _SIMHASH_BITS * block // config.blocks for block in range(config.blocks + 1)
    ]
    block_spans = [
        (start, end - start) for start, end in zip(boundaries, boundaries[1:])
    ]
    block_radius = config.radius // config.blocks

    def split_blocks_sql(bits_sql: str) -> str:
        return f"array({', '.join(f'shiftright({bits_sql}, {start}) & {2**width - 1}L' for start, width in block_spans)})"

    max_width = max(width for _, width in block_spans)
    flip_masks = [
        sum(2**bit for bit in bits)
        for count in range(block_radius + 1)
        for bits in combinations(range(max_width), count)
    ]
    index = (
        items.selectExpr(
            "*", f"posexplode({split_blocks_sql('fingerprint')}) AS (block, value)"
        )
        .selectExpr(
            "*",
            f"explode(array({', '.join(f'{mask}L' for mask in flip_masks)})) AS flip",
        )
        .selectExpr(
            "n_words",
            "block",
            "value ^ flip AS value",
            "item",
            "fingerprint AS item_fingerprint",
        )
    )
    block_matches_sql = f"transform({split_blocks_sql('fingerprint ^ item_fingerprint')}, bits -> bit_count(bits) <= {block_radius})"
    return (
        windows.selectExpr(
            "*", f"posexplode({split_blocks_sql('fingerprint')}) AS (block, value)"
        )
        .join(materialize_for_join(index), ["n_words", "block", "value"])
        .withColumn("hamming", expr("bit_count(fingerprint ^ item_fingerprint)"))
        .where(
            f"hamming <= {config.radius} AND array_position({block_matches_sql}, true) = block + 1"
        )
        .select(*windows.columns, "item", "hamming")
    )
