"""Queries that run the corpus operators with production settings on the Parquet tables in a directory.

The tables are `documents` (doc_id, text, source), `labels` (doc_id, quality, toxic), `benchmark` (item_id, text),
`pages` (page_id, url, html) and `embeddings` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from curbline.llm import (
    decontamination,
    html_text,
    licenses,
    line_dedup,
    mixing,
    neighbours,
    quality,
    toxicity,
)
from curbline.llm.minmax_hashing import MinMaxHashing
from curbline.llm.near_dedup import mark_near_duplicates
from curbline.llm.prefix_sums import with_prefix_sums
from curbline.llm.sharding import assign_shards
from curbline.sources.scratch import materialize

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7
MIX_TOTAL_RATIO = 1.5
MIX_MAX_EPOCHS = 2
NUM_SHARDS = 40

# Predicates for the documents whose labels are held out from training to evaluate each classifier.
_QUALITY_HELD_OUT = "crc32(string(doc_id)) % 5 <=> 0"
_TOXICITY_HELD_OUT = "crc32(string(doc_id)) % 3 <=> 1"


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove the lines from each document that duplicate an earlier line or differ from one by a single word."""
    return line_dedup.dedup_lines(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the title and formatted visible text of each web page."""
    return html_text.extract_text(read(spark, data_dir, "pages")).select(
        "page_id", "url", "title", "text"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model fitted on the positive training labels and the unlabelled corpus."""
    docs = read(spark, data_dir, "documents")
    features = materialize(
        docs.select("doc_id", quality.text_features(col("text")).alias("features"))
    )
    trusted = read(spark, data_dir, "labels").where(
        f"quality = 1 AND NOT {_QUALITY_HELD_OUT}"
    )
    model = quality.fit_quality(
        materialize(features.join(trusted, "doc_id", "left_semi")), features
    )
    return _select_predictions(
        features.withColumn("score", model.score()),
        _QUALITY_HELD_OUT,
        QUALITY_THRESHOLD,
    )


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    training_labels = read(spark, data_dir, "labels").where(f"NOT {_TOXICITY_HELD_OUT}")
    return toxicity.fit_toxicity(read(spark, data_dir, "documents"), training_labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated probability of being toxic."""
    scored = toxicity.score_toxicity(
        read(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    return _select_predictions(scored, _TOXICITY_HELD_OUT, TOXICITY_THRESHOLD)


def _select_predictions(
    scored: DataFrame, held_out_sql: str, threshold: float
) -> DataFrame:
    return scored.selectExpr(
        "doc_id",
        f"{held_out_sql} AS held_out",
        "score",
        f"int(score >= {threshold}D) AS predicted",
    )


def build_round_robin_weights(docs: DataFrame) -> DataFrame:
    """Assign the weights 3, 1, 2, 3, ... to the sources in code point order, with null last."""
    sources = docs.selectExpr("source IS NULL AS unnamed", "source").distinct()
    numbered = with_prefix_sums(sources, {"position": "1"}, ["unnamed", "source"])
    return numbered.selectExpr(
        "source", "array(3D, 1D, 2D)[int(position % 3)] AS weight"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, its source's size and target, and its token count in the mixed corpus.

    Rows with the same id and source are aggregated into one document.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "source", "text")
    plan = materialize(
        mixing.plan_mix(
            docs, build_round_robin_weights(docs), MIX_TOTAL_RATIO, MIX_MAX_EPOCHS
        )
    )
    sampled_counts = mixing.apply_mix(docs, plan).select(
        "doc_id", "source", mixing.token_count().alias("taken")
    )
    sizes = plan.selectExpr(
        "doc_id",
        "source",
        "size * copies AS size",
        "source_size",
        "target",
        "0L AS taken",
    )
    agg_exprs = (
        "sum(size) AS size",
        "max(source_size) AS source_size",
        "max(target) AS target",
        "sum(taken) AS taken",
    )
    return (
        sizes.unionByName(sampled_counts, allowMissingColumns=True)
        .groupBy("doc_id", "source")
        .agg(*map(expr, agg_exprs))
        .select("doc_id", "size", "source_size", "target", "taken", "source")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, the benchmark items it contains and the highest similarity."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    return decontamination.mark_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "contaminated",
        "size(leaks) AS n_leaks",
        "coalesce(array_max(leaks.similarity), 0D) AS similarity",
        "leaks",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each vector whose id is a multiple of 100, excluding the vector itself."""
    embeddings = read(spark, data_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        neighbours.build_index(embeddings), embeddings.where("vec_id % 100 = 0")
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document, with the location and text of each match."""
    return licenses.scan_licenses(read(spark, data_dir, "documents")).select(
        "doc_id", "licenses", "findings"
    )


# Brute-force DuckDB reference query whose result `near_duplicate_groups` must match.
NEAR_DUPLICATE_GROUPS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS MATERIALIZED (
    SELECT DISTINCT doc_id, unnest([words[i:i + 2] FOR i IN range(1, greatest(len(words) - 1, 2))]) AS shingle
    FROM worded
    WHERE len(words) > 0
), sizes AS MATERIALIZED (
    SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), in_common AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle)
    GROUP BY one, other
), links AS MATERIALIZED (
    SELECT one, other
    FROM in_common JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
), reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sizes UNION SELECT doc_id, other FROM reachable JOIN links ON one = reached
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking pairs whose three-word shingles have a Jaccard similarity of at least 0.85."""
    marked = mark_near_duplicates(
        read(spark, data_dir, "documents"),
        MinMaxHashing(shingle_words=3, threshold=0.85),
    )
    return marked.select("doc_id", "n_shingles", "component_id", "kept")


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating identical texts."""
    return assign_shards(
        read(spark, data_dir, "documents").select("doc_id", "text"), NUM_SHARDS
    ).selectExpr(
        "doc_id",
        "size",
        "crc32(text) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )
