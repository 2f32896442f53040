"""Tests for near-duplicate clustering against an all-pairs comparison of shingle sets."""

import random
from itertools import combinations

import duckdb
import numpy as np
import pytest

from curbline.llm import queries
from curbline.llm.minmax_hashing import MinMaxHashing, compute_signature
from curbline.llm.near_dedup import drop_near_duplicates, mark_near_duplicates
from tests.helpers import collect_rows
from tests.llm.made_up import apply_random_edits, make_documents, words

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_near_dedup(documents, shingle_size, threshold_pct):
    shingle_sets = {}
    for doc_id, text in documents:
        tokens = (text or "").encode().lower().split()
        shingle_sets[doc_id] = {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }
    component = {doc_id: doc_id for doc_id in shingle_sets}
    for (a, first), (b, second) in combinations(shingle_sets.items(), 2):
        if first and 100 * min(len(first), len(second)) >= threshold_pct * max(
            len(first), len(second)
        ):
            overlap = len(first & second)
            if (
                100 * overlap >= threshold_pct * (len(first) + len(second) - overlap)
                and component[a] != component[b]
            ):
                low, high = sorted((component[a], component[b]))
                component = {
                    doc_id: low if root == high else root
                    for doc_id, root in component.items()
                }
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in component.items()
    )


def make_near_duplicate_clusters(seed):
    """Generate chains of edited copies near the similarity threshold, so many edges bypass the cluster centre."""
    rng, documents = random.Random(seed), []
    for size in (2, 3, 10, 150):
        cluster = [" ".join(words(rng, 120))]
        while len(cluster) < size:
            cluster.append(
                apply_random_edits(rng, rng.choice(cluster), rng.randint(0, 5))
            )
        documents += cluster
    shared_prefix = " ".join(words(rng, 80))
    documents += [
        f"{shared_prefix} {' '.join(words(rng, rng.randint(3, 30)))}" for _ in range(60)
    ]
    rng.shuffle(documents)
    return list(enumerate(documents))


def test_matches_brute_force(spark):
    documents = make_near_duplicate_clusters(1)
    assert collect_rows(
        mark_near_duplicates(make_documents(spark, documents)), *COLUMNS
    ) == brute_force_near_dedup(documents, 5, 80)


def test_matches_brute_force_when_clusters_span_many_tiles(spark, as_if_large):
    documents = make_near_duplicate_clusters(2)
    result = mark_near_duplicates(
        make_documents(spark, documents), MinMaxHashing(3, 0.85)
    )
    assert collect_rows(result, *COLUMNS) == brute_force_near_dedup(documents, 3, 85)


def test_query_on_sample_documents(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    documents = collect_rows(
        queries.read(spark, data_dir, "documents"), "doc_id", "text"
    )
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        duckdb_rows = sorted(conn.sql(queries.NEAR_DUPLICATE_GROUPS_SQL).fetchall())
    assert (
        collect_rows(queries.near_duplicate_groups(spark, data_dir))
        == brute_force_near_dedup(documents, 3, 85)
        == duckdb_rows
    )


def test_edge_case_rows_and_threshold_boundary(spark):
    tokens = [f"w{number}" for number in range(22)]
    long_text = " ".join(f"x{number}" for number in range(100_000))
    rows = [
        (None, "Two WORDS"),
        (1, "two\twords\n"),
        (1, "two\twords\n"),
        (2, None),
        (3, " \n"),
        (4, " \n"),
        (5, "É"),
        (6, "é"),
        (7, " ".join(tokens)),
        (8, " ".join(tokens[:19])),
        (9, " ".join(tokens[4:])),
        (10, long_text),
        (11, long_text + " more"),
    ]
    docs = make_documents(spark, rows)
    hashing = MinMaxHashing(3, 0.85)
    assert collect_rows(mark_near_duplicates(docs, hashing), *COLUMNS) == [
        (None, 1, 1, False),
        (1, 1, 1, True),
        (1, 1, 1, True),
        (2, 0, 2, True),
        (3, 0, 3, True),
        (4, 0, 4, True),
        (5, 1, 5, True),
        (6, 1, 6, True),
        (7, 20, 7, True),
        (8, 17, 7, False),
        (9, 16, 9, True),
        (10, 99_998, 10, True),
        (11, 99_999, 10, False),
    ]
    assert collect_rows(drop_near_duplicates(docs, hashing), "doc_id") == [
        (n,) for n in (1, 2, 3, 4, 5, 6, 7, 9, 10)
    ]


@pytest.mark.parametrize("shared", [2, 10, 18])
def test_min_and_max_hashes_both_estimate_jaccard_similarity(shared):
    hashing = MinMaxHashing(shingle_words=1)
    matches = []
    for trial in range(100):
        first, second = (
            hashing.shingle_set(
                " ".join(f"{trial}-{n}" for n in range(start, start + 20)).encode()
            )
            for start in (0, 20 - shared)
        )
        matches.append(
            compute_signature(first, *hashing.coefficients())
            == compute_signature(second, *hashing.coefficients())
        )
    min_max_match_rates = np.reshape(matches, (-1, 2, hashing.permutations)).mean(
        axis=(0, 2)
    )
    assert min_max_match_rates == pytest.approx(shared / (40 - shared), abs=0.02)
