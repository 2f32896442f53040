"""Tests for benchmark contamination detection, checked against a brute-force comparison of all windows and items."""

import math
import random
import re
from collections import Counter

import pytest

from curbline.llm import queries
from curbline.llm.decontamination import (
    ContaminationConfig,
    drop_contaminated,
    mark_contamination,
    join_within_hamming_radius,
)
from tests.helpers import make_df, collect_rows
from tests.llm.made_up import (
    collect_by_id,
    apply_random_edits,
    generate_text,
    make_documents,
    words,
)

ITEMS_SCHEMA = "item_id long, text string"


def tokens(text):
    return re.findall(r"[^\W_]+", text.lower())


def count_ngrams(token_list, n):
    return Counter(
        tuple(token_list[i : i + n]) for i in range(max(len(token_list) - n + 1, 1))
    )


def brute_force_leaks(documents, items, config):
    item_shingles = [count_ngrams(tokens(item), config.shingle_words) for item in items]
    doc_freq = Counter(shingle for item in item_shingles for shingle in item)

    def total_weight(shingles):
        return sum(
            n * (1 + math.floor(math.log2(len(items) / doc_freq.get(shingle, 1))))
            for shingle, n in shingles.items()
        )

    leaks = {}
    for doc_id, doc_tokens in enumerate(map(tokens, documents)):
        for item_id, item in enumerate(item_shingles):
            length = len(tokens(items[item_id]))
            windows = [
                count_ngrams(doc_tokens[i : i + length], config.shingle_words)
                for i in range(len(doc_tokens) - length + 1)
            ]
            scores = [
                total_weight(window & item) / total_weight(window | item)
                for window in windows
            ]
            if scores and max(scores) >= config.threshold:
                leaks[doc_id, item_id] = (scores.index(max(scores)), max(scores))
    return leaks


def collect_leaks(spark, documents, items, config):
    marked_df = mark_contamination(
        make_documents(spark, documents),
        make_df(spark, ITEMS_SCHEMA, list(enumerate(items))),
        config,
    )
    return {
        (doc_id, leak["item_id"]): (leak["first_word"], leak["similarity"])
        for doc_id, leaks in collect_by_id(marked_df, "leaks").items()
        for leak in leaks
    }


def make_contaminated_corpus():
    rng = random.Random(1)
    items = [
        f"Which of the following is true {' '.join(words(rng, rng.randint(10, 70)))}"
        for _ in range(8)
    ]
    leaks = [
        apply_random_edits(rng, rng.choice(items), rng.choice([0, 1, 1, 2, 4])).upper()
        for _ in range(60)
    ]
    return [
        f"{generate_text(rng, rng.randint(0, 20))} {leak} {generate_text(rng, rng.randint(0, 20))}"
        for leak in leaks
    ], items


def test_matches_brute_force(spark):
    documents, items = make_contaminated_corpus()
    expected = brute_force_leaks(documents, items, ContaminationConfig())
    assert any(similarity < 0.9 for _, similarity in expected.values())
    assert collect_leaks(spark, documents, items, ContaminationConfig()) == expected


def test_matches_brute_force_with_lower_threshold_and_no_broadcast(spark, as_if_large):
    documents, items = make_contaminated_corpus()
    config = ContaminationConfig(shingle_words=3, threshold=0.6, radius=29, blocks=15)
    assert collect_leaks(spark, documents, items, config) == brute_force_leaks(
        documents, items, config
    )


@pytest.mark.parametrize(("radius", "blocks"), [(17, 6), (3, 4), (9, 5)])
def test_hamming_join_returns_each_pair_within_radius_once(spark, radius, blocks):
    rng = random.Random(2)
    items = [rng.getrandbits(64) for _ in range(5)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), radius + rng.randint(-3, 1)))
        for _ in range(500)
    ]
    windows = [rng.choice(items) ^ mask for mask in flip_masks]

    def make_fingerprint_df(id_col, fingerprints):
        rows = [(index, 9, bits - 2**63) for index, bits in enumerate(fingerprints)]
        return make_df(spark, f"{id_col} long, n_words int, fingerprint long", rows)

    result = join_within_hamming_radius(
        make_fingerprint_df("n", windows),
        make_fingerprint_df("item", items),
        ContaminationConfig(radius=radius, blocks=blocks),
    )
    pairs = [
        (n, item, (a ^ b).bit_count())
        for n, a in enumerate(windows)
        for item, b in enumerate(items)
    ]
    assert collect_rows(result, "n", "item", "hamming") == [
        pair for pair in pairs if pair[2] <= radius
    ]


def test_handles_edge_case_documents_and_items(spark):
    item = "How many moons has the planet Zorb?"
    benchmark = make_df(
        spark,
        ITEMS_SCHEMA,
        [(4, item), (3, item.upper()), (5, None), (6, "?!"), (None, "zig zag")],
    )
    long_text = generate_text(random.Random(3), 100_000)
    rows = [
        (1, item),
        (1, item),
        (1, "clean"),
        (None, f"-{item}"),
        (2, None),
        (3, ""),
        (4, "a Zig, zag"),
    ]
    docs = make_documents(spark, [*rows, (5, f"{long_text} {item}"), (6, long_text)])
    marked_df = mark_contamination(docs, benchmark).selectExpr(
        "doc_id", "contaminated", "leaks.item_id"
    )
    assert collect_rows(marked_df.where("contaminated")) == [
        (None, True, [3]),
        (1, True, [3]),
        (1, True, [3]),
        (4, True, [None]),
        (5, True, [3]),
    ]
    assert collect_rows(drop_contaminated(docs, benchmark)) == [
        (1, "clean"),
        (2, None),
        (3, ""),
        (6, long_text),
    ]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == docs.count()


def test_query_flags_only_documents_containing_a_benchmark_item(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    items = [
        " ".join(tokens(text))
        for (text,) in collect_rows(queries.read(spark, data_dir, "benchmark"), "text")
    ]
    documents = collect_by_id(queries.read(spark, data_dir, "documents"), "text")
    normalized_docs = {
        doc_id: " ".join(tokens(text)) for doc_id, text in documents.items()
    }
    expected = {
        doc_id: any(item in text for item in items)
        for doc_id, text in normalized_docs.items()
    }
    assert any(expected.values())
    assert (
        collect_by_id(queries.benchmark_leaks(spark, data_dir), "contaminated")
        == expected
    )
