"""Tests for line deduplication against a brute-force comparison of each line with all earlier lines."""

import random

import pytest

from curbline.llm.line_dedup import _edit_distance_sql, dedup_lines
from tests.helpers import make_df, collect_rows
from tests.llm.made_up import collect_by_id, make_documents, words


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def brute_force_line_dedup(documents, max_edits, unit, min_tokens):
    seen, results = [], {}
    for doc_id, text in enumerate(documents):
        retained_lines = []
        for line in text.split("\n"):
            tokens = line.split() if unit == "word" else list(" ".join(line.split()))
            is_duplicate = any(
                tokens == other
                or (
                    min(len(tokens), len(other)) >= min_tokens
                    and edit_distance(tokens, other) <= max_edits
                )
                for other in seen
            )
            if not (tokens and is_duplicate):
                retained_lines.append(line)
            seen.append(tokens)
        results[doc_id] = "\n".join(retained_lines)
    return results


def make_small_alphabet_documents(alphabet, separator):
    rng = random.Random(1)
    lines = [
        separator.join(rng.choices(alphabet, k=rng.randint(0, 10))) for _ in range(240)
    ]
    return ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]


@pytest.mark.parametrize(
    ("max_edits", "unit", "alphabet"),
    [
        (0, "word", "ab"),
        (1, "word", "abc"),
        (1, "character", "aé😀"),
        (2, "word", "abcd"),
    ],
)
def test_matches_brute_force(spark, max_edits, unit, alphabet):
    documents = make_small_alphabet_documents(alphabet, " " if unit == "word" else "")
    result = dedup_lines(
        make_documents(spark, documents), max_edits, unit, min_tokens=4
    )
    assert collect_by_id(result, "text") == brute_force_line_dedup(
        documents, max_edits, unit, 4
    )


def test_deduplicates_boilerplate_line_with_many_variants(spark, as_if_large):
    documents = [
        f"last edited on day {number} by staff\nall is well\nonly {number}"
        for number in range(300)
    ]
    assert collect_by_id(
        dedup_lines(make_documents(spark, documents)), "text"
    ) == brute_force_line_dedup(documents, 1, "word", 5)


def test_reports_removed_lines_for_edge_case_rows(spark):
    long_line = " ".join(words(random.Random(2), 30_000))
    rows = [
        (None, "one two three four five\nfresh"),
        (1, "one two three four five\n\n \none  two three\tfour five "),
        (1, "one two three four five\n\n \none  two three\tfour five "),
        (2, "one two three and four five\none two three four"),
        (3, None),
        (4, ""),
        (5, long_line),
        (6, "new " + long_line),
    ]
    result = dedup_lines(make_documents(spark, rows))
    assert collect_rows(result, "doc_id", "text", "n_lines", "n_removed") == [
        (None, "fresh", 2, 1),
        (1, "one two three four five\n\n ", 4, 1),
        (1, "one two three four five\n\n ", 4, 1),
        (2, "one two three four", 2, 1),
        (3, None, 0, 0),
        (4, "", 0, 0),
        (5, long_line, 1, 0),
        (6, "", 1, 1),
    ]
    assert collect_by_id(result, "removed")[2] == [
        {"line_no": 0, "earlier_doc_id": 1, "earlier_line_no": 0, "edits": 1}
    ]


@pytest.mark.parametrize("bound", [1, 3])
def test_bounded_edit_distance(spark, bound):
    rng = random.Random(3)
    pairs = [
        (n, *(rng.choices("ab", k=rng.randint(0, 7)) for _ in range(2)))
        for n in range(600)
    ]
    pairs_df = make_df(spark, "n int, first array<string>, second array<string>", pairs)
    distances = [edit_distance(a, b) for _, a, b in pairs]
    expected = [
        (n, distance if distance <= bound else None)
        for n, distance in enumerate(distances)
    ]
    assert (
        collect_rows(
            pairs_df.selectExpr(
                "n", _edit_distance_sql("first", "second", bound) + " AS edits"
            )
        )
        == expected
    )
