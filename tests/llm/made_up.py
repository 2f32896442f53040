"""Synthetic text and table generators for the corpus tests. No real text is used."""

import random

from tests.helpers import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
_SYLLABLES = "ba ke li mo nu pa re si to vu wa xe yo zi ché ñu".split()


def words(rng: random.Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(rng: random.Random, num_words: int) -> str:
    """Generate sentences of random pseudo-words, with line breaks after some sentences."""
    remaining_words = words(rng, num_words)
    sentences = []
    while remaining_words:
        length = rng.randint(4, 16)
        sentences.append(
            " ".join(remaining_words[:length]).capitalize()
            + rng.choice([". ", ". ", ".\n"])
        )
        remaining_words = remaining_words[length:]
    return "".join(sentences).strip()


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split(" ")
    for i in rng.sample(range(len(tokens)), num_edits):
        tokens[i] = "q" + words(rng, 1)[0]
    return " ".join(tokens)


def make_documents(spark, values):
    """Create a documents DataFrame from (id, text) pairs or plain texts, which use their index as the ID."""
    rows = [
        value if isinstance(value, tuple) else (index, value)
        for index, value in enumerate(values)
    ]
    return make_df(spark, "doc_id long, text string", rows).repartition(3)


def collect_by_id(df, column):
    return {
        row["doc_id"]: row[column]
        for row in df.select("doc_id", column).toArrow().to_pylist()
    }
