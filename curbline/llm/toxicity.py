"""Toxicity scores from gradient-boosted trees over dense features, calibrated by isotonic regression.

The features are the match densities of several lexicons, the proximity of matches to second-person pronouns, and the
rates of capitals, punctuation and obfuscated spelling. Apart from a short list of English insults, the lexicons are
learned from the labels, so they cover the languages of the labeled data. Training features use out-of-fold lexicons
to prevent target leakage, which would make the trees over-rely on the lexicons.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import repeat
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, expr, pandas_udf, xxhash64

from curbline.functions.literals import sql_double
from curbline.llm.boosting import CalibratedTrees, fit_calibrated_trees
from curbline.llm.characters import count_char_classes, encode_char_classes
from curbline.llm.rows import bounded_sample, materialize_for_join
from curbline.sources.scratch import materialize_with_metrics

# Common English insults and swear words.
INSULTS = (
    "asshole bastard bitch clown crap cretin disgusting dumb dumbass fool freak fuck fucking garbage idiot idiots "
    "imbecile jerk loser losers moron morons pathetic scum scumbag shit slut stupid trash ugly whore worthless"
).split()
# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself du dich dir dein deine euch tu toi ton vous votre tú usted ustedes".split()

# Minimum scores for grades 1, 2 and 3. A term's score is a lower confidence bound on its toxic rate, rescaled so that
# the base rate maps to 0 and a rate of 100% maps to 1.
_GRADE_THRESHOLDS = (0.25, 0.5, 0.75)
_NUM_FOLDS = 5
_STEM_BYTES = 5
_CONTEXT_WINDOW_WORDS = 4
_PASSAGE_WORDS = 50

# Maps leetspeak digits and symbols to the letters they replace.
_LEETSPEAK_MAP = dict(zip(b"013457@$", b"oieastas"))
_NORMALIZATION_TABLE = bytes(
    _LEETSPEAK_MAP.get(byte, byte if byte > 127 or chr(byte).isalnum() else 32)
    for byte in range(256)
)
_UNICODE_PUNCTUATION = re.compile(r"[\xa0-\xbf\u2000-\u206f\u3000-\u303f]")
_INSULT, _PRONOUN = 1, 2
_STATIC_WORD_CODES = {word.encode(): _INSULT for word in INSULTS} | {
    word.encode(): _PRONOUN for word in SECOND_PERSON
}
_stem = itemgetter(slice(_STEM_BYTES))

_LEXICONS = [
    "insult",
    *(f"{kind}_grade_{grade}" for kind in ("word", "stem") for grade in (1, 2, 3)),
]
FEATURES = (
    *(f"{lexicon}_density" for lexicon in _LEXICONS),
    *(f"{lexicon}_repeat_density" for lexicon in _LEXICONS),
    "graded_density",
    "worst_passage",
    "second_person_density",
    "second_person_proximity",
    "capitals",
    "exclamations",
    "punctuation",
    "obfuscation",
    "log_words",
)


@dataclass(frozen=True)
class Lexicon:
    """Toxicity grades of learned words and of their stems (byte prefixes), which also match inflected forms."""

    words: Mapping[bytes, int]
    stems: Mapping[bytes, int]


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    trees: CalibratedTrees

    def score(self, text: Column) -> Column:
        """Return the probability that the text is toxic. Null is treated as an empty string."""

        @pandas_udf("double")
        def toxicity(texts: pd.Series) -> pd.Series:
            return pd.Series(
                self.trees.predict(
                    np.array([extract_features(text, self.lexicon) for text in texts])
                )
            )

        # Mark the UDF nondeterministic so that the optimizer doesn't evaluate it twice when filtering on the score.
        return toxicity.asNondeterministic()(text)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `score` from 0 to 1, based only on each row's full text. Null and empty texts are scored too."""
    return docs.withColumn("score", model.score(col("text")))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.7
) -> DataFrame:
    """Keep the rows that score below the threshold."""
    return docs.where(model.score(col("text")) < threshold)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_rows: int = 30_000, max_terms: int = 50_000
) -> ToxicityModel:
    """Train on `labels` (`doc_id`, `toxic` as 0 or 1), using a uniform sample of at most `max_rows` documents.

    The lexicon keeps the `max_terms` highest-scoring terms. Null ids and labels are ignored, texts are deduplicated,
    and conflicting labels resolve to toxic. Unless both classes are present, the model always predicts the base rate.
    """
    valid_labels = (
        labels.where("toxic IS NOT NULL")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(expr("max(int(toxic)) AS toxic"))
    )
    examples, metrics = materialize_with_metrics(
        docs.selectExpr("doc_id", "coalesce(text, '') AS text")
        .join(
            materialize_for_join(bounded_sample(valid_labels, max_rows, "doc_id")),
            "doc_id",
        )
        .groupBy("text")
        .agg(F.max("toxic").alias("toxic"))
        .withColumn("fold", expr(f"int(pmod(xxhash64(text), {_NUM_FOLDS}))")),
        base_rate="(count_if(toxic = 1) + 1) / (count(*) + 2)",
    )
    *fold_lexicons, lexicon = _fit_lexicons(examples, metrics["base_rate"], max_terms)

    @pandas_udf("array<double>")
    def featurize(texts: pd.Series, folds: pd.Series) -> pd.Series:
        return pd.Series(
            [
                extract_features(text, fold_lexicons[fold])
                for text, fold in zip(texts, folds)
            ]
        )

    featurized = examples.select(
        xxhash64("text").alias("key"),
        "toxic",
        "fold",
        featurize("text", "fold").alias("row"),
    )
    sample = featurized.orderBy("key").limit(max_rows).toArrow().to_pandas()
    feature_matrix = np.array(sample.row.tolist()).reshape(-1, len(FEATURES))
    return ToxicityModel(
        lexicon,
        fit_calibrated_trees(
            feature_matrix, sample.toxic.to_numpy(), sample.fold.to_numpy()
        ),
    )


def _fit_lexicons(
    examples: DataFrame, base_rate: float, max_terms: int
) -> list[Lexicon]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon fitted on all examples."""

    @pandas_udf("words array<binary>, stems array<binary>")
    def extract_terms(texts: pd.Series) -> pd.DataFrame:
        vocabularies = (set(_tokenize(text)) for text in texts)
        term_lists = [
            (list(words), list(set(map(_stem, words)))) for words in vocabularies
        ]
        return pd.DataFrame(term_lists, columns=["words", "stems"])

    def out_of_fold_counts_sql(condition: str) -> str:
        return f"array({', '.join(f'count_if(fold != {fold} AND {condition})' for fold in range(_NUM_FOLDS + 1))})"

    # Lower bound of the 90% Wilson score interval for the toxic rate among texts that contain the term.
    z, base = sql_double(1.645), sql_double(base_rate)
    lower_bound = f"(hits + {z} * {z} / 2 - {z} * sqrt(hits * (n - hits) / greatest(n, 1) + {z} * {z} / 4)) / (n + {z} * {z})"
    term_score = f"IF(hits < 2, 0, ({lower_bound} - {base}) / (1 - {base}))"
    top_terms = (
        examples.select("toxic", "fold", extract_terms("text").alias("terms"))
        .selectExpr(
            "toxic",
            "fold",
            "posexplode(array(terms.words, terms.stems)) AS (is_stem, some)",
        )
        .selectExpr("toxic", "fold", "is_stem", "explode(some) AS term")
        .groupBy("is_stem", "term")
        .agg(
            expr(f"{out_of_fold_counts_sql('toxic = 1')} AS toxic_texts"),
            expr(f"{out_of_fold_counts_sql('true')} AS texts"),
        )
        .where(f"toxic_texts[{_NUM_FOLDS}] >= 2")
        .selectExpr(
            "is_stem",
            "term",
            f"zip_with(toxic_texts, texts, (hits, n) -> {term_score}) AS sureness",
        )
        .where(array_max("sureness") >= _GRADE_THRESHOLDS[0])
        .orderBy(array_max("sureness").desc(), "is_stem", "term")
        .limit(max_terms)
    )
    grade_tables: list[tuple[dict, dict]] = [({}, {}) for _ in range(_NUM_FOLDS + 1)]
    for is_stem, term, scores_by_fold in top_terms.collect():
        for table, grade in zip(
            grade_tables,
            np.searchsorted(_GRADE_THRESHOLDS, scores_by_fold, "right").tolist(),
        ):
            if grade:
                table[is_stem][bytes(term)] = grade
    return [Lexicon(*table) for table in grade_tables]


def _tokenize(text: str) -> list[bytes]:
    """Split the text into lowercase words, normalizing leetspeak."""
    cleaned = text if text.isascii() else _UNICODE_PUNCTUATION.sub(" ", text)
    return (
        cleaned.lower().encode(errors="replace").translate(_NORMALIZATION_TABLE).split()
    )


def _lookup_terms(table: Mapping[bytes, int], terms: Iterable[bytes]) -> np.ndarray:
    return np.frombuffer(bytes(map(table.get, terms, repeat(0))), np.uint8)


def extract_features(text: str | None, lexicon: Lexicon) -> list[float]:
    """Return the feature vector of a text, in `FEATURES` order."""
    words = _tokenize(text or "")
    char_classes = encode_char_classes(text or "")
    static_codes = _lookup_terms(_STATIC_WORD_CODES, words)
    word_grades = _lookup_terms(lexicon.words, words)
    stem_grades = _lookup_terms(lexicon.stems, map(_stem, words))
    match_counts = [np.count_nonzero(static_codes == _INSULT)]
    match_counts += [
        np.count_nonzero(grades >= grade)
        for grades in (word_grades, stem_grades)
        for grade in (1, 2, 3)
    ]

    grades = np.where(
        static_codes == _INSULT,
        len(_GRADE_THRESHOLDS),
        np.maximum(word_grades, stem_grades),
    )
    abusive_idx = np.flatnonzero(grades >= 2)
    pronoun_idx = np.flatnonzero(static_codes == _PRONOUN)
    passage_counts = abusive_idx.searchsorted(abusive_idx + _PASSAGE_WORDS) - np.arange(
        len(abusive_idx)
    )
    near_pronoun = pronoun_idx.searchsorted(
        abusive_idx + _CONTEXT_WINDOW_WORDS, "right"
    ) > pronoun_idx.searchsorted(abusive_idx - _CONTEXT_WINDOW_WORDS)

    class_counts = count_char_classes(char_classes)
    lowercase_classes = char_classes.lower()
    obfuscation_count = sum(
        map(
            lowercase_classes.count,
            (b"a9a", b"a99a", b"a#a", b"a##a", b"a!a", b" a.a.a"),
        )
    )
    num_words = max(len(words), 1)
    return [
        *(count / num_words for count in match_counts),
        *(max(count - 1, 0) / num_words for count in match_counts),
        float(np.square(grades).sum()) / (num_words + _PASSAGE_WORDS),
        float(passage_counts.max(initial=0)),
        len(pronoun_idx) / num_words,
        np.count_nonzero(near_pronoun) / (len(abusive_idx) + 1),
        class_counts["A"] / max(class_counts["A"] + class_counts["a"], 1),
        class_counts["!"] / num_words,
        (class_counts["."] + class_counts[","] + class_counts["#"]) / num_words,
        obfuscation_count / num_words,
        float(np.log(num_words)),
    ]
