"""Detect license notices in documents using conditional compression.

A text block containing a license compresses better when zstandard uses that license's template as a raw dictionary.
Templates are ranked by bytes saved, and the top candidates are aligned with the block word by word. The resulting
diff distinguishes a license from similar licenses and from modified text with a different meaning.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import compress
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, pandas_udf

from curbline.functions.literals import sql_text
from curbline.llm.license_templates import (
    LICENSE_KEYWORDS,
    DECISIVE_WORDS,
    TEMPLATES,
    LicenseTemplate,
)

_FINDINGS_SCHEMA = """array<struct<license: string, start: int, `end`: int, saved_bytes: int, reduction: double,
    missing_words: array<string>, added_words: array<string>, confirmed: boolean>>"""
_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)*\b|[^\W_]+")
# Words that a notice can add or omit without changing its meaning.
_STOP_WORDS = frozenset({"a", "an", "the", "terms", "of", "v", "version"})
_MAX_CANDIDATES = 8
_EDIT_COST = 8
_NOTICE_WORDS = 12


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    cues: Sequence[str] = LICENSE_KEYWORDS,
    min_reduction: float = 0.3,
    max_difference: float = 0.2,
) -> DataFrame:
    """Add the columns `findings` (ordered by position) and `licenses` (sorted names of the confirmed findings).

    Only text near the keywords in `cues` is scanned, so every template must contain at least one. Each finding has
    the `license`, its `start` and `end` character offsets, `saved_bytes`, `reduction` (bytes saved as a fraction of
    what the template saves on its own text), `missing_words` and `added_words`.

    A finding is reported if its reduction is at least `min_reduction` and the fraction of differing words is at most
    `max_difference`. It is `confirmed` unless the differences include a version number, a name in a short notice or
    a word like "not". Overlapping findings are resolved by most words matched, then most bytes saved, then template
    order.

    Null and empty texts have no findings. Rows are scanned independently without a shuffle, so duplicates are kept.
    """
    cues = [cue.lower() for cue in cues]
    for template in templates:
        if not any(cue in template.text.lower() for cue in cues):
            raise ValueError(
                f"a template of {template.license} holds none of the cues, so it could never be found"
            )

    @pandas_udf(_FINDINGS_SCHEMA)
    def scan_udf(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = LicenseScanner(templates, cues, min_reduction, max_difference)
        for texts in batches:
            yield pd.Series(
                [
                    [match._asdict() for match in scanner.scan(text or "")]
                    for text in texts
                ],
                dtype=object,
            )

    # Prefilter in the JVM so that texts without a keyword are never sent to the Python worker.
    has_cue_sql = (
        " OR ".join(f"contains(lowered, {sql_text(cue.split()[0])})" for cue in cues)
        or "false"
    )
    candidates = expr(
        f"IF(exists(array(lower(text)), lowered -> {has_cue_sql}), text, NULL)"
    )
    names = "array_sort(array_distinct(transform(filter(findings, found -> found.confirmed), found -> found.license)))"
    return docs.withColumn("findings", scan_udf(candidates)).withColumn(
        "licenses", expr(names)
    )


class Finding(NamedTuple):
    license: str
    start: int
    end: int
    saved_bytes: int
    reduction: float
    missing_words: list[str]
    added_words: list[str]
    confirmed: bool


class Alignment(NamedTuple):
    """A span of a block, as `start` and `end` word offsets, and its diff against a template."""

    start: int
    end: int
    missing: list[str]
    added: list[str]


def _normalize_word(word: str) -> str:
    return word.lower().replace("licence", "license")


def _build_compressor(dictionary: bytes | None) -> zstandard.ZstdCompressor:
    """Build a compressor at a negative level, which leaves literals uncompressed so only matches save bytes."""
    raw_dict = dictionary and zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(
        level=-1, dict_data=raw_dict, write_content_size=False, write_dict_id=False
    )


def _encode_words(words: Sequence[str]) -> bytes:
    """Encode words with compressible padding, since zstandard stores a block uncompressed if it barely shrinks."""
    return f"( {' '.join(words)} {'~' * 64}".encode()


class LicenseScanner:
    """Scans texts for license notices within a single task. See `scan_licenses`."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate],
        cues: Sequence[str],
        min_reduction: float,
        max_difference: float,
    ) -> None:
        self._min_reduction = min_reduction
        self._max_difference = max_difference
        self._names = [template.license for template in templates]
        self._wordings = [
            [_normalize_word(word) for word in _WORD_PATTERN.findall(template.text)]
            for template in templates
        ]
        self._plain = _build_compressor(None)
        self._primed = [
            _build_compressor(f"[[[ {' '.join(words)} ]]]]]]]]".encode())
            for words in self._wordings
        ]
        self._own_savings = [
            max(
                len(self._plain.compress(_encode_words(words)))
                - len(compressor.compress(_encode_words(words))),
                1,
            )
            for words, compressor in zip(self._wordings, self._primed)
        ]
        self._cue = re.compile(
            "|".join(r"\s+".join(map(re.escape, cue.split())) for cue in cues),
            re.IGNORECASE,
        )
        self._reach = 2 * max((len(template.text) for template in templates), default=0)
        self._margins = [2 ** (len(words) + 2).bit_length() for words in self._wordings]
        self._stride = 2 * max(map(len, self._wordings), default=1)

    def scan(self, text: str) -> Iterator[Finding]:
        for start, end in self._stretches(text):
            tokens = list(_WORD_PATTERN.finditer(text, start, end))
            words = [_normalize_word(token[0]) for token in tokens]
            # Blocks overlap by 50%, so a notice starting in the first half of a block is fully contained in it.
            offset = 0
            while offset < len(words):
                is_last = offset + 2 * self._stride >= len(words)
                step = len(words) if is_last else self._stride
                for finding in self._in_block(
                    words, offset, min(offset + 2 * self._stride, len(words))
                ):
                    if finding.start < offset + step:
                        yield finding._replace(
                            start=tokens[finding.start].start(),
                            end=tokens[finding.end - 1].end(),
                        )
                        step = max(step, finding.end - offset)
                offset += step

    def _stretches(self, text: str) -> list[list[int]]:
        spans: list[list[int]] = []
        for match in self._cue.finditer(text):
            if not spans or match.start() - self._reach > spans[-1][1]:
                spans.append([max(match.start() - self._reach, 0), 0])
            spans[-1][1] = match.end() + self._reach
        return spans

    def _in_block(self, words: list[str], start: int, end: int) -> Iterator[Finding]:
        """Yield the best finding in `words[start:end]`, recursing on both sides of it. Spans are word offsets."""
        block = words[start:end]
        matches = filter(
            None,
            (
                self._checked(template_id, saved, block)
                for template_id, saved in self._winners(block)
            ),
        )
        if best := max(matches, key=lambda match: match[0], default=None):
            finding = best[1]._replace(
                start=start + best[1].start, end=start + best[1].end
            )
            yield from self._in_block(words, start, finding.start)
            yield finding
            yield from self._in_block(words, finding.end, end)

    def _winners(self, block: list[str]) -> list[tuple[int, int]]:
        """Return (template index, bytes saved) for the top templates by absolute or relative savings.

        Each template is scored only on words within about its own length of a keyword, so that the savings of short
        templates are not lost in noise.
        """
        text = " ".join(block)
        cue_positions = [
            text.count(" ", 0, match.start()) for match in self._cue.finditer(text)
        ]
        if not cue_positions:
            return []
        cue_dist = np.abs(np.arange(len(block))[:, None] - cue_positions).min(axis=1)
        excerpts = {
            margin: _encode_words(list(compress(block, cue_dist <= margin)))
            for margin in set(self._margins)
        }
        baseline_sizes = {
            margin: len(self._plain.compress(excerpt))
            for margin, excerpt in excerpts.items()
        }
        saved = np.array(
            [
                baseline_sizes[m] - len(c.compress(excerpts[m]))
                for m, c in zip(self._margins, self._primed)
            ]
        )
        ratios = saved / self._own_savings
        eligible = np.flatnonzero(ratios >= self._min_reduction)
        rankings = (
            eligible[np.argsort(-metric[eligible], kind="stable")][:_MAX_CANDIDATES]
            for metric in (saved, ratios)
        )
        return [
            (template_id, int(saved[template_id]))
            for template_id in dict.fromkeys(np.concatenate(list(rankings)))
        ]

    def _checked(
        self, template_id: int, saved: int, block: list[str]
    ) -> tuple[int, Finding] | None:
        template_words = self._wordings[template_id]
        start, end, missing, added = align_template(template_words, block)
        deletions, insertions = (
            [word for word in words if word not in _STOP_WORDS]
            for words in (missing, added)
        )
        if start == end or max(
            len(deletions), len(insertions)
        ) > self._max_difference * len(template_words):
            return None
        # A short notice is mostly the license name, so every word is required. A full text may omit words, but not
        # numbers.
        lacks_required_word = any(
            len(template_words) <= _NOTICE_WORDS or word[0].isdigit()
            for word in deletions
        )
        negated = start > 0 and not {"not", "never"}.isdisjoint(
            block[max(start - 2, 0) : start]
        )
        confirmed = (
            not lacks_required_word
            and not negated
            and DECISIVE_WORDS.isdisjoint(deletions + insertions)
        )
        reduction = min(saved / self._own_savings[template_id], 1.0)
        score = len(template_words) - len(missing) - len(deletions) - len(insertions)
        return score, Finding(
            self._names[template_id],
            start,
            end,
            saved,
            reduction,
            missing,
            added,
            confirmed,
        )


def align_template(template: Sequence[str], block: Sequence[str]) -> Alignment:
    """Return the first span of `block` with minimum weighted edit distance to `template`.

    Stop words are cheaper to insert or delete than other words.
    """
    del_costs, ins_costs = (
        [1 if word in _STOP_WORDS else _EDIT_COST for word in words]
        for words in (template, block)
    )
    vocab = {word: word_id for word_id, word in enumerate(template)}
    word_ids = np.array([vocab.get(word, -1) for word in block])
    cum_ins_costs = np.cumsum([0, *ins_costs])
    costs = np.zeros((len(template) + 1, len(block) + 1), int)
    for row, word in enumerate(template, 1):
        costs[row] = costs[row - 1] + del_costs[row - 1]
        np.minimum(
            costs[row, 1:],
            costs[row - 1, :-1] + _EDIT_COST * (word_ids != vocab[word]),
            out=costs[row, 1:],
        )
        costs[row] = np.minimum.accumulate(costs[row] - cum_ins_costs) + cum_ins_costs

    row = len(template)
    column = int(costs[-1].argmin())
    end, missing, added = column, [], []
    while row:
        is_mismatch = column > 0 and template[row - 1] != block[column - 1]
        if (
            column
            and costs[row, column]
            == costs[row - 1, column - 1] + _EDIT_COST * is_mismatch
        ):
            row, column = row - 1, column - 1
            if is_mismatch:
                missing.append(template[row])
                added.append(block[column])
        elif costs[row, column] == costs[row - 1, column] + del_costs[row - 1]:
            row -= 1
            missing.append(template[row])
        else:
            column -= 1
            added.append(block[column])
    return Alignment(column, end, missing[::-1], added[::-1])
