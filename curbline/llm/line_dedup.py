"""Remove exact and near-duplicate lines using a deletion-neighbourhood join.

Two lines are within edit distance k if and only if deleting at most one token from each at the same k positions yields
the same variant. The join key hashes a variant with its deletion positions, so all lines sharing a key are within k
edits of each other. Each line is therefore compared only with the earliest line for that key, which keeps the cost
linear even for a hot key with millions of rows. Only built-in Spark SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, first, monotonically_increasing_id

from curbline.llm.rows import (
    MAX_ID,
    join_results,
    salted_join,
    select_keyed_texts,
    unique_column_name,
    join_texts,
)
from curbline.operators.joins import count_by_key
from curbline.sources.scratch import materialize

_SEPARATORS = {"word": " ", "character": ""}


def dedup_lines(
    docs: DataFrame, max_edits: int = 1, unit: str = "word", min_tokens: int = 5
) -> DataFrame:
    """Remove every line within `max_edits` of an earlier line in the corpus, even if that line is itself removed.

    Lines are ordered by `doc_id`, then by position, and compared after normalizing whitespace. An edit inserts,
    deletes or replaces one token, which is a "word" or a "character" depending on `unit`. Lines with fewer than
    `min_tokens` tokens must match exactly, since a single edit would make most of them match. A line of n tokens
    generates about (2n)^k / k! variants.

    Replaces `text` and adds `n_lines` (before deduplication), `n_removed` and `removed`. Each entry in `removed` has
    the zero-based `line_no`, the `earlier_doc_id` and `earlier_line_no` it duplicates, and the edit distance `edits`.

    Blank lines are always kept. Null text stays null, and both null and empty texts have zero lines. Rows with a null
    id sort last, and different texts with the same id are ordered by hash. Rows with the same id and text are treated
    as one document and get the same result.
    """
    if unit not in _SEPARATORS:
        raise ValueError(f"unit must be one of {tuple(_SEPARATORS)}, not {unit!r}")
    if not 0 <= max_edits < min_tokens:
        raise ValueError("max_edits must be at least 0 and less than min_tokens")
    separator = _SEPARATORS[unit]

    lines = materialize(
        select_keyed_texts(docs)
        .selectExpr("doc", r"posexplode(split(text, '\n')) AS (line_no, line)")
        .where(r"line RLIKE '\\S'")
        .selectExpr(
            "struct(doc, line_no) AS place", f"{_normalize_line_sql('line')} AS content"
        )
        .selectExpr(
            "place",
            "unhex(md5(content)) AS digest",
            f"split(content, '{separator}') AS tokens",
        )
        .selectExpr(
            "place",
            "digest",
            f"IF(size(tokens) >= {min_tokens}, {_pieces(max_edits)}, NULL) AS pieces",
        )
    )
    distinct_lines = materialize(
        count_by_key(
            lines,
            ["digest"],
            F.min("place").alias("place"),
            first("pieces").alias("pieces"),
        )
    )
    dupes = _find_exact_duplicates(lines, distinct_lines)
    if max_edits:
        dupes = dupes.unionByName(
            _find_near_duplicates(
                _find_candidate_lines(docs, distinct_lines), separator, max_edits
            )
        )
    return _remove_duplicate_lines(docs, dupes)


def _normalize_line_sql(line_expr: str) -> str:
    return rf"trim(regexp_replace({line_expr}, '\\s{{2,}}|[\\t\\x0B\\f\\r]', ' '))"


def _pieces(max_edits: int) -> str:
    """Build SQL for segment hashes of `tokens`, such that any two lines within `max_edits` share at least one.

    If the shorter line is split into k + 1 equal segments, k edits leave at least one intact and shift it by at most
    the number of preceding edits (Li, Deng, Wang and Feng, "Pass-Join", 2011).
    """
    hashes = []
    for length_diff in range(max_edits + 1):
        length = f"(size(tokens) - {length_diff})"
        for segment in range(max_edits + 1):
            start, end = (
                f"int({length} * {boundary} DIV {max_edits + 1})"
                for boundary in (segment, segment + 1)
            )
            edits_after = max_edits - segment
            for shift in range(
                max(-segment, length_diff - edits_after),
                min(segment, length_diff + edits_after) + 1,
            ):
                tokens = f"slice(tokens, greatest({start} + {shift}, 0) + 1, {end} - {start})"
                hashes.append(f"xxhash64({length}, {segment}, {tokens})")
    return f"array_distinct(array({', '.join(hashes)}))"


def _select_as_earlier(lines: DataFrame, *extra_cols: str) -> DataFrame:
    return lines.selectExpr(
        *extra_cols,
        "place.doc.id AS earlier_id",
        "place.doc.hash AS earlier_hash",
        "place.line_no AS earlier_line_no",
    )


def _find_exact_duplicates(lines: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    first_occurrences = _select_as_earlier(
        distinct_lines.where("copies > 1"), "digest", "copies"
    )
    return (
        salted_join(
            lines.select("digest", "place"), first_occurrences, ["digest"], "place"
        )
        .where(
            "place.doc.id != earlier_id OR place.doc.hash != earlier_hash OR place.line_no != earlier_line_no"
        )
        .selectExpr("place", "earlier_id", "earlier_line_no", "0 AS edits")
    )


def _find_candidate_lines(docs: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return the distinct lines that could share a variant, with their `content` and a `line` id in corpus order."""
    segments = distinct_lines.selectExpr("place", "explode(pieces) AS piece")
    shared_segments = count_by_key(segments, ["piece"]).where("copies > 1")
    positions = (
        salted_join(segments, shared_segments, ["piece"], "place")
        .select("place")
        .distinct()
    )
    indexed_lines = materialize(
        positions.orderBy("place").withColumn("line", monotonically_increasing_id())
    )
    lines_by_doc = indexed_lines.groupBy("place.doc").agg(
        expr("collect_list(struct(line, place)) AS lines")
    )
    return materialize(
        join_texts(lines_by_doc, docs)
        .selectExpr("lines", r"split(text, '\n') AS texts")
        .selectExpr("texts", "inline(lines)")
        .selectExpr(
            "line", "place", f"{_normalize_line_sql('texts[place.line_no]')} AS content"
        )
    )


def _generate_deletion_variants(
    lines: DataFrame, separator: str, max_edits: int
) -> DataFrame:
    """Return a (`line`, `variant` hash) row for each way to delete zero or one token at `max_edits` positions."""
    partial_variants = lines.repartition("line").selectExpr(
        "line",
        f"split(content, '{separator}') AS tokens",
        "0L AS draft",
        "0L AS gaps",
        "0 AS last_gap",
    )
    for _ in range(max_edits - 1):
        partial_variants = (
            partial_variants.selectExpr(
                "*", "explode(sequence(last_gap, size(tokens))) AS gap"
            )
            .selectExpr(
                "*",
                "explode(IF(gap < size(tokens), array(false, true), array(false))) AS deleted",
            )
            .selectExpr(
                "line",
                "filter(tokens, (token, at) -> NOT deleted OR at != gap) AS tokens",
                "xxhash64(draft, gap, deleted) AS draft",
                "xxhash64(gaps, gap) AS gaps",
                "gap AS last_gap",
            )
        )

    # Cumulative prefix and suffix hashes around the last gap give each key in constant time, even for long lines.
    prefix_window = "PARTITION BY line, draft ORDER BY gap ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    full_window = "PARTITION BY line, draft ORDER BY gap ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    return (
        partial_variants.selectExpr("*", "size(tokens) AS length")
        .selectExpr(
            "* EXCEPT (tokens)",
            "posexplode(concat(tokens, array(NULL))) AS (gap, token)",
        )
        .selectExpr(
            "*",
            "xxhash64(token, gap) AS head",
            "IF(gap < length, xxhash64(token, length - gap), 0) AS tail",
        )
        .selectExpr(
            "*",
            f"coalesce(bit_xor(head) OVER ({prefix_window}), 0) AS before",
            f"coalesce(bit_xor(tail) OVER ({prefix_window}), 0) ^ bit_xor(tail) OVER ({full_window}) AS rest",
        )
        .where("gap >= last_gap")
        .selectExpr("*", "explode(array_distinct(array(rest, rest ^ tail))) AS after")
        .selectExpr("line", "xxhash64(gaps, gap, before, after) AS variant")
    )


def _find_near_duplicates(
    lines: DataFrame, separator: str, max_edits: int
) -> DataFrame:
    variants = materialize(_generate_deletion_variants(lines, separator, max_edits))
    shared = count_by_key(variants, ["variant"], F.min("line").alias("earlier")).where(
        "copies > 1"
    )
    pairs = materialize(
        salted_join(variants, shared, ["variant"], "line")
        .where("earlier < line")
        .select("line", "earlier")
        .distinct()
    )
    earlier_lines = count_by_key(pairs, ["earlier"]).join(
        _select_as_earlier(lines, "line AS earlier", "content AS earlier_content"),
        "earlier",
    )
    distance = _edit_distance_sql(
        f"split(content, '{separator}')",
        f"split(earlier_content, '{separator}')",
        max_edits,
    )
    return (
        salted_join(pairs.join(lines, "line"), earlier_lines, ["earlier"], "line")
        .selectExpr(
            "place",
            f"struct(earlier, earlier_id, earlier_line_no, {distance} AS edits) AS match",
        )
        .groupBy("place")
        .agg(expr("min(IF(match.edits IS NULL, NULL, match)) AS match"))
        .where("match IS NOT NULL")
        .select("place", "match.earlier_id", "match.earlier_line_no", "match.edits")
    )


def _edit_distance_sql(left: str, right: str, bound: int) -> str:
    """Build SQL for the edit distance between two arrays, which evaluates to null if it exceeds `bound`.

    For each edit count, `reach` holds the furthest offset into `a` on each diagonal of the edit distance matrix
    (Ukkonen, "Algorithms for approximate string matching", 1985). Runtime is linear in the array length.
    """
    unreachable = -2 * bound - 2
    step = f"greatest(get(s.reach, d + {bound}) + 1, get(s.reach, d + {bound - 1}), get(s.reach, d + {bound + 1}) + 1)"
    equal = "zip_with(slice(p.a, at + 1, size(p.a)), slice(p.b, at + d + 1, size(p.b)), (x, y) -> x <=> y)"
    match_end = f"IF(at < 0 OR at + d < 0, {unreachable}, at + int(array_position(concat({equal}, array(false)), false)) - 1)"
    furthest = f"transform(array(least({step}, size(p.a), size(p.b) - d)), at -> {match_end})[0]"
    reached_end = f"get(reach, size(p.b) - size(p.a) + {bound}) = size(p.a)"
    initial_reach = ", ".join(
        "-1" if diagonal == 0 else str(unreachable)
        for diagonal in range(-bound, bound + 1)
    )
    return f"""transform(array(named_struct('a', {left}, 'b', {right})), p -> aggregate(
        sequence(0, {bound}),
        named_struct('reach', array({initial_reach}), 'edits', int(NULL)),
        (s, edits) -> transform(
            array(transform(sequence({-bound}, {bound}), d -> {furthest})),
            reach -> named_struct('reach', reach, 'edits', coalesce(s.edits, IF({reached_end}, edits, NULL)))
        )[0],
        s -> s.edits
    ))[0]"""


def _remove_duplicate_lines(docs: DataFrame, dupes: DataFrame) -> DataFrame:
    entry = f"struct(place.line_no, nullif(earlier_id, {MAX_ID}L) AS earlier_doc_id, earlier_line_no, edits)"
    removed_by_doc = dupes.groupBy("place.doc").agg(
        expr(f"sort_array(collect_set({entry})) AS removed")
    )
    result_col = unique_column_name(docs, "found")
    retained = f"transform(array_except(sequence(0, size(lines) - 1), {result_col}.removed.line_no), at -> lines[at])"
    deduped_text = rf"transform(array(split(text, '\n')), lines -> array_join({retained}, '\n'))[0]"
    line_count = (
        r"IF(text != '', octet_length(text) - octet_length(replace(text, '\n')) + 1, 0)"
    )
    columns = {
        "text": f"IF({result_col} IS NULL, text, {deduped_text})",
        "n_lines": line_count,
        "n_removed": f"coalesce(array_size({result_col}.removed), 0)",
        "removed": f"coalesce({result_col}.removed, array())",
    }
    joined = join_results(
        docs, removed_by_doc, result_col, nested_bytes="48 * size(removed)"
    )
    return joined.withColumns({name: expr(sql) for name, sql in columns.items()}).drop(
        result_col
    )
