"""Split CSV files of any size into records, so that an unclosed quote does not corrupt other records.

Spark's built-in multi-line reader assigns each file to a single task and lets an unclosed quote consume the records
that follow. Here a line that opens a quote is merged with the following lines only if they close it as valid CSV.
Otherwise it is emitted as a single malformed record, and the following lines are parsed again. Small files are split
with one regex that implements this rule; large files are read as splittable lines, and multi-line records are then
reassembled.
"""

from __future__ import annotations

import re
import sys
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby, islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, when

from curbline.functions.literals import sql_text
from curbline.sources.filesystem import SharedPath
from curbline.sources.scratch import (
    materialize,
    materialize_with_metrics,
    create_step_folder,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A quote that is still open after this many characters is treated as unclosed.
MAX_RECORD_LENGTH = 2**24
WHOLE_FILE_BYTES_KEY = "spark.curbline.wholeFileBytes"

_QUOTED_TEXT = '[^"]*+(?:""[^"]*+)*+'
# Matches text that ends inside a quoted field. Uses only regex syntax supported by both Python and Java.
UNCLOSED_QUOTE = rf'(?:(?:"{_QUOTED_TEXT}"[^,]*+|[^",][^,]*+|),)*+"{_QUOTED_TEXT}'
_match_unclosed_quote = re.compile(UNCLOSED_QUOTE).fullmatch
# A line that starts inside a quoted field is valid if it either ends inside a quoted field or completes the record.
_FIELD = f'(?:"{_QUOTED_TEXT}"|[^",]*+)'
_match_quote_continuation = re.compile(
    f'{_QUOTED_TEXT}(?:",(?:{_FIELD},)*+"{_QUOTED_TEXT})?'
).fullmatch
_match_closing_quote = re.compile(rf'{_QUOTED_TEXT}"(?:,{_FIELD})*+\r?').fullmatch
_SINGLE_LINE_UNCLOSED_QUOTE = UNCLOSED_QUOTE.replace("[^", r"[^\n")
_WHOLE_RECORD = rf'{_SINGLE_LINE_UNCLOSED_QUOTE}\n{_QUOTED_TEXT}"(?:,(?:"{_QUOTED_TEXT}"|[^",\n]*+))*+\r?(?=\n|\z)|[^\n]++'

_SPLIT_COLUMNS = ("file_path", "file_name", "split_start", "split_end", "file_size")
_RECORDS_SCHEMA = (
    "file_path string, file_name string, split_start long, split_end long, file_size long,"
    " place long, csv_text string, is_header boolean, is_unfinished boolean"
)
_RECORDS_PER_BATCH = 10_000
_COPY_PREFIX = "copy-"
# Multiplier applied to a compressed file's size when deciding whether it is small enough to read whole.
_DECOMPRESSION_RATIO = 32
_COMPRESSED_FILE_PATTERN = r"\.(gz|bz2|deflate|lz4|snappy|zstd?)$"


def read_records(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    """Return every record under `folder` (`file_path`, `file_name`, `csv_text`, `is_header`) and the distinct headers.

    Each file split is first parsed assuming it starts at a record boundary. A split that ends inside a quoted field is
    parsed again together with the next one. Files in a Spark partition directory `file_name=NAME` use NAME as their
    file name.
    """
    metric_exprs = {
        "unfinished": "count_if(is_unfinished)",
        "headers": "collect_set(IF(is_header, csv_text, NULL))",
    }
    records_df, metrics = materialize_with_metrics(
        _read_splits(spark, folder), **metric_exprs
    )
    while metrics["unfinished"]:
        records_df, metrics = materialize_with_metrics(
            _reread_cross_split_records(records_df), **metric_exprs
        )
    non_blank_df = records_df.withColumn(
        "csv_text", F.expr(r"rtrim('\r', csv_text)")
    ).where("trim(csv_text) != ''")
    return non_blank_df, sorted({header.rstrip("\r") for header in metrics["headers"]})


def _read_splits(spark: SparkSession, folder: str) -> DataFrame:
    size_multiplier = when(
        col("_metadata.file_name").rlike(_COMPRESSED_FILE_PATTERN), _DECOMPRESSION_RATIO
    ).otherwise(1)
    is_small = col("_metadata.file_size") * size_multiplier <= int(
        spark.conf.get(WHOLE_FILE_BYTES_KEY, str(MAX_RECORD_LENGTH))
    )

    def build_url_decode_expr(expr: str) -> str:
        return f"url_decode(replace({expr}, '+', '%2B'))"

    def scan_files(path: str, file_name_expr: str) -> DataFrame:
        read = partial(spark.read.text, path, recursiveFileLookup=True)
        split_exprs = (
            "_metadata.file_path",
            f"{file_name_expr} AS file_name",
            "_metadata.file_block_start AS split_start",
            "_metadata.file_block_start + _metadata.file_block_length AS split_end",
            "_metadata.file_size",
        )
        records_expr = f"regexp_extract_all(value, {sql_text(_WHOLE_RECORD)}, 0)"
        small_file_records_df = (
            read(wholetext=True)
            .where(is_small)
            .selectExpr(*split_exprs, "value")
            .selectExpr(
                *_SPLIT_COLUMNS,
                rf"posexplode(filter({records_expr}, text -> btrim(text, ' \r') != '')) AS (place, csv_text)",
            )
            .selectExpr("*", "place = 0 AS is_header", "false AS is_unfinished")
        )
        lines_df = (
            read(wholetext=False, lineSep="\n")
            .where(~is_small)
            .selectExpr(*split_exprs, "value AS csv_text")
        )
        return lines_df.mapInArrow(_parse_split_records, _RECORDS_SCHEMA).unionByName(
            small_file_records_df
        )

    base_name_expr = build_url_decode_expr("_metadata.file_name")
    partition_value_expr = build_url_decode_expr(
        build_url_decode_expr(
            "regexp_extract(_metadata.file_path, '/file_name=([^/]*)/', 1)"
        )
    )
    records_df = scan_files(
        folder,
        f"IF(contains(_metadata.file_path, '/file_name='), {partition_value_expr}, {base_name_expr})",
    )

    # Spark skips files whose names start with an underscore, so read those from renamed copies.
    if hidden_files := SharedPath(spark, folder).files_matching("_*.[cC][sS][vV]"):
        copies_dir = create_step_folder(spark).path
        for index, file in enumerate(hidden_files):
            file.copy_to(f"{copies_dir}/{index}/{_COPY_PREFIX}{file.name}")
        records_df = records_df.union(
            scan_files(
                copies_dir, f"substring({base_name_expr}, {len(_COPY_PREFIX) + 1})"
            )
        )
    return records_df


def _reread_cross_split_records(records_df: DataFrame) -> DataFrame:
    file_window = "PARTITION BY file_path ORDER BY split_start"
    run_window = "PARTITION BY file_path, run"
    misread_splits_df = materialize(
        records_df.groupBy("file_path", "split_start", "file_size")
        .agg(bool_or("is_unfinished").alias("runs_on"))
        .selectExpr(
            "*",
            f"count_if(NOT runs_on) OVER ({file_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS run",
            f"coalesce(lead(split_start) OVER ({file_window}), file_size) AS next_start",
        )
        .selectExpr(
            "file_path",
            "split_start",
            f"min(split_start) OVER ({run_window}) AS run_start",
            f"max(next_start) OVER ({run_window}) AS run_end",
            f"bool_or(runs_on) OVER ({run_window}) AS misread",
        )
        .where("misread")
    )
    reparsed_df = (
        records_df.join(misread_splits_df, ["file_path", "split_start"])
        .repartition("file_path", "run_start")
        .sortWithinPartitions("file_path", "split_start", "place")
        .withColumns({"split_start": col("run_start"), "split_end": col("run_end")})
        .select(*_SPLIT_COLUMNS, "csv_text")
        .mapInArrow(_parse_split_records, _RECORDS_SCHEMA)
    )
    return reparsed_df.unionByName(
        records_df.join(misread_splits_df, ["file_path", "split_start"], "left_anti")
    )


def _parse_split_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split, chunks in groupby(
        _iter_split_chunks(batches), key=lambda chunk: chunk[0]
    ):
        lines = (line for _, texts in chunks for line in "\n".join(texts).split("\n"))
        records = assemble_records(
            lines, more_follows=split["split_end"] < split["file_size"]
        )
        record_offset = 0
        expects_header = split["split_start"] == 0
        while batch_records := list(islice(records, _RECORDS_PER_BATCH)):
            texts, is_unfinished = map(list, zip(*batch_records))
            is_header = [False] * len(texts)
            if (
                expects_header
                and (
                    header_index := next(
                        (i for i, text in enumerate(texts) if text.strip(" \r")), -1
                    )
                )
                >= 0
            ):
                is_header[header_index], expects_header = True, False
            columns = {
                name: pa.repeat(value, len(texts)) for name, value in split.items()
            }
            columns |= {
                "place": range(record_offset, record_offset + len(texts)),
                "csv_text": texts,
            }
            yield pa.record_batch(
                {**columns, "is_header": is_header, "is_unfinished": is_unfinished}
            )
            record_offset += len(texts)


def _iter_split_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[dict, list[str]]]:
    for batch in batches:
        boundaries = (
            pc.run_end_encode(batch[name]).run_ends.to_pylist()
            for name in ("file_path", "split_start")
        )
        start = 0
        for end in sorted(set().union(*boundaries)):
            yield {name: batch[name][start].as_py() for name in _SPLIT_COLUMNS}, batch[
                "csv_text"
            ][start:end].to_pylist()
            start = end


def _ends_inside_quotes(line: str) -> bool:
    """Return whether the line ends inside a quoted field.

    The last quote in such a line either opens the field or is escaped by doubling. Checking that first avoids the full
    regex match for most lines.
    """
    last_quote_index = line.rfind('"')
    return (
        last_quote_index >= 0
        and (last_quote_index == 0 or line[last_quote_index - 1] in ',"')
        and bool(_match_unclosed_quote(line))
    )


def assemble_records(
    lines: Iterable[str], more_follows: bool = False
) -> Iterator[tuple[str, bool]]:
    """Assemble lines into CSV records, yielding `(text, is_unfinished)` for each.

    A record is unfinished if the input ends inside one of its quoted fields and `more_follows` is true.
    """
    line_iter, pushback_buffer = iter(lines), deque()

    def next_line() -> str | None:
        return pushback_buffer.popleft() if pushback_buffer else next(line_iter, None)

    while (first_line := next_line()) is not None:
        if not _ends_inside_quotes(first_line):
            yield first_line, False
            continue
        continuation_lines = []
        record_length = len(first_line)
        while (line := next_line()) is not None:
            continuation_lines.append(line)
            record_length += len(line) + 1
            if record_length > MAX_RECORD_LENGTH or not _match_quote_continuation(line):
                break
        if more_follows if line is None else _match_closing_quote(line):
            yield "\n".join([first_line, *continuation_lines]), line is None
        else:
            yield first_line, False
            pushback_buffer.extendleft(reversed(continuation_lines))
