"""Parse CSV records from files or from a table of raw lines.

Both produce *records* with the columns ``fields``, a string array in which empty and null are
equivalent; ``problem``, null for a valid record; and ``raw_text``, the text of a malformed record.
"""

import csv
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.errors import ConfigError
from tablewright.functions.logic import holds
from tablewright.functions.text import empty_as_null
from tablewright.names import Names, column, columns
from tablewright.session import checkpoint

# RFC 4180 grammar, with each comma a placeholder for the delimiter. Possessive quantifiers avoid
# stack growth and backtracking on long fields.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_FIELD_CONTENT_PATTERN = rf'\G"?+((?<="){_QUOTED_TEXT_PATTERN}|[^,]*+)"?+,'

# The first, inner and last lines of a multiline record.
_FIRST_LINE_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN}\z'
_INNER_LINE_PATTERN = (
    rf'\A{_QUOTED_TEXT_PATTERN}(?:",(?:{_FIELD_PATTERN},)*+"{_QUOTED_TEXT_PATTERN})?\z'
)
_LAST_LINE_PATTERN = rf'\A{_QUOTED_TEXT_PATTERN}"(?:,{_FIELD_PATTERN})*+\r?\z'

_FILE_OPTIONS = {
    "header": True,
    "escape": '"',
    # The default is the NUL character, which would be dropped from the data.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True, eq=False)
class CsvTable:
    """The header and records of a CSV file, or of a directory of files with the same header."""

    header: tuple[str, ...]
    records: DataFrame


def parse_lines(
    lines: DataFrame, text_column: str, width: int | Column, delimiter: str = ","
) -> DataFrame:
    """Strictly parse each line as one record of ``width`` fields, preserving other columns.

    ``problem`` is ``no_header`` if the width is null, or ``blank``, ``quoting`` or
    ``field_count`` for a malformed line. A malformed line does not affect other lines.
    """
    text = F.col("raw_text")
    fields = F.col("fields")
    width = F.lit(width)
    delimiter_re, record_re, content_re = (
        _substitute_delimiter(delimiter, p)
        for p in (",", _RECORD_PATTERN, _FIELD_CONTENT_PATTERN)
    )
    raw_fields = F.regexp_extract_all(
        F.concat(text, F.lit(delimiter)), F.lit(content_re)
    )
    unescaped = F.transform(
        raw_fields, lambda field: F.replace(field, F.lit('""'), F.lit('"'))
    )
    is_plain = ~(text.contains('"') | text.contains("\r") | text.contains("\n"))
    parsed = F.when(is_plain, F.split(text, delimiter_re)).when(
        text.rlike(record_re), unescaped
    )
    problem = (
        F.when(width.isNull(), "no_header")
        .when(text == "", "blank")
        .when(fields.isNull(), "quoting")
        .when(F.size(fields) != width, "field_count")
    )
    renamed_df = lines.withColumnRenamed(text_column, "raw_text")
    return renamed_df.withColumn("fields", parsed).withColumn("problem", problem)


def explode_fields(records: DataFrame, keep: Names = ()) -> DataFrame:
    """Explode valid records into one row per field, with a 1-based column_index and a value."""
    # A filter would be pushed down below the parsing, so every record would be parsed twice.
    valid_fields = F.when(F.col("problem").isNull(), F.col("fields"))
    return records.select(*columns(keep), F.posexplode(valid_fields)).select(
        *columns(keep),
        (F.col("pos") + 1).alias("column_index"),
        empty_as_null("col").alias("value"),
    )


def read_csv(
    spark: SparkSession, path: str, *, delimiter: str = ",", multiline: bool = True
) -> CsvTable:
    """Read CSV files that share a header, using the strict rules of ``parse_lines``.

    Every line belongs to exactly one record. Lines are merged only if they form a correctly quoted
    record, so an unclosed quote invalidates only its own line. With ``multiline=False`` lines are
    never merged. In both modes, large files are split across multiple tasks.
    """
    if len(delimiter) != 1 or delimiter in '"\r\n':
        raise ConfigError(f"{delimiter!r} cannot be the delimiter of a CSV file")
    lines = checkpoint(
        spark.read.text(path, lineSep="\n").select(
            F.xxhash64("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("text"),
        )
    )
    first_line_id = F.min(F.when(F.col("block") == 0, F.col("place")))
    file_stats = (
        lines.groupBy("file").agg(first_line_id, F.bool_or(_has_odd_quotes())).collect()
    )
    if not file_stats:
        raise ConfigError(f"{path} has no header")
    is_header = F.expr(
        f"place IN ({', '.join(f'{line_id}L' for _, line_id, _ in file_stats)})"
    )
    header = _common_header(lines.filter(is_header), delimiter, path)

    body = lines.filter(~is_header)
    if multiline and any(has_odd_quotes for _, _, has_odd_quotes in file_stats):
        body = _join_multiline_records(_assign_segments(body, delimiter))
    text = F.col("text")
    text = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)
    records = parse_lines(
        body.select(text.alias("text")), "text", len(header), delimiter
    )
    return CsvTable(header, records)


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV files that round-trip through ``read_csv``, except that empty strings become null.

    The path must not exist: nothing is overwritten.
    """
    string_df = df.select(
        [column(name).cast("string").alias(name) for name in df.columns]
    )
    string_df.write.options(**_FILE_OPTIONS, quoteAll=True).csv(path)


def _substitute_delimiter(delimiter: str, pattern: str) -> str:
    return (
        pattern
        if delimiter == ","
        else pattern.replace(",", rf"\x{{{ord(delimiter):x}}}")
    )


def _has_odd_quotes() -> Column:
    return (
        F.octet_length("text") - F.octet_length(F.replace("text", F.lit('"')))
    ) % 2 == 1


def _common_header(
    header_lines: DataFrame, delimiter: str, path: str
) -> tuple[str, ...]:
    try:
        headers = {
            tuple(next(csv.reader([text], delimiter=delimiter, strict=True)))
            for (text,) in header_lines.select("text").distinct().collect()
        }
    except csv.Error as error:
        raise ConfigError(f"the header of {path} is malformed: {error}") from error
    if len(headers) > 1 or () in headers:
        raise ConfigError(
            f"the files of {path} do not have one header: {sorted(headers)[:2]}"
        )
    return tuple(name or f"_c{index}" for index, name in enumerate(headers.pop()))


def _assign_segments(lines: DataFrame, delimiter: str) -> DataFrame:
    """Flag lines that can open, continue or close a record, and split files at record boundaries.

    Each input block is split before its first line that cannot continue or close a record. A block
    with no closing line is split at its start, so a record cannot span an entire block.
    """
    text = F.col("text")
    line_id = F.col("place")
    has_odd_quotes = _has_odd_quotes()
    lines = lines.withColumns(
        {
            "opens": has_odd_quotes
            & text.rlike(_substitute_delimiter(delimiter, _FIRST_LINE_PATTERN)),
            "goes_on": ~text.contains('"')
            | text.rlike(_substitute_delimiter(delimiter, _INNER_LINE_PATTERN)),
            "closes": has_odd_quotes
            & text.rlike(_substitute_delimiter(delimiter, _LAST_LINE_PATTERN)),
        }
    )
    first_record_start = F.min(F.when(~F.col("goes_on") & ~F.col("closes"), line_id))
    split_point = F.when(F.bool_or("closes"), first_record_start).otherwise(
        F.min(line_id)
    )
    prior_blocks = (
        Window.partitionBy("file")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_points = (
        lines.groupBy("file", "block")
        .agg(split_point.alias("cut"))
        .withColumn(
            "cut_before",
            F.max(F.when(F.isnotnull("cut"), F.col("block"))).over(prior_blocks),
        )
    )
    segment = F.when(line_id >= F.col("cut"), F.col("block")).otherwise(
        F.col("cut_before")
    )
    return lines.join(split_points, ["file", "block"]).withColumn("segment", segment)


def _join_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge an opening line, its inner lines and the next line, if that line closes the record.

    Some lines, such as a lone quote, can either open or close a record. In a run of such lines,
    every second one closes.
    """
    line_window = Window.partitionBy("file", "segment").orderBy("block", "place")
    preceding = line_window.rowsBetween(Window.unboundedPreceding, -1)
    reverse_window = Window.partitionBy("file", "segment").orderBy(F.desc("number"))
    following = reverse_window.rowsBetween(Window.unboundedPreceding, -1)
    is_boundary = ~F.col("goes_on")
    boundary_count = F.col("edges")
    line_number = F.col("number")

    can_close = F.col("closes") & F.last(
        F.when(is_boundary, F.col("opens")), True
    ).over(preceding)
    run_start = F.max(F.when(is_boundary & ~F.col("can_close"), boundary_count)).over(
        line_window
    )
    closing_line = F.when(
        F.col("can_close") & ((boundary_count - run_start) % 2 == 1), line_number
    )
    next_boundary = F.last(F.when(is_boundary, F.struct("closed_here")), True).over(
        following
    )
    sorted_lines = F.array_sort(F.collect_list(F.struct(line_number, "text")))
    return (
        lines.withColumns(
            {
                "number": F.row_number().over(line_window),
                "edges": F.count_if(is_boundary).over(line_window),
                "can_close": holds(can_close),
            }
        )
        .withColumn("closed_here", closing_line)
        .withColumn(
            "record", F.coalesce("closed_here", next_boundary.closed_here, line_number)
        )
        .groupBy("file", "segment", "record")
        .agg(F.array_join(sorted_lines.text, "\n").alias("text"))
    )
