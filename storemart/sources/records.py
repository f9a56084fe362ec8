"""Parse CSV records (RFC 4180) consistently, regardless of file size, column count or line endings.

Spark's CSV reader either reads a whole file in one task or splits multiline values, and it normalizes line endings
inside values. This module reads files as lines, block by block. A line with an odd number of quotes opens or closes
a multiline value, so the count of such lines in preceding blocks determines whether a block starts inside one.
Only blocks containing part of a multiline value are materialized and shuffled; the rest are parsed directly.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from storemart.session import materialize, pin_partitions

_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:{_OPEN_QUOTE_PATTERN}"|(?!")[^,]*+)'
_BLOCK_KEY = ["file", "block"]


def _exclusive_running_sum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - F.col(
        column
    )


def _require_match(pattern: str, value: Column) -> Column:
    """Return an expression that yields `value` if the `text` column fully matches `pattern`, and raises otherwise."""
    message = F.format_string(
        "%s has a misplaced quote at line %d", "file", F.col("line") + 1
    )
    return F.when(F.col("text").rlike(rf"\A{pattern}\z"), value).otherwise(
        F.raise_error(message)
    )


def _read_numbered_lines(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Return the lines, numbered per file and joined to their block statistics, and the materialized statistics.

    The statistics include the number of lines with an odd quote count in and before each block.
    """
    text = F.col("text")
    quote_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit('"')))
    # Pin the partitions, because another scan might split the files at different block boundaries.
    lines = pin_partitions(
        spark.read.text(path, lineSep="\n").select(
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("serial"),
            F.col("value").alias("text"),
        )
    ).withColumn("odd", quote_count % 2)
    file_window = Window.partitionBy("file").orderBy("block")
    block_stats = materialize(
        lines.groupBy(*_BLOCK_KEY)
        .agg(
            F.count("*").alias("lines"),
            F.sum("odd").alias("odd_lines"),
            F.min("serial").alias("first"),
        )
        .withColumns(
            {
                "lines_before": _exclusive_running_sum("lines", file_window),
                "odd_before": _exclusive_running_sum("odd_lines", file_window),
            }
        )
    )
    line_number = F.col("lines_before") + F.col("serial") - F.col("first")
    return (
        lines.join(F.broadcast(block_stats), _BLOCK_KEY).withColumn(
            "line", line_number
        ),
        block_stats,
    )


def _parse_cells() -> Column:
    text = F.col("text")
    record = F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(
        text
    )

    def unquote(cell: Column) -> Column:
        unescaped = F.replace(
            cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(cell.startswith('"'), unescaped).otherwise(cell)

    parsed_cells = F.transform(
        F.regexp_extract_all(
            F.concat(F.lit(","), record), F.lit(f",({_CELL_PATTERN})")
        ),
        unquote,
    )
    validated_cells = _require_match(
        rf"{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\r?", parsed_cells
    )
    return F.when(text.contains('"'), validated_cells).otherwise(F.split(record, ","))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return the `file`, zero-based starting `line` and `cells` of each record in a UTF-8 CSV file or directory.

    Records end at LF or CRLF, and an empty line is a record with one empty cell. Values containing quotes must be
    quoted; an unclosed quote fails the read. The files must not change while the result is in use.
    """
    lines, block_stats = _read_numbered_lines(spark, path)
    is_multiline_block = (F.col("odd_lines") > 0) | (F.col("odd_before") % 2 == 1)
    if block_stats.filter(is_multiline_block).isEmpty():
        return lines.select("file", "line", _parse_cells().alias("cells"))

    preceding_odd_count = F.col("odd_before") + _exclusive_running_sum(
        "odd", Window.partitionBy(*_BLOCK_KEY).orderBy("line")
    )
    # Materialize these blocks to avoid rescanning all files on each use.
    block_lines = materialize(lines.filter(is_multiline_block)).withColumn(
        "odd_before", preceding_odd_count
    )

    is_continuation = F.col("odd_before") % 2 == 1
    is_multiline = is_continuation | (F.col("odd") == 1)
    fragment = F.when(is_continuation, F.col("text")).otherwise(
        _require_match(f"(?:{_CELL_PATTERN},)*+{_OPEN_QUOTE_PATTERN}", F.col("text"))
    )
    fragments = F.sort_array(F.collect_list(F.struct("line", fragment.alias("text"))))
    multiline_records = (
        block_lines.filter(is_multiline)
        .groupBy("file", F.floor(F.col("odd_before") / 2))
        .agg(
            F.min("line").alias("line"),
            F.array_join(fragments["text"], "\n").alias("text"),
        )
    )
    columns = ["file", "line", "text"]
    materialized_records = (
        block_lines.filter(~is_multiline)
        .select(columns)
        .unionByName(multiline_records.select(columns))
    )
    # Put the materialized records first, so that finding a header among them does not scan the source files.
    records = materialized_records.unionByName(
        lines.filter(~is_multiline_block).select(columns)
    )
    return records.select("file", "line", _parse_cells().alias("cells"))
