"""Read directories of source CSV files and split them into records.

Files are named `<entity>.csv` or `<entity>-<anything>.csv`, and may be compressed. The delivery
date comes from the parent directory name, as in `2012-04-01/games-000.csv`, and falls back to the
file's modification date.

Spark's CSV reader processes a file with quoted line breaks in a single task, regardless of size,
and does not preserve the raw record text. This module instead reads lines in parallel, then
reassembles the few multiline records.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.csv_text import (
    has_unclosed_quote_sql,
    strictly_quoted_sql,
    well_quoted_sql,
    field_count_sql,
)
from pitchlake.functions.expressions import exprs
from pitchlake.operators.joins import join_lookup
from pitchlake.operators.ordered import OrderedGroups, add_row_numbers
from pitchlake.scratch import materialize, materialize_with_count

# Suffixes allowed after `.csv`. Files with any other suffix, such as `.bak` or `.part`, are ignored.
COMPRESSION_SUFFIXES = (".bz2", ".deflate", ".gz", ".lz4", ".snappy", ".zst")

# Window partition size for comparing adjacent lines. Affects performance only, never results.
LINES_PER_STRETCH = 4000

# Bits Spark uses for the row index within a partition. A file block never spans partitions.
_ROW_BITS = 33
_FILE_KEY = ["entity", "file_name", "delivered_on", "file_version"]


def read_csv_files(
    spark: SparkSession, folder: str, entity: str | None = None
) -> DataFrame:
    """Recursively read the CSV records under `folder` for one or all entities.

    `record_no` is the zero-based line on which a record starts, and `record_id` increases by file
    name and line. `file_version` orders files by base name and then modification time, regardless
    of directory. Blank lines are skipped. A record may span any number of lines, but a stray quote
    corrupts only its own line, not subsequent ones.
    """
    records = _add_line_numbers(materialize(_read_lines(spark, folder, entity)))
    parts, part_count = materialize_with_count(_find_multiline_record_parts(records))
    if part_count:
        line_key = ["entity", "file_name", "line_no"]
        multiline_records = materialize(
            _concat_record_parts(records.join(parts, line_key))
        )
        records = records.join(parts, line_key, "left_anti").unionByName(
            multiline_records
        )
    return records.selectExpr(
        "line_id AS record_id",
        *_FILE_KEY,
        "line_no AS record_no",
        f"{_strip_carriage_return_sql('line')} AS body",
    ).filter("body != ''")


def _read_lines(spark: SparkSession, folder: str, entity: str | None) -> DataFrame:
    """Read each line with the offset of the file `block` it starts in and an increasing `row_id`."""
    stem = f"{{{entity},{entity}-*}}" if entity else "*"
    file_glob = f"{stem}.csv{{,{','.join(COMPRESSION_SUFFIXES)}}}"
    lines = spark.read.text(
        folder, lineSep="\n", pathGlobFilter=file_glob, recursiveFileLookup=True
    )
    return lines.select(
        *exprs(
            entity="substring_index(substring_index(_metadata.file_name, '.', 1), '-', 1)",
            file_name="_metadata.file_path",
            changed_at="_metadata.file_modification_time",
            block="_metadata.file_block_start",
            row_id="monotonically_increasing_id()",
            line="value",
        )
    )


def _add_line_numbers(lines: DataFrame) -> DataFrame:
    """Add a per-file `line_no` and a global `line_id`, using the line count of each block."""
    block_key = ["file_name", "block"]
    block_sizes = lines.groupBy(*block_key, "changed_at").agg(
        *exprs(size="count(*)", first="min(row_id)")
    )
    folder_date = r"regexp_extract(file_name, r'/(\d{4}-\d\d-\d\d)/[^/]*$')"
    base_name = "substring_index(file_name, '/', -1)"
    block_offsets = add_row_numbers(block_sizes, block_key, "block_no").select(
        *block_key,
        *exprs(
            delivered_on=f"coalesce(try_cast({folder_date} AS DATE), date(changed_at))",
            file_version=f"format_string('%s %019d', {base_name}, unix_micros(changed_at))",
            to_line_no="sum(size) OVER (PARTITION BY file_name ORDER BY block) - size - first",
            to_line_id=f"shiftleft(block_no, {_ROW_BITS}) - first",
        ),
    )
    return join_lookup(lines, materialize(block_offsets), block_key).selectExpr(
        *_FILE_KEY,
        "row_id + to_line_no AS line_no",
        "row_id + to_line_id AS line_id",
        "line",
    )


def _find_quote_transitions(lines: DataFrame) -> DataFrame:
    """Find lines containing quotes that may start, continue or end a multiline record.

    Each line is parsed from both initial states. Starting outside quotes, `opens` flags an unclosed
    field and `own_fields` counts the fields started. Starting inside quotes, the line `stays`
    inside, `closes` the record or has invalid quoting, and `more_fields` counts the additional
    fields. The second state matters only for lines that may follow an unclosed field, so other
    lines that open no field are filtered out within each window partition.
    """
    continuation_sql = "concat('\"', text)"

    def count_fields_sql(text: str, is_open: str) -> str:
        closed_text = f"concat({text}, if({is_open}, '\"', ''))"
        return (
            f"if({well_quoted_sql(closed_text)}, {field_count_sql(closed_text)}, NULL)"
        )

    window_spec = (
        f"PARTITION BY file_name, line_no div {LINES_PER_STRETCH} ORDER BY line_no"
    )
    return (
        lines.filter(F.col("line").contains('"'))
        .selectExpr(
            "entity",
            "file_name",
            "line_no",
            f"{_strip_carriage_return_sql('line')} AS text",
        )
        .select(
            "*",
            *exprs(
                opens=has_unclosed_quote_sql("text"),
                stays=has_unclosed_quote_sql(continuation_sql),
            ),
        )
        .withColumn("own_fields", F.expr(count_fields_sql("text", "opens")))
        .withColumn(
            "more_fields", F.expr(count_fields_sql(continuation_sql, "stays")) - 1
        )
        .withColumn("closes", F.expr("more_fields IS NOT NULL AND NOT stays"))
        .withColumn("is_strict", F.expr(f"closes AND {strictly_quoted_sql('text')}"))
        .drop("text")
        .withColumn(
            "may_be_inside",
            F.expr(f"lag(opens OR stays, 1, true) OVER ({window_spec})"),
        )
        .filter("opens OR may_be_inside")
    )


def _find_candidate_record_spans(lines: DataFrame) -> DataFrame:
    """Pair each candidate `last_line` of a record with its `earliest` possible start line.

    A quoted field cannot extend past a line that does not stay inside quotes. Such lines split a
    file into segments, and a record starts in the `segment` that its last line terminates.
    `earliest_within` excludes the segment's first line. If the last line could also start a record,
    the header's field count resolves the ambiguity. If it is valid only as the end of a complete
    record starting at `earliest`, the span is flagged `is_needed`.
    """
    transitions = OrderedGroups.of(
        _find_quote_transitions(lines), ["file_name"], ["line_no"]
    ).running_sum(segment="int(NOT stays)", passed="coalesce(more_fields, 0)")
    start_lines = transitions.rows.filter("opens").selectExpr(
        "file_name", "segment", "line_no", "stays", "own_fields - passed AS lead"
    )
    end_lines = transitions.rows.filter("closes").selectExpr(
        "* EXCEPT (segment, line_no, stays)",
        "segment - 1 AS segment",
        "line_no AS last_line",
    )
    header_sql = _strip_carriage_return_sql("line")
    headers = lines.filter(
        f"line_no = 0 AND contains(line, ',') AND {well_quoted_sql(header_sql)}"
    )
    header_widths = headers.selectExpr(
        "file_name", f"{field_count_sql(header_sql)} AS width"
    )
    can_start_record = "(opens OR own_fields <=> width)"
    is_complete = "lead + passed = width"
    # In a valid single-line record, a quoted field starting with a comma can look like a record end.
    is_valid_record = "is_strict AND own_fields <=> width"
    end_lines = join_lookup(end_lines, header_widths, ["file_name"], "left").filter(
        f"NOT ({is_valid_record})"
    )
    return (
        join_lookup(start_lines, end_lines, ["file_name", "segment"])
        .filter(f"NOT {can_start_record} OR coalesce({is_complete}, true)")
        .groupBy("entity", "file_name", "segment", "last_line")
        .agg(
            *exprs(
                earliest="min(line_no)",
                earliest_within="min(if(stays, line_no, NULL))",
                is_needed=f"every(NOT stays AND NOT {can_start_record} AND {is_complete})",
            )
        )
    )


def _find_multiline_record_parts(lines: DataFrame) -> DataFrame:
    """Map the `line_no` of each line in a multiline record to the record's `first_line`.

    A line cannot both end one record and start the next. Spans flagged `is_needed` take priority.
    In any other chain of spans that each start on the previous span's last line, every second span
    is accepted, counting from the last unambiguous (`certain`) one. Overlaps are resolved before
    any text is aggregated.
    """
    candidates = materialize(_find_candidate_record_spans(lines))
    reserved_lines = candidates.filter("is_needed").selectExpr(
        "file_name", "earliest AS last_line"
    )
    candidates = candidates.join(reserved_lines, reserved_lines.columns, "left_anti")
    overlaps_previous = "earliest <=> previous_end"
    unambiguous_segment = (
        f"if({overlaps_previous} AND earliest_within IS NULL, NULL, segment)"
    )
    is_start_consumed = f"{overlaps_previous} AND (segment - certain) % 2 = 1"
    return (
        OrderedGroups.of(candidates, ["file_name"], ["last_line"])
        .earlier_max(previous_end="last_line")
        .earlier_max(certain=unambiguous_segment)
        .rows.withColumn(
            "first_line", F.expr(f"if({is_start_consumed}, earliest_within, earliest)")
        )
        .withColumn("line_no", F.expr("explode(sequence(first_line, last_line))"))
        .select("entity", "file_name", "first_line", "line_no")
    )


def _concat_record_parts(parts: DataFrame) -> DataFrame:
    """Concatenate the lines that share a `first_line` into one record."""
    record_text = (
        r"array_join(sort_array(collect_list(struct(line_no, line))).line, '\n')"
    )
    return parts.groupBy(*_FILE_KEY, *exprs(line_no="first_line")).agg(
        *exprs(line_id="min(line_id)", line=record_text)
    )


def _strip_carriage_return_sql(line: str) -> str:
    """SQL for a line without the carriage return of a Windows line end."""
    return rf"if(endswith({line}, '\r'), left({line}, length({line}) - 1), {line})"
