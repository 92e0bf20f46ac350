"""Split large CSV files with multiline fields into records in parallel.

A task that starts mid-file cannot tell whether it is inside a quoted field. However, nearly all
lines look like complete data records and can be read by Spark's splittable CSV scan. A prescan
extracts the few irregular lines and merges them wherever a quote is left open.

This is correct unless the header, or a line inside a quoted field, looks like a data record. The
latter shows up as a gap in a merged record. All lines of such a file are treated as irregular.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lag,
    last,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    rtrim,
    some,
    sort_array,
    struct,
    when,
)

from aulario.functions.csv_text import has_unclosed_quote, split_records
from aulario.operators.joins import anti_join, lookup_join, mark_matches
from aulario.sources.csv_scan import has_well_formed_records, is_accepted_by_scan
from aulario.sources.scratch import Snapshot, materialize

_BLOCK_KEY = ("file", "block")

# Quote state (0 = outside, 1 = inside) after a line or run of lines, for each initial state.
_QUOTE_STATE_COLUMNS = ("from_outside", "from_inside")

# Matches a numeric field (grade, year or count), which distinguishes data rows from headers.
_NUMERIC_FIELD_PATTERN = r'(?:\A|,)"?\d++"?[,\r]'


class PrescanResult(NamedTuple):
    """The result of prescanning a set of files.

    Attributes:
        files: One row per ``file``, with its ``source_file`` and ``header``. ``scannable`` is true
            if Spark's CSV scan returns exactly the file's ``at_sight`` records.
        at_sight: The ``file`` and ``text`` of complete single-line records, re-read from source.
        set_aside: The same columns for the irregular records, which have been materialized.
    """

    files: DataFrame
    at_sight: DataFrame
    set_aside: DataFrame


def prescan_files(lines_df: DataFrame, allowed_widths: range) -> PrescanResult:
    """Find each file's header and separate single-line records from irregular ones.

    Args:
        lines_df: A text scan split on line feeds, with ``file``, ``source_file``, ``block`` (the
            offset of the input split) and ``text`` columns.
        allowed_widths: Valid field counts. Lines with any other count are treated as irregular.
    """
    text = col("text")
    flagged_df = lines_df.withColumn(
        "whole",
        text.rlike(_NUMERIC_FIELD_PATTERN)
        & has_well_formed_records(text, allowed_widths),
    )
    indexed_df = flagged_df.withColumn("id", monotonically_increasing_id())
    irregular_df, files_df = _extract_irregular_records(indexed_df, allowed_widths)
    if not (misread_df := files_df.filter("misread")).isEmpty():
        marked_df = mark_matches(
            indexed_df, misread_df, ["file"], "misread", salted=True
        )
        reclassified_df = marked_df.withColumn("whole", col("whole") & ~col("misread"))
        irregular_df, files_df = _extract_irregular_records(
            reclassified_df, allowed_widths
        )
        flagged_df = anti_join(flagged_df, misread_df, ["file"], salted=True)

    joined_df = lookup_join(
        irregular_df,
        files_df.select("file", "header_place"),
        ["file"],
        "inner",
        salted=True,
    )
    return PrescanResult(
        files_df.select("file", "source_file", "header", "scannable"),
        flagged_df.filter("whole").select("file", rtrim(text, lit("\r")).alias("text")),
        joined_df.filter("place != header_place").select("file", "text"),
    )


def _extract_irregular_records(
    lines_df: DataFrame, allowed_widths: range
) -> tuple[DataFrame, DataFrame]:
    """Return the records built from lines not flagged ``whole``, along with per-file metadata."""
    # Aggregate the complete lines of each block down to a count and the first id.
    irregular_columns = [
        when(~col("whole"), col(name)).alias(name) for name in ("id", "text")
    ]
    line_summary = Snapshot(
        lines_df.groupBy("source_file", *_BLOCK_KEY, "whole", *irregular_columns).agg(
            F.min("id").alias("first_id"), count("*").alias("lines")
        )
    )
    merged_df = materialize(_merge_multiline_records(line_summary.rows))
    # Prepend a line break so that a leading byte order mark is treated as ordinary text.
    exploded_records = posexplode(split_records(concat(lit("\n"), "text"))).alias(
        "part", "record"
    )
    records_df = merged_df.select("*", exploded_records).select(
        "source_file",
        "file",
        struct("block", "id", "part").alias("place"),
        col("record").alias("text"),
        "has_holes",
    )
    position = struct("block", col("first_id").alias("id"), lit(0).alias("part"))
    line_positions_df = line_summary.rows.select(
        "source_file",
        "file",
        when(col("whole"), position).alias("place"),
        when(is_accepted_by_scan(col("text"), allowed_widths[0]), position).alias(
            "scanned_too"
        ),
    )
    header = min_by("text", "place")
    first_position = F.min("place")
    # The CSV scan skips the first line of the first block and must drop all other irregular lines.
    skips_irregular_lines = (
        coalesce(F.max("scanned_too"), first_position) <= first_position
    )
    files_df = materialize(
        records_df.unionByName(line_positions_df, allowMissingColumns=True)
        .groupBy("source_file", "file")
        .agg(
            first_position.alias("header_place"),
            header.alias("header"),
            (header.isNull() & first_position.isNotNull() | some("has_holes")).alias(
                "misread"
            ),
            (
                skips_irregular_lines
                & (first_position["block"] == 0)
                & (len(allowed_widths) == 1)
            ).alias("scannable"),
        )
    )
    line_summary.discard()
    return records_df, files_df


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Concatenate lines not flagged ``whole``, from each opening quote to its closing quote."""
    file_window = Window.partitionBy("file").orderBy("block")
    block_window = Window.partitionBy(*_BLOCK_KEY).orderBy("id")
    end_states = {
        name: has_unclosed_quote(concat(lit(prefix), "text")).cast("int")
        for name, prefix in zip(_QUOTE_STATE_COLUMNS, ("", '"'))
    }
    irregular_df = _follow(
        lines_df.filter(~col("whole")).withColumns(end_states), block_window
    )

    def select_by_entry_state(outside_column: str, inside_column: str) -> Column:
        return when(col("entry") == 0, col(outside_column)).otherwise(
            col(inside_column)
        )

    def sum_preceding(value: Column, window: WindowSpec) -> Column:
        return F.sum(value).over(window) - value

    blocks_df = irregular_df.groupBy("source_file", *_BLOCK_KEY).agg(
        *(max_by(name, "id").alias(name) for name in _QUOTE_STATE_COLUMNS),
        *(
            count_if(col(name) == 0).alias(f"records_{name}")
            for name in _QUOTE_STATE_COLUMNS
        ),
    )
    record_count = select_by_entry_state(
        *(f"records_{name}" for name in _QUOTE_STATE_COLUMNS)
    )
    entry_states_df = (
        _follow(blocks_df, file_window)
        .withColumn("entry", lag("from_outside", 1, 0).over(file_window))
        .withColumn("earlier", sum_preceding(record_count, file_window))
        .withColumn("closed", F.sum(record_count).over(Window.partitionBy("file")))
        .select(*_BLOCK_KEY, "entry", "earlier", "closed")
    )
    line_offsets_df = (
        lines_df.groupBy(*_BLOCK_KEY)
        .agg(F.min("first_id").alias("first_id"), F.sum("lines").alias("lines"))
        .select(
            *_BLOCK_KEY,
            (sum_preceding(col("lines"), file_window) - col("first_id")).alias("shift"),
        )
    )
    # Without the hint, Spark may broadcast the lines and join these few rows in a single task.
    block_starts_df = entry_states_df.join(line_offsets_df, list(_BLOCK_KEY)).hint(
        "shuffle_hash"
    )

    line_number = col("id") + col("shift")
    sorted_lines = sort_array(collect_list(struct(line_number, "text")))
    # Do not merge the lines after an unclosed quote, as they could span most of the file.
    is_unclosed = col("record") == col("closed")
    return (
        irregular_df.join(block_starts_df, list(_BLOCK_KEY))
        .withColumn(
            "record",
            col("earlier")
            + sum_preceding(
                1 - select_by_entry_state(*_QUOTE_STATE_COLUMNS), block_window
            ),
        )
        .groupBy("source_file", "file", "record", when(is_unclosed, line_number))
        .agg(
            F.min("block").alias("block"),
            min_by("id", line_number).alias("id"),
            array_join(sorted_lines["text"], "\n").alias("text"),
            (
                bool_or(is_unclosed)
                | (F.max(line_number) - F.min(line_number) >= count("*"))
            ).alias("has_holes"),
        )
        .select("source_file", *_BLOCK_KEY, "id", "text", "has_holes")
    )


def _follow(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Convert per-row quote states into cumulative states over the window.

    Each row preserves the state, toggles it, or resets it to a fixed value. The cumulative state
    is therefore the last reset value, flipped once for each toggle since.
    """
    from_outside, from_inside = map(col, _QUOTE_STATE_COLUMNS)
    toggle_count = col("swaps")
    last_reset = last(
        when(from_outside == from_inside, from_outside - toggle_count), ignorenulls=True
    ).over(window)
    return (
        df.withColumn("swaps", count_if(from_outside > from_inside).over(window))
        .withColumn("last_set", last_reset)
        .withColumns(
            {
                name: pmod(coalesce("last_set", lit(initial_state)) + toggle_count, 2)
                for initial_state, name in enumerate(_QUOTE_STATE_COLUMNS)
            }
        )
    )
