"""Find record boundaries in multiline CSV files in parallel, without reading a whole file in one task.

A task that starts mid-file cannot know whether it is inside a quoted field, but it can compute each line's quote state
transition: preserve the state, toggle it, or reset it to a fixed value, as a quote in the middle of a field does. The
parity of the toggles since the last reset reduces a whole split to one such transition. Composing these across a file's
splits gives each split's start state (Ge et al., "Speculative Distributed CSV Data Parsing", 2019).
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from deskmill.operators.joins import lookup

_SPLIT_COLUMNS = ["file_path", "split", "split_bytes"]
# Matches a quoted field from its opening quote up to, but not including, its closing quote.
_QUOTED_FIELD_PATTERN = '"[^"]*+(?:""[^"]*+)*+'


def join_quoted_lines(lines_df: DataFrame, separator: str) -> DataFrame:
    """Reassemble lines into ``file_path`` and ``record`` rows, dropping headers. Embedded line breaks become LF.

    ``lines_df`` must have ``file_path``, ``line``, ``position`` (order within the split), ``split`` (byte offset) and
    ``split_bytes``. Quotes are significant only where they open or close a field. Blank lines between records are
    dropped, and an unterminated quoted field extends to the end of its file.
    """
    is_header = (F.col("split") == 0) & (F.col("number") == 0)
    numbered_df = _assign_record_numbers(lines_df, separator).where(~is_header)
    single_line_df = numbered_df.where(
        F.col("whole") & F.col("line").rlike(r"[^\x00-\x20]")
    ).select("file_path", "line")
    sorted_lines = F.sort_array(
        F.collect_list(F.struct("own_split", "position", "line"))
    )
    lines_by_record = numbered_df.where(~F.col("whole")).groupBy(
        "file_path", "split", "number"
    )
    multi_line_df = lines_by_record.agg(F.array_join(sorted_lines["line"], "\n")).drop(
        "split", "number"
    )
    return single_line_df.union(multi_line_df).toDF("file_path", "record")


def _assign_record_numbers(lines_df: DataFrame, separator: str) -> DataFrame:
    """Assign each line a record key: the ``split`` where its record ends and the record's ``number`` in that split."""
    transitions_df = lines_df.withColumns(_build_quote_transitions(separator))
    split_window = Window.partitionBy(*_SPLIT_COLUMNS).orderBy("position")
    # The lines are scanned twice, and splits may differ because Spark sizes them by the executors available at the time.
    start_state = F.coalesce(
        "starts_inside",
        F.raise_error("the files were split differently in two scans; run this again"),
    )
    start_state_df = lookup(
        transitions_df, _compute_split_start_states(transitions_df), _SPLIT_COLUMNS
    ).withColumn("starts_inside", start_state)
    quote_state_df = _with_quote_state(
        start_state_df, split_window, F.col("starts_inside")
    )
    ends_record = 1 - F.col("inside")
    record_counts_df = quote_state_df.withColumns(
        {
            "earlier": F.sum(ends_record).over(split_window) - ends_record,
            "all": F.sum(ends_record).over(
                split_window.rowsBetween(
                    Window.unboundedPreceding, Window.unboundedFollowing
                )
            ),
            "whole": F.coalesce(F.lag("inside").over(split_window), "starts_inside")
            + F.col("inside")
            == 0,
        }
    )
    ends_in_split = F.col("earlier") < F.col("all")
    return record_counts_df.select(
        "file_path",
        F.when(ends_in_split, F.col("split"))
        .otherwise(F.coalesce("next_closing", F.lit(-1)))
        .alias("split"),
        F.when(ends_in_split, F.col("earlier")).otherwise(0).alias("number"),
        F.col("split").alias("own_split"),
        "position",
        "line",
        "whole",
    )


def _build_quote_transitions(separator: str) -> dict[str, Column]:
    """Return a line's end state (1 inside quotes, else 0) for each start state: ``if_outside`` and ``if_inside``."""
    escaped_sep = rf"\x{{{ord(separator):x}}}"
    unclosed_quote_pattern = rf'\A(?:(?:{_QUOTED_FIELD_PATTERN}"|(?!"))[^{escaped_sep}]*+{escaped_sep})*+{_QUOTED_FIELD_PATTERN}\z'
    line = F.col("line")
    return {
        "if_outside": (line.contains('"') & line.rlike(unclosed_quote_pattern)).cast(
            "int"
        ),
        "if_inside": (
            ~line.contains('"')
            | F.concat(F.lit('"'), line).rlike(unclosed_quote_pattern)
        ).cast("int"),
    }


def _with_quote_state(
    transitions_df: DataFrame, window: WindowSpec, initial_state: Column
) -> DataFrame:
    """Add ``inside``, the quote state after each transition: the last reset (or initial) state plus later toggles."""
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    toggles_df = transitions_df.withColumn(
        "flips",
        F.count_if(F.col("if_outside") > F.col("if_inside")).over(running_window),
    )
    reset_offset = F.when(
        F.col("if_outside") == F.col("if_inside"), F.col("if_outside") + F.col("flips")
    )
    last_reset_df = toggles_df.withColumn(
        "anchor", F.last(reset_offset, ignorenulls=True).over(running_window)
    )
    return last_reset_df.withColumn(
        "inside", (F.coalesce("anchor", initial_state) + F.col("flips")) % 2
    )


def _compute_split_start_states(transitions_df: DataFrame) -> DataFrame:
    """Compute each split's start state (``starts_inside``) and the next split to end an open record (``next_closing``)."""
    preserves_state = F.col("if_outside") < F.col("if_inside")
    # Null the position of state-preserving lines so they deduplicate to one row per split before the shuffle.
    state_changes_df = transitions_df.select(
        *_SPLIT_COLUMNS,
        F.when(~preserves_state, F.col("position")).alias("at"),
        "if_outside",
        "if_inside",
    )
    quote_state_df = _with_quote_state(
        state_changes_df.distinct(),
        Window.partitionBy(*_SPLIT_COLUMNS).orderBy("at"),
        F.lit(0),
    )
    end_state = F.max(F.struct("at", "inside", "anchor"))
    splits_df = quote_state_df.groupBy(*_SPLIT_COLUMNS).agg(
        end_state["inside"].alias("if_outside"),
        F.when(end_state["anchor"].isNull(), 1 - end_state["inside"])
        .otherwise(end_state["inside"])
        .alias("if_inside"),
        (F.min("if_inside") == 0).alias("closes"),
    )
    file_window = Window.partitionBy("file_path")
    later_splits_window = file_window.orderBy(F.desc("split")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return _with_quote_state(splits_df, file_window.orderBy("split"), F.lit(0)).select(
        *_SPLIT_COLUMNS,
        F.lag("inside", 1, 0).over(file_window.orderBy("split")).alias("starts_inside"),
        F.min(F.when(F.col("closes"), F.col("split")))
        .over(later_splits_window)
        .alias("next_closing"),
    )
