"""Parallel CSV reader that supports multiline quoted fields.

Spark's CSV reader either treats every line as a record or reads a whole file in one task. This
module reads files as text lines, by input split. Each line defines a quote-state transition: from
whether it starts inside a quoted field to whether it ends inside one. Composing the transitions
within each split, and then across the splits of each file, identifies continuation lines. The same
grammar then parses records into fields, so the result is independent of file size and splits.

Most lines don't change the quote state. Except for small inputs, transitions are therefore composed
using only the positions of lines that do, and only the text of multiline records is shuffled. Those
positions are collected in the same scan that validates the headers.

Lines end in LF or CRLF. A quote opens a quoted field only as the field's first character. Empty
lines and repeated headers are skipped, but a line containing only spaces counts as a record.
"""

from __future__ import annotations

import csv
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from salesmart import sizing
from salesmart.operators.bloom import split_by_keys
from salesmart.operators.joins import lookup_join
from salesmart.sources.files import ManagedFolder
from salesmart.sources.scratch import materialize

# A record's position: the input split (file and offset) it starts in, and an increasing ID within it.
SPLIT, LINE = "_split", "_line"

_FILE = f"{SPLIT}.file"
_SPLIT_START = f"{SPLIT}.start"
_MAX_HEADER_LINES = 100
# The ID of a task's first line is a multiple of this; see `monotonically_increasing_id`.
_ROW_IDS_PER_TASK = 1 << 33
# Up to this input size, sorting all lines is faster than isolating the multiline records.
_MOST_SORTED_BYTES = 8 << 20
_INITIAL_QUOTE_STATES = {"if_outside": False, "if_inside": True}

_QUOTED_TEXT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+'
_COMPLETE_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_RECORD_END_PATTERN = rf'\A{_QUOTED_TEXT_PATTERN}"[^,]*+(?:,{_FIELD_PATTERN})*+\z'

# Whether a line ends inside a quoted field, when it starts outside or inside one, respectively.
_OPENS_QUOTE_SQL = (
    f"contains(text, '\"') AND text NOT RLIKE r'{_COMPLETE_RECORD_PATTERN}'"
)
_STAYS_IN_QUOTE_SQL = (
    f"NOT (contains(text, '\"') AND text RLIKE r'{_RECORD_END_PATTERN}')"
)
_QUOTE_TRANSITION_EXPRS = (
    f"{_OPENS_QUOTE_SQL} AS if_outside",
    f"{_STAYS_IN_QUOTE_SQL} AS if_inside",
)
_BLOCK_OFFSET_SQL = f"int({LINE} & 63)"

_STRIP_TRAILING_CR_SQL = r"if(endswith(text, '\r'), left(text, length(text) - 1), text)"
# A field with text after its closing quote is kept verbatim.
_SPLIT_FIELDS_SQL = rf"""CASE
    WHEN NOT contains(record, '"') THEN split(record, ',', -1)
    WHEN record RLIKE r'{_COMPLETE_RECORD_PATTERN}' THEN transform(
        regexp_extract_all(record || ',', r'({_FIELD_PATTERN}),'),
        field -> if(startswith(field, '"') AND field RLIKE r'\A"{_QUOTED_TEXT_PATTERN}"\z',
                    replace(substring(field, 2, length(field) - 2), '""', '"'), field))
    END"""


class SpeculativeRead(NamedTuple):
    """Rows that are valid only if ``confirm``, called after they are written, returns True."""

    rows: DataFrame
    confirm: Callable[[], bool]


class CsvInput:
    """A UTF-8 CSV file, or a folder of part files that all start with the same ``header``."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        text_df = spark.read.text(path, lineSep="\n")
        self._lines = text_df.selectExpr(
            f"struct(_metadata.file_path AS file, _metadata.file_block_start AS start) AS {SPLIT}",
            f"monotonically_increasing_id() AS {LINE}",
            "make_valid_utf8(value) AS text",
        )
        self._is_small = sizing.estimated_bytes(text_df) <= _MOST_SORTED_BYTES
        first_splits_df = text_df.filter("_metadata.file_block_start = 0")
        leading_lines = [
            row.value + "\n" for row in first_splits_df.take(_MAX_HEADER_LINES)
        ]
        reader = csv.reader(leading_lines)
        self.header: list[str] = next(filter(None, reader), [])
        self._header_text = "".join(leading_lines[: reader.line_num]).strip("\r\n")

    def records(self, within: ManagedFolder | None = None) -> DataFrame:
        """Return each ``record`` with its position and ``fields`` (null if a quote is unclosed).

        Multiline records may be materialized first, in the scratch folder ``within`` if given.
        """
        return self._with_fields(self._whole_records(within))

    def records_by_line(self) -> SpeculativeRead:
        """Read `records` assuming one record per line, and check that assumption in the same scan."""
        markers_df = self._marks(self._lines)
        observation = Observation()
        observed_df = markers_df.observe(
            observation,
            F.count_if("if_outside").alias("unfinished_lines"),
            F.count_if(F.col("heading_at") % _ROW_IDS_PER_TASK == 0).alias(
                "headed_files"
            ),
        )

        def confirm() -> bool:
            if observation.get["unfinished_lines"]:
                return False
            # Only a task's first line is known to start a file. Other headers need a separate scan.
            if observation.get["headed_files"] != len(self._lines.inputFiles()):
                _inspect_csv_layout(markers_df)
            return True

        return SpeculativeRead(self._with_fields(observed_df), confirm)

    def _with_fields(self, records: DataFrame) -> DataFrame:
        return (
            records.selectExpr(SPLIT, LINE, f"{_STRIP_TRAILING_CR_SQL} AS record")
            .filter(~F.col("record").isin("", self._header_text))
            .selectExpr("*", f"{_SPLIT_FIELDS_SQL} AS fields")
        )

    def _whole_records(self, within: ManagedFolder | None) -> DataFrame:
        """Return one row per record, concatenating the lines of multiline records."""
        lines_df = _pin_input_splits(self._lines)
        markers_df = self._marks(lines_df)
        blocks_df = (
            _aggregate_line_blocks(markers_df)
            if self._is_small
            else materialize(_aggregate_line_blocks(markers_df), within)
        )
        has_unclosed_quotes, has_split_files = _inspect_csv_layout(
            markers_df if self._is_small else blocks_df
        )
        if not has_unclosed_quotes:
            return self._lines
        if has_split_files or not self._is_small:
            return _assemble_records_by_split(lines_df, blocks_df, within)
        return _assemble_records_by_file(self._lines)

    def _marks(self, lines_df: DataFrame) -> DataFrame:
        """Add quote transitions, and positions of non-empty and header lines in a file's first split."""
        line = F.expr(_STRIP_TRAILING_CR_SQL)
        header_line = self._header_text.partition("\n")[0].removesuffix("\r")
        text_position = F.when((F.col(_SPLIT_START) == 0) & (line != ""), F.col(LINE))
        position_cols = {
            "text_at": text_position,
            "heading_at": F.when(line == header_line, text_position),
        }
        return lines_df.selectExpr("*", *_QUOTE_TRANSITION_EXPRS).withColumns(
            position_cols
        )


def _aggregate_line_blocks(markers_df: DataFrame) -> DataFrame:
    """Aggregate line markers into 64-line blocks. A split's lines without quotes form one block.

    ``opens`` and ``closes`` are bitmasks of the lines that may open or close a quoted field.
    """
    block_id = F.when(F.col("text").contains('"'), F.shiftright(LINE, 6))
    bitmask_conditions = {"opens": "if_outside", "closes": "NOT if_inside"}
    return markers_df.groupBy(SPLIT, block_id.alias("block")).agg(
        F.min(LINE).alias("opening"),
        F.min(F.when(~F.col("if_inside"), F.col(LINE))).alias("closing"),
        F.max(LINE).alias("last_line"),
        F.bool_or("if_outside").alias("if_outside"),
        *(F.min(name).alias(name) for name in ("text_at", "heading_at")),
        *(
            F.expr(
                f"bit_or(shiftleft(bigint({condition}), {_BLOCK_OFFSET_SQL})) AS {name}"
            )
            for name, condition in bitmask_conditions.items()
        ),
    )


def _inspect_csv_layout(markers_df: DataFrame) -> tuple[bool, bool]:
    """Return whether any line has an unclosed quote and whether any file has multiple splits.

    Also validates that all headers match. Accepts line-level or block-level markers.
    """
    file_stats_df = markers_df.groupBy(_FILE).agg(
        F.bool_or("if_outside").alias("unfinished"),
        F.bool_or(F.col(_SPLIT_START) > 0).alias("is_split"),
        F.min("text_at").eqNullSafe(F.min("heading_at")).alias("conforms"),
    )
    summary_exprs = (
        "bool_or(unfinished)",
        "bool_or(is_split)",
        "max(if(conforms, NULL, file))",
    )
    has_unclosed_quotes, has_split_files, mismatched_file = file_stats_df.selectExpr(
        *summary_exprs
    ).first()
    if mismatched_file:
        raise ValueError(
            f"The header does not conform to the other parts': {mismatched_file}"
        )
    return bool(has_unclosed_quotes), bool(has_split_files)


def _assemble_records_by_file(lines_df: DataFrame) -> DataFrame:
    """Assemble records independently per file, for small inputs with one split per file."""
    file_window = Window.partitionBy("file").orderBy(_SPLIT_START, LINE)
    lines_df = _accumulate_transitions(
        lines_df.selectExpr("*", _FILE, *_QUOTE_TRANSITION_EXPRS), file_window
    )
    prev_record_end = _last_non_null_before(
        F.when(~F.col("if_outside"), F.col(LINE)), file_window
    )
    return _concat_record_lines(
        lines_df.withColumn("last_end", prev_record_end), "file", "last_end"
    )


def _assemble_records_by_split(
    lines_df: DataFrame, blocks_df: DataFrame, within: ManagedFolder | None
) -> DataFrame:
    """Assemble records from files of any size. ``lines_df`` must have pinned input splits."""
    multiline_index_df = materialize(
        _find_multiline_record_lines(_get_quote_transitions(blocks_df), within), within
    )
    candidates_df, single_line_df = split_by_keys(lines_df, multiline_index_df, LINE)
    candidates_df = materialize(
        candidates_df.join(multiline_index_df, LINE, "left"), within
    )
    false_positives_df = candidates_df.filter("first_line IS NULL").drop("first_line")
    multiline_df = _concat_record_lines(
        candidates_df.filter("first_line IS NOT NULL"), "first_line"
    )
    return single_line_df.unionByName(false_positives_df).unionByName(multiline_df)


def _pin_input_splits(lines_df: DataFrame) -> DataFrame:
    """Pin input splits so line positions are stable across scans, even if the cluster is resized."""
    spark, jdf = lines_df.sparkSession, lines_df._jdf
    internal_rdd = jdf.queryExecution().toRdd()
    pinned_jdf = spark._jsparkSession.internalCreateDataFrame(
        internal_rdd, jdf.schema(), False
    )
    return DataFrame(pinned_jdf, spark)


def _get_quote_transitions(blocks_df: DataFrame) -> DataFrame:
    """Return transitions for each block's first line and all lines that may change the quote state.

    If no line in a block can open a quoted field, only the first that would close one matters. The
    maximum ``last_line`` among a split's transitions is the last line of that split.
    """
    hashed_split = F.col(SPLIT).withField("file", F.xxhash64(_FILE))
    first_and_closing_sql = (
        "if(closing > opening, array(opening, closing), array(opening))"
    )
    candidate_line = F.explode(
        F.expr(f"if(opens = 0, {first_and_closing_sql}, sequence(opening, last_line))")
    )
    transition_exprs = (
        f"getbit(opens, {_BLOCK_OFFSET_SQL}) = 1 AS if_outside",
        f"getbit(closes, {_BLOCK_OFFSET_SQL}) = 0 AS if_inside",
    )
    return (
        blocks_df.withColumn(SPLIT, hashed_split)
        .withColumn(LINE, candidate_line)
        .filter(f"{LINE} = opening OR getbit(opens | closes, {_BLOCK_OFFSET_SQL}) = 1")
        .selectExpr(SPLIT, LINE, "last_line", *transition_exprs)
    )


def _find_multiline_record_lines(
    steps: DataFrame, within: ManagedFolder | None
) -> DataFrame:
    """Map each line that is not a complete record to the ``first_line`` of its record."""
    # Track both initial quote states for each split until the preceding splits determine which applies.
    split_window = Window.partitionBy(SPLIT).orderBy(LINE)
    next_transition_line = F.coalesce(
        F.lead(LINE).over(split_window), F.max("last_line").over(split_window) + 1
    )
    record_starts = {
        state: _last_non_null_before(F.when(~F.col(state), F.col("next")), split_window)
        for state in _INITIAL_QUOTE_STATES
    }
    first_line_cols = {
        "first_if_outside": F.coalesce(
            record_starts["if_outside"], F.first(LINE).over(split_window)
        ),
        "first_if_inside": record_starts["if_inside"],
    }
    steps = _accumulate_transitions(
        steps.withColumn("next", next_transition_line), split_window
    )
    steps = materialize(steps.withColumns(first_line_cols).drop("last_line"), within)

    file_window = Window.partitionBy(_FILE).orderBy(_SPLIT_START)
    splits_df = steps.groupBy(SPLIT).agg(
        *(F.max_by(state, LINE).alias(state) for state in _INITIAL_QUOTE_STATES),
        *(F.max(name).alias(name) for name in first_line_cols),
    )
    first_line = F.expr("if(begins_inside, first_if_inside, first_if_outside)")
    continuation_splits_df = (
        _accumulate_transitions(splits_df, file_window)
        .withColumn("begins_inside", F.lag("if_outside").over(file_window))
        .select(
            SPLIT,
            "begins_inside",
            _last_non_null_before(first_line, file_window).alias("carried"),
        )
        .filter("begins_inside")
    )
    steps = lookup_join(
        steps, materialize(continuation_splits_df, within), SPLIT, spread_by=LINE
    )
    line_range_sql = f"sequence({LINE}, if(ends_inside, next - 1, {LINE}))"
    return (
        steps.withColumn("first_line", F.coalesce(first_line, "carried"))
        .withColumn("ends_inside", F.expr("if(begins_inside, if_inside, if_outside)"))
        .filter(f"ends_inside OR first_line <> {LINE}")
        .selectExpr(f"explode({line_range_sql}) AS {LINE}", "first_line")
    )


def _concat_record_lines(lines_df: DataFrame, *group_cols: str) -> DataFrame:
    """Concatenate each record's lines into one ``text`` value, keeping the first line's position."""
    sorted_lines = F.sort_array(F.collect_list(F.struct(SPLIT, LINE, "text")))
    text = F.array_join(sorted_lines["text"], "\n")
    records_df = lines_df.groupBy(*group_cols).agg(
        sorted_lines[0][SPLIT], sorted_lines[0][LINE], text
    )
    return records_df.drop(*group_cols).toDF(SPLIT, LINE, "text")


def _accumulate_transitions(steps: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose each quote transition with all preceding transitions in the window.

    A transition preserves, toggles or sets the state. The result is therefore the last value set
    (or the initial state if none was), inverted once for each toggle since then.
    """
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parity = F.col("odd_flips")
    reset_state = F.when(
        F.col("if_outside") == F.col("if_inside"), F.col("if_outside") != parity
    )
    last_reset_state = F.last(reset_state, ignorenulls=True).over(cumulative_window)
    end_states = {
        name: F.coalesce(last_reset_state, F.lit(initial_state)) != parity
        for name, initial_state in _INITIAL_QUOTE_STATES.items()
    }
    toggle_count = F.count_if(F.col("if_outside") & ~F.col("if_inside")).over(
        cumulative_window
    )
    return (
        steps.withColumn("odd_flips", toggle_count % 2 == 1)
        .withColumns(end_states)
        .drop("odd_flips")
    )


def _last_non_null_before(value: Column, window: WindowSpec) -> Column:
    return F.last(value, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
