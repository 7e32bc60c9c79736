"""The shared CSV record reader. Reads any file in parallel across tasks and never drops a record.

A record ends at LF, CRLF or CR, and spans lines only inside a quoted field of a fully well-formed
record (RFC 4180). Any other line is treated as its own record, so a stray or unclosed quote
corrupts only one record and parsing resumes on the next line.

Only a line with an odd number of quotes can open or close a multiline record. These lines are paired
within each split, one summary row per split propagates an open quote across split boundaries, and
only the lines between a pair are shuffled. This requires a materialized, numbered copy of the lines,
which is skipped when no record spans lines and the header can be identified by its text.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import groupby
from operator import xor

from pyspark.sql import Column, DataFrame, DataFrameReader, Observation, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    from_csv,
    isnotnull,
    isnull,
    lag,
    last,
    lit,
    min_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    replace,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamReader

from pitchworks.functions.columns import flag, quoted
from pitchworks.operators.joins import (
    BROADCAST_ROWS,
    broadcast_if_small,
    split_by_key_bitmap,
)
from pitchworks.operators.reshape import create_literal_df
from pitchworks.session import stored
from pitchworks.sources.files import read_first_bytes

# A quote that stays open for more lines than this is treated as unclosed.
MAX_RECORD_LINES = 100_000

# Maximum bytes read by `peek_first_line`. Longer headers are located by numbering the lines.
_TOP_BYTES = 1 << 16

_SPLIT = ["file_path", "split"]
_WITHIN_QUOTES = r'[^"]*+(?:""[^"]*+)*+'


@dataclass(frozen=True)
class CsvFormat:
    """A CSV dialect. Files are split across tasks at `line_end`, but all line endings are recognized."""

    delimiter: str = ","
    header_lines: int = 1
    line_end: str = "\n"

    @property
    def _separator(self) -> str:
        return rf"\Q{self.delimiter}\E"

    @property
    def _field(self) -> str:
        """Regex for a field: either quoted with inner quotes doubled, or free of quotes, delimiters and line breaks."""
        return rf'(?:(?:"[^"]*+")++|[^"{self._separator}\r\n]*+)'

    def options(self) -> dict[str, str]:
        """Return the options for Spark's CSV writer and CSV functions."""
        return {
            "sep": self.delimiter,
            "multiLine": "true",
            "escape": '"',
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
        }

    def is_record(self, text: str, field_count: int) -> Column:
        """Check whether the `text` column holds exactly one record with `field_count` fields."""
        return col(text).rlike(
            rf"\A{self._field}(?:{self._separator}{self._field}){{{field_count - 1}}}+\z"
        )

    def fields(self, text: Column | str, field_names: list[str]) -> Column:
        """Parse a record into a struct of string fields."""
        return from_csv(
            text,
            ", ".join(f"{quoted(name)} string" for name in field_names),
            self.options(),
        )

    def opens(self, line: Column) -> Column:
        """Check whether a line can start a multiline record."""
        return line.rlike(
            rf'\A(?:{self._field}(?:{self._separator}|\r))*+"{_WITHIN_QUOTES}\z'
        )

    def closes(self, line: Column) -> Column:
        """Check whether a line can end a multiline record."""
        return line.rlike(
            rf'\A{_WITHIN_QUOTES}"(?:(?:{self._separator}|\r){self._field})*+\z'
        )

    def records(self, text: Column) -> Column:
        """Split text that starts and ends on record boundaries into an array of records."""
        record_pattern = rf"({self._field}(?:{self._separator}{self._field})*+|[^\r\n]*+)(?:\r\n|\r|\n)"
        matches = regexp_extract_all(concat(text, lit("\n")), lit(record_pattern))
        return when(text.contains("\r") | text.contains("\n"), matches).otherwise(
            array(text)
        )


STANDARD_CSV = CsvFormat()


def read_lines(
    reader: DataFrameReader | DataStreamReader, path: str, csv_format: CsvFormat
) -> DataFrame:
    """Read the lines of a file or directory using `spark.read` or `spark.readStream`."""
    lines = reader.text(path, lineSep=csv_format.line_end, recursiveFileLookup=True)
    return lines.select(
        "value", "_metadata.file_path", col("_metadata.file_block_start").alias("split")
    )


def peek_first_line(lines: DataFrame, csv_format: CsvFormat) -> str | None:
    """Return the first file's first line, if its leading bytes contain it as plain text. Triggers no Spark job."""
    first_file = min(lines.inputFiles(), default=None)
    leading_bytes = (
        read_first_bytes(lines.sparkSession, first_file, _TOP_BYTES)
        if first_file
        else b""
    )
    line, terminator, _ = leading_bytes.partition(csv_format.line_end.encode())
    try:
        return line.decode("utf-8-sig") if terminator else None
    except UnicodeDecodeError:
        return None


def assemble_records(
    lines: DataFrame, csv_format: CsvFormat, top: str | None = None
) -> DataFrame:
    """Assemble `read_lines` output into records with `file_path`, `place`, `is_header` and `raw_record`.

    `place` increases with record order within a file. When `top` (from `peek_first_line`) is given, files that
    need no numbered copy are read in place, so they must not change while the DataFrame is in use.
    """
    line = col("value")
    has_odd_quotes = (
        octet_length(line) - octet_length(replace(line, lit('"')))
    ) % 2 == 1
    quote_flags = when(
        has_odd_quotes,
        struct(
            csv_format.opens(line).alias("opens"),
            csv_format.closes(line).alias("closes"),
        ),
    )
    lines = lines.withColumns(
        {"row": monotonically_increasing_id(), "odd": quote_flags}
    )
    sizes = (
        _split_sizes(lines, top)
        if top is not None and csv_format.header_lines <= 1
        else []
    )
    if sizes and all(_is_simple_split(size, csv_format) for size in sizes):
        texts = lines.withColumns(
            {"line": struct(*_SPLIT, "row"), "lines_above": flag(~_is_header_line(top))}
        )
    else:
        texts = _build_numbered_chunks(
            *_materialize_with_split_sizes(lines, sizes), csv_format.line_end
        )
    return texts.select(
        "*", posexplode(csv_format.records(line)).alias("part", "raw_record")
    ).select(
        "file_path",
        struct("line", "part").alias("place"),
        (col("lines_above") + col("part") < csv_format.header_lines).alias("is_header"),
        "raw_record",
    )


def read_first_record(
    lines: DataFrame, records: DataFrame, csv_format: CsvFormat, top: str | None = None
) -> str | None:
    """Return the first of the `records` assembled from `lines`, or None if there are none.

    Reads only one line (none if `top` is given), unless that line opens a quote or the first file is empty.
    """
    line = col("value")
    if top is None:
        # `file_path` uses a single slash for URLs without a host.
        first_file = min(lines.inputFiles(), default="").replace(":///", ":/", 1)
        leading_lines = lines.filter(
            (col("file_path") == first_file) & (col("split") == 0)
        )
    else:
        leading_lines = create_literal_df(lines.sparkSession, [(top,)], "value string")
    first_row = leading_lines.select(
        csv_format.opens(line).alias("opens"),
        csv_format.records(line)[0].alias("record"),
    ).first()
    if first_row and not first_row.opens:
        return first_row.record
    return records.agg(min_by("raw_record", "place")).first()[0]


def _is_header_line(top: str | None) -> Column:
    return (col("split") == 0) & (col("value") == top)


def _split_layout_checksum() -> Column:
    """Compute a checksum of the assignment of row IDs to splits."""
    return bit_xor(xxhash64(*_SPLIT, "row")).alias("layout")


def _split_sizes(lines: DataFrame, top: str | None = None) -> list[Row]:
    """Collect per-split statistics: row ID range, whether any line opens a quote, and where `top` occurs."""
    sizes = lines.groupBy(_SPLIT).agg(
        F.min("row").alias("first_row"),
        F.count("*").alias("lines"),
        _split_layout_checksum(),
        bool_or("odd.opens").alias("opens"),
        min_by(_is_header_line(top), "row").alias("starts_with_top"),
        count_if(_is_header_line(top)).alias("tops"),
    )
    return sizes.collect()


def _is_simple_split(size: Row, csv_format: CsvFormat) -> bool:
    """Check that a split has no multiline records and that `_is_header_line` matches exactly its header."""
    has_header = csv_format.header_lines > 0 and size.split == 0
    return not size.opens and (
        not has_header or (size.starts_with_top and size.tops == 1)
    )


def _materialize_with_split_sizes(
    lines: DataFrame, sizes: list[Row]
) -> tuple[DataFrame, list[Row]]:
    """Materialize the lines so their row IDs are stable, and return them with their `_split_sizes`.

    Spark may split files differently on each read, so earlier `sizes` are reused only if the layout is unchanged.
    """
    if sizes:
        observation = Observation()
        lines = stored(lines.observe(observation, _split_layout_checksum()))
        if observation.get["layout"] == reduce(xor, (size.layout for size in sizes)):
            return lines, sizes
    else:
        lines = stored(lines)
    return lines, _split_sizes(lines)


def _build_numbered_chunks(
    lines: DataFrame, sizes: list[Row], line_end: str
) -> DataFrame:
    """Build chunks of complete records, each with its first `line` number and in-file offset, `lines_above`."""
    split_offsets, line_count, has_open_quote = _compute_split_offsets(lines, sizes)
    numbered_lines = lines.join(split_offsets, _SPLIT).withColumn(
        "line", col("row") + col("shift")
    )
    texts = numbered_lines.select("file_path", "file_start", "line", "value")
    if has_open_quote:
        texts = _merge_multiline_records(
            texts, _find_quoted_lines(numbered_lines), line_count, line_end
        )
    return texts.withColumn("lines_above", col("line") - col("file_start"))


def _find_odd_quote_lines(lines: DataFrame) -> DataFrame:
    """Return the lines with an odd quote count, numbered within each split as `turn`.

    A quote is open after a line if `turn` + `parity` is odd. `parity` is null while every such line so far
    could both open and close a quote, in which case the state depends on earlier splits.
    """
    split_window = Window.partitionBy(_SPLIT).orderBy("row")
    opens = col("odd.opens")
    closes = col("odd.closes")
    parity = last(
        when(~(opens & closes), (col("turn") + flag(opens)) % 2), ignorenulls=True
    )
    odd_quote_lines = lines.filter(isnotnull("odd")).withColumn(
        "turn", row_number().over(split_window)
    )
    return odd_quote_lines.withColumn("parity", parity.over(split_window))


def _compute_split_offsets(
    lines: DataFrame, sizes: list[Row]
) -> tuple[DataFrame, int, bool]:
    """Return one row of offsets per split, the total line count, and whether any line opens a quote.

    `shift` converts a row ID to a global line number across all files. `file_start` is the number of the
    file's first line, and `open_line` is the number of the line whose quote is still open when the split starts.
    """
    has_open_quote = any(size.opens for size in sizes)
    end_states = {}
    if has_open_quote and any(size["split"] for size in sizes):
        end_states_df = (
            _find_odd_quote_lines(lines)
            .groupBy(_SPLIT)
            .agg(F.max(struct("turn", "parity", "row")))
        )
        end_states = {
            (path, split): end_state
            for path, split, end_state in end_states_df.collect()
        }

    offsets, line_number = [], 0
    for path, file_splits in groupby(sorted(sizes), lambda size: size["file_path"]):
        file_start, open_line = line_number, None
        for _, split, first_row, count, *_ in file_splits:
            offsets.append(
                (path, split, line_number - first_row, file_start, open_line)
            )
            if (path, split) in end_states:
                quote_index, parity, row_id = end_states[path, split]
                is_open = (
                    quote_index + (open_line is not None if parity is None else parity)
                ) % 2
                open_line = line_number + row_id - first_row if is_open else None
            line_number += count
    schema = "file_path string, split long, shift long, file_start long, open_line long"
    return (
        broadcast_if_small(
            create_literal_df(lines.sparkSession, offsets, schema), len(offsets)
        ),
        line_number,
        has_open_quote,
    )


def _find_quoted_lines(numbered_lines: DataFrame) -> DataFrame:
    """Return each `line` number from an opening quote through its closing quote, with the opening line as `first`."""
    split_window = Window.partitionBy(_SPLIT).orderBy("row")
    parity = coalesce(lag("parity").over(split_window), flag(isnotnull("open_line")))
    opening_line = when(
        (col("turn") + parity) % 2 == 0,
        coalesce(lag("line").over(split_window), "open_line"),
    )
    quote_pairs = _find_odd_quote_lines(numbered_lines).withColumn(
        "first", opening_line
    )
    quote_pairs = quote_pairs.filter(
        col("odd.closes") & (col("line") - col("first") < MAX_RECORD_LINES)
    )
    return quote_pairs.select("first", explode(sequence("first", "line")).alias("line"))


def _merge_multiline_records(
    texts: DataFrame, quoted_lines: DataFrame, line_count: int, line_end: str
) -> DataFrame:
    """Concatenate the lines spanned by each pair of quotes into a single row."""
    if line_count <= BROADCAST_ROWS:
        joined_df = texts.join(broadcast(quoted_lines), "line", "left")
        multiline_df = joined_df.filter(isnotnull("first"))
        single_line_df = joined_df.filter(isnull("first")).select(texts.columns)
    else:
        quoted_lines = stored(quoted_lines)
        candidate_df, single_line_df = split_by_key_bitmap(texts, quoted_lines, "line")
        multiline_df = candidate_df.join(quoted_lines, "line", "left")
    ordered_values = sort_array(collect_list(struct("line", "value")))["value"]
    groups = multiline_df.groupBy("file_path", "file_start", coalesce("first", "line"))
    return single_line_df.union(groups.agg(array_join(ordered_values, line_end)))
