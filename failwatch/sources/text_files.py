"""Read lines and CSV records from text files of any size, processing their input splits in parallel."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from failwatch.functions import windows
from failwatch.sources import scratch

# A field is either enclosed in quotes, with inner quotes doubled, or runs to the next comma.
_OPEN_QUOTE_PATTERN = r'"[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = rf'{_OPEN_QUOTE_PATTERN}"|(?!")[^,]*+'
_LEADING_FIELDS_PATTERN = rf"\A(?:(?:{_FIELD_PATTERN}),)*+"

_SPLIT_KEYS = ["file", "split"]


def read_lines(spark: SparkSession, path: str, encoding: str = "UTF-8") -> DataFrame:
    """Read a file or directory as ``file_name``, ``line_no`` (1-based) and ``line`` without its LF or CRLF.

    Lines are numbered within each split, so the only ordered step is a cumulative sum of the per-split line counts.
    """
    lines_df = scratch.materialize(_read_lines_by_split(spark, path, encoding))
    splits_df = lines_df.groupBy(*_SPLIT_KEYS).agg(
        F.max("serial").alias("last"), F.count("*").alias("lines")
    )
    cumulative_lines = F.sum("lines").over(
        windows.cumulative_frame(Window.partitionBy("file").orderBy("split"))
    )
    offset = (cumulative_lines - F.col("last")).alias("shift")
    with_offset_df = lines_df.join(
        scratch.materialize(splits_df.select(*_SPLIT_KEYS, _file_name(), offset)),
        _SPLIT_KEYS,
    )
    return with_offset_df.select(
        "file_name",
        (F.col("serial") + F.col("shift")).alias("line_no"),
        _strip_carriage_return(),
    )


def read_records(spark: SparkSession, path: str, header: str) -> DataFrame:
    """Read the raw text of each CSV record as ``line``, with its ``file``. Fails on a wrong header or unclosed quote.

    Quoted fields may contain line breaks, so a task cannot tell from its own split whether a line starts a record. A
    first pass finds the files that need reassembly because a line leaves a quote open or the header line repeats. All
    other files have one record per line and are neither materialized nor shuffled. Empty lines between records are
    skipped.
    """
    lines_df = _read_lines_by_split(spark, path)
    is_header = F.col("line").isin(header, f"{header}\r")
    needs_reassembly = F.bool_or(_quote_state_transitions()["from_outside"]) | (
        F.count_if(is_header) > 1
    )
    has_header = F.min_by(is_header, F.when(F.col("split") == 0, F.col("serial")))
    reassembly_flag = (
        F.when(has_header, needs_reassembly)
        .otherwise(raise_file_error("Wrong header"))
        .alias("is_tangled")
    )
    multiline_files_df = scratch.materialize(
        lines_df.groupBy("file").agg(reassembly_flag).filter("is_tangled")
    )

    records_df = lines_df.filter(~is_header).select("file", "line")
    if not multiline_files_df.isEmpty():
        # Split boundaries depend on the cores available at read time, so materialize to keep them stable across passes.
        materialized_df = scratch.materialize(
            lines_df.join(multiline_files_df, "file", "left_semi").withColumns(
                _quote_state_transitions()
            )
        )
        records_df = records_df.join(
            multiline_files_df, "file", "left_anti"
        ).unionByName(_reassemble_multiline_records(materialized_df))
    return records_df.select("file", _strip_carriage_return()).filter(
        F.col("line") != ""
    )


def split_fields(record: Column) -> Column:
    """Split a CSV record into an array of fields, or return null if its quotes are unbalanced.

    Most records have no quotes and use a plain split. In a record with quotes, an unquoted empty field is null.
    """
    terminated_record = F.concat(record, F.lit(","))
    unquoted_fields = F.transform(
        F.regexp_extract_all(terminated_record, F.lit(f"({_FIELD_PATTERN}),")), _unquote
    )
    return F.when(~record.contains('"'), F.split(record, ",")).when(
        terminated_record.rlike(rf"{_LEADING_FIELDS_PATTERN}\z"), unquoted_fields
    )


def raise_file_error(message: str, *details: Column) -> Column:
    """Return an expression that fails the job with ``message``, the offending ``file`` and any ``details``."""
    return F.raise_error(F.concat_ws(": ", F.lit(message), "file", *details))


def _read_lines_by_split(
    spark: SparkSession, path: str, encoding: str = "UTF-8"
) -> DataFrame:
    """Read lines without stripping carriage returns. ``serial`` increases monotonically within a split."""
    line = (
        F.col("value")
        if encoding == "UTF-8"
        else F.decode(F.col("value").cast("binary"), encoding)
    )
    split_columns = F.col("_metadata.file_path").alias("file"), F.col(
        "_metadata.file_block_start"
    ).alias("split")
    lines_df = spark.read.text(path, lineSep="\n")
    return lines_df.select(
        *split_columns,
        F.monotonically_increasing_id().alias("serial"),
        line.alias("line"),
    )


def _file_name() -> Column:
    encoded_name = F.substring_index("file", "/", -1)
    return F.url_decode(F.replace(encoded_name, F.lit("+"), F.lit("%2B"))).alias(
        "file_name"
    )


def _strip_carriage_return() -> Column:
    line = F.col("line")
    return (
        F.when(line.endswith("\r"), F.left(line, F.length(line) - 1))
        .otherwise(line)
        .alias("line")
    )


def _unquote(field: Column) -> Column:
    content = field.substr(F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).when(field != "", field)


def _quote_state_transitions() -> dict[str, Column]:
    """Return whether a line ends inside a quoted field, for each start state (outside or inside quotes).

    Counting quotes is not enough, because a quote in the middle of an unquoted field is a literal character.
    """
    line = F.col("line")
    closes_quote = F.concat(F.lit('"'), line).rlike(
        rf"{_LEADING_FIELDS_PATTERN}(?:{_FIELD_PATTERN})\r?\z"
    )
    opens_quote = line.rlike(rf"{_LEADING_FIELDS_PATTERN}{_OPEN_QUOTE_PATTERN}\z")
    return {
        "from_outside": line.contains('"') & opens_quote,
        "from_inside": ~(line.contains('"') & closes_quote),
    }


def _reassemble_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Reassemble multiline records with a prefix scan over quote state transitions.

    Each split is reduced to one transition, and scanning these gives the initial state of every split. Lines are then
    merged within their split, leaving at most two fragments per split to merge with those of adjacent splits.
    """
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    serial = F.col("serial")
    reset_serial = F.when(from_outside == from_inside, serial)
    toggle_serials = F.collect_list(F.when(from_outside & ~from_inside, serial))
    is_toggled = (
        F.size(
            F.filter(
                toggle_serials,
                lambda toggle_serial: toggle_serial
                > F.coalesce(F.max(reset_serial), F.lit(-1)),
            )
        )
        % 2
        == 1
    )
    end_states = (
        F.coalesce(F.max_by(from_outside, reset_serial), F.lit(start_state))
        != is_toggled
        for start_state in (False, True)
    )
    transitions_df = lines_df.groupBy(*_SPLIT_KEYS).agg(
        *end_states, F.bool_or(from_outside)
    )
    file_window = Window.partitionBy("file").orderBy("split")
    splits_df = _with_quote_states(
        transitions_df.toDF(*_SPLIT_KEYS, "from_outside", "from_inside", "opens"),
        file_window,
    )
    has_unclosed_quote = (
        F.col("ends_inside") & F.lead("split").over(file_window).isNull()
    )
    initial_state = (
        F.when(has_unclosed_quote, raise_file_error("Unclosed quote"))
        .otherwise(F.col("starts_inside"))
        .alias("entry")
    )
    lines_df = lines_df.join(
        scratch.materialize(splits_df.select(*_SPLIT_KEYS, "opens", initial_state)),
        _SPLIT_KEYS,
    )

    needs_sort = F.col("opens") | F.col("entry") | (F.col("split") == 0)
    split_window = Window.partitionBy(*_SPLIT_KEYS).orderBy(serial)
    line_states_df = _with_quote_states(
        lines_df.filter(needs_sort), split_window, F.col("entry")
    )
    fragments_df = scratch.materialize(
        _merge_continuation_lines(line_states_df, _SPLIT_KEYS).filter(
            "split > 0 or record > 1"
        )
    )
    spans_splits = F.col("starts_inside") | F.col("ends_inside")
    record_dfs = (
        lines_df.filter(~needs_sort),
        fragments_df.filter(~spans_splits),
        _merge_continuation_lines(fragments_df.filter(spans_splits), ["file"]),
    )
    return reduce(DataFrame.union, (df.select("file", "line") for df in record_dfs))


def _with_quote_states(
    df: DataFrame, order: WindowSpec, initial_state: Column | bool = False
) -> DataFrame:
    """Add ``starts_inside`` and ``ends_inside`` by applying the quote state transitions in window order.

    The state is set by the last reset (a transition that ignores its start state) and inverted by each later toggle.
    """
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    is_odd = F.col("is_odd")
    last_reset_state = F.last(
        F.when(from_outside == from_inside, from_outside != is_odd), ignorenulls=True
    )
    return (
        df.withColumn(
            "is_odd",
            F.count_if(from_outside & ~from_inside).over(
                windows.cumulative_frame(order)
            )
            % 2
            == 1,
        )
        .withColumn(
            "ends_inside",
            F.coalesce(
                last_reset_state.over(windows.cumulative_frame(order)),
                F.lit(initial_state),
            )
            != is_odd,
        )
        .withColumn(
            "starts_inside",
            F.coalesce(F.lag("ends_inside").over(order), F.lit(initial_state)),
        )
    )


def _merge_continuation_lines(
    fragments_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append each fragment that starts inside a quoted field to the preceding fragment."""
    cumulative_window = windows.cumulative_frame(
        Window.partitionBy(*keys).orderBy("split", "serial")
    )
    numbered_df = fragments_df.withColumn(
        "record", F.count_if(~F.col("starts_inside")).over(cumulative_window)
    )
    return numbered_df.groupBy(*keys, "record").agg(
        F.array_join(
            F.sort_array(F.collect_list(F.struct("split", "serial", "line")))["line"],
            "\n",
        ).alias("line"),
        *(
            F.min(name).alias(name)
            for name in ("serial", "starts_inside", "ends_inside")
        ),
    )
