"""CSV record parsing shared by all exports, regardless of file size.

A record ends at LF or CRLF outside quotes. A quote opens a field only as its first character, and
is a literal elsewhere. Spark's reader assigns a multiline CSV file to a single task, since a task
that starts mid-file cannot tell whether it is inside quotes. However, each line preserves, toggles
or resets the quote state, so it can be derived from a running total over a file's blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    isnull,
    lag,
    last,
    lead,
    length,
    lit,
    max_by,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from orderloom.errors import MalformedInputError
from orderloom.scratch import materialize, materialize_with_metrics

# Possessive quantifiers keep matching linear and avoid recursion on long strings.
_QUOTED_PATTERN = r'"(?:[^"]++|"")*+"'
FIELD_PATTERN = rf"(?:{_QUOTED_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_CLOSED_FIELD_PATTERN = rf'(?:{_QUOTED_PATTERN}|(?!"))[^,]*+'


def unquoted(field: Column) -> Column:
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unescaped).otherwise(field)


def split_fields(record: Column) -> Column:
    raw = regexp_extract_all(concat(record, lit(",")), lit(f"({FIELD_PATTERN}),"), 1)
    return when(record.contains('"'), transform(raw, unquoted)).otherwise(
        split(record, ",")
    )


def assemble_records(text_df: DataFrame) -> DataFrame:
    """Return each non-empty `record` with its `file` and its position in that file (`place`)."""
    lines_df = text_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line",
        "value",
    )
    if not text_df.filter(_ends_inside_quotes(col("value"))).isEmpty():
        lines_df = _merge_multiline_records(lines_df)
    record = expr(r"if(endswith(value, '\r'), left(value, length(value) - 1), value)")
    return lines_df.filter(record != "").select(
        "file", struct("block", "line").alias("place"), record.alias("record")
    )


def _ends_inside_quotes(line: Column) -> Column:
    return line.contains('"') & ~line.rlike(
        rf"\A{_CLOSED_FIELD_PATTERN}(?:,{_CLOSED_FIELD_PATTERN})*+\z"
    )


def _propagate_quote_states(window: WindowSpec) -> dict[str, Column]:
    """Compose the rows' quote state transitions cumulatively over `window`.

    The state is 1 inside quotes and 0 outside. `from_0` and `from_1` hold a row's end state for
    each possible start state.
    """
    toggles = F.sum(expr("int(from_0 > from_1)")).over(window)
    last_reset = last(
        when(expr("from_0 = from_1"), col("from_0") + toggles), True
    ).over(window)
    return {
        f"from_{start}": (toggles + coalesce(last_reset, lit(start))) % 2
        for start in (0, 1)
    }


def _merge_multiline_records(lines_df: DataFrame) -> DataFrame:
    """Merge the lines of each multiline record into a single row."""
    block_window = Window.partitionBy("file", "block").orderBy("line")
    line_by_state = {"from_0": col("value"), "from_1": concat(lit('"'), "value")}
    line_states_df = materialize(
        lines_df.withColumns(
            {
                name: _ends_inside_quotes(line).cast("int")
                for name, line in line_by_state.items()
            }
        )
        .withColumns(_propagate_quote_states(block_window))
        .withColumns(
            {f"began_{n}": lag(f"from_{n}", 1, n).over(block_window) for n in (0, 1)}
        )
        .withColumns(
            {
                f"ended_{n}": F.sum(1 - col(f"from_{n}")).over(block_window)
                for n in (0, 1)
            }
        )
    )
    file_window = Window.partitionBy("file").orderBy("block")
    completed_count = expr("if(open = 1, ended_1, ended_0)")
    block_states_df, metrics = materialize_with_metrics(
        line_states_df.groupBy("file", "block")
        .agg(
            *(
                max_by(c, "line").alias(c)
                for c in (*line_by_state, "ended_0", "ended_1")
            )
        )
        .withColumn("closing", _propagate_quote_states(file_window)["from_0"])
        .withColumn("open", lag("closing", 1, 0).over(file_window))
        .withColumn(
            "before", F.sum(completed_count).over(file_window) - completed_count
        )
        .withColumn(
            "unclosed", isnull(lead("block").over(file_window)) & expr("closing = 1")
        )
        .select("file", "block", "open", "before", "unclosed"),
        unclosed=F.max(when(col("unclosed"), col("file"))),
    )
    if metrics["unclosed"]:
        raise MalformedInputError(f"{metrics['unclosed']} ends inside a quoted field")

    ends_in_quotes = expr("if(open = 1, from_1, from_0)")
    is_multiline = ends_in_quotes + expr("if(open = 1, began_1, began_0)") > 0
    annotated_df = line_states_df.join(block_states_df, ["file", "block"])
    merged_df = (
        annotated_df.filter(is_multiline)
        .groupBy("file", col("before") + completed_count + ends_in_quotes)
        .agg(sort_array(collect_list(struct("block", "line", "value"))).alias("parts"))
        .selectExpr(
            "file", "parts[0].block", "parts[0].line", r"array_join(parts.value, '\n')"
        )
    )
    return annotated_df.filter(~is_multiline).select(*lines_df.columns).union(merged_df)
