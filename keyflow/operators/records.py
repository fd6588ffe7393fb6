"""Record parsing: raw lines and topic values into typed rows with a status.

Every parser returns one row per input row with a ``status`` column: ``'ok'``
for good rows and a reason for rejects, whose typed fields are null. Callers
keep the good rows with :func:`valid` and can quarantine the rest with
:func:`keyflow.sinks.files.write_rejects`. Nothing throws on bad input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.text import is_integer_text, strip_chars
from keyflow.functions.times import parse_datetime_text
from keyflow.sources.files import visible_file
from keyflow.sources.topic import distinct_records

OK = "ok"

# Reasons a passage record is rejected, in the order they are checked.
PASSAGE_REJECTS = ("null_value", "too_few_fields", "empty_field", "bad_time", "bad_speed")


def keep_rows(df: DataFrame, condition: Column, columns: list[str]) -> DataFrame:
    """The listed columns of the rows where ``condition`` holds, as a 0-or-1-row flat map.

    A plain filter on parsed fields would be pushed below the parsing step and
    evaluate the parse twice (once to filter, once to project). Emitting each
    parsed row through a generator keeps the parse to one evaluation per record.
    """
    row = F.struct(*[F.col(c) for c in columns])
    # A null array yields no rows, so rows failing the condition disappear.
    return df.select(F.inline(F.when(condition, F.array(row))))


def valid(df: DataFrame) -> DataFrame:
    """Rows whose ``status`` is ``'ok'``, without the status column."""
    return keep_rows(df, F.col("status") == OK, [c for c in df.columns if c != "status"])


def rejects(df: DataFrame) -> DataFrame:
    """Rows whose ``status`` is a reject reason."""
    return df.where(F.col("status") != OK)


def _only_if_ok(status: Column, value: Column, name: str) -> Column:
    return F.when(status == OK, value).alias(name)


def _typed_passages(records: DataFrame) -> DataFrame:
    """Split and type the four passage fields once; later steps only test nulls."""
    fields = F.split(F.col("value").cast("string"), "\t", -1)
    staged = records.select(
        "partition",
        "offset",
        F.col("timestamp").alias("arrival"),
        F.col("value").isNull().alias("_null"),
        F.size(fields).alias("_n"),
        *[strip_chars(F.get(fields, i), " \r").alias(f"_f{i}") for i in range(4)],
    )
    return staged.select(
        "*",
        parse_datetime_text("_f2").alias("_time"),
        F.when(is_integer_text("_f3"), F.col("_f3").cast("bigint")).alias("_speed"),
    )


def parse_passages(records: DataFrame) -> DataFrame:
    """Passage topic records (``monitor TAB plate TAB time TAB speed``) to typed passages.

    Fields lose surrounding spaces and CR; extra fields are ignored. Output:
    ``partition, offset, arrival, monitor_id, car_id, event_time, speed, status``.
    Copies of one broker position are not collapsed here; see :func:`valid_passages`.
    """
    typed = _typed_passages(records)
    status = (
        F.when(F.col("_null"), "null_value")
        .when(F.col("_n") < 4, "too_few_fields")
        .when((F.col("_f0") == "") | (F.col("_f1") == ""), "empty_field")
        .when(F.col("_time").isNull(), "bad_time")
        .when(F.col("_speed").isNull(), "bad_speed")
        .otherwise(OK)
    )
    staged = typed.withColumn("status", status)
    s = F.col("status")
    return staged.select(
        "partition",
        "offset",
        "arrival",
        _only_if_ok(s, F.col("_f0"), "monitor_id"),
        _only_if_ok(s, F.col("_f1"), "car_id"),
        _only_if_ok(s, F.col("_time"), "event_time"),
        _only_if_ok(s, F.col("_speed"), "speed"),
        "status",
    )


def good_passages(records: DataFrame) -> DataFrame:
    """The passages that parse (copies of a broker position not collapsed)."""
    return valid(parse_passages(records))


def valid_passages(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Good passages, one per broker position; re-sent passages (new offsets) stay.

    Parsing and filtering happen before the de-duplicating shuffle, so only the
    typed columns travel through it; ``columns`` narrows them further.
    """
    return distinct_records(good_passages(records), columns)


def parse_speed_lines(lines: DataFrame) -> DataFrame:
    """``plate SPACE speed`` socket lines to ``line_id, received_at, car_id, speed, status``.

    The line loses surrounding spaces, TABs and CR, then splits on runs of spaces
    and TABs. Exactly two tokens with an integer speed are good; otherwise the
    status is ``bad_shape`` or ``bad_speed``.
    """
    tokens = F.split(strip_chars("line", " \t\r"), "[ \t]+", -1)
    staged = lines.select(
        "line_id",
        "received_at",
        F.size(tokens).alias("_n"),
        F.get(tokens, 0).alias("_plate"),
        F.get(tokens, 1).alias("_speed"),
    )
    status = (
        F.when(F.col("_n") != 2, "bad_shape")
        .when(~is_integer_text("_speed"), "bad_speed")
        .otherwise(OK)
    )
    staged = staged.withColumn("status", status)
    s = F.col("status")
    return staged.select(
        "line_id",
        "received_at",
        _only_if_ok(s, F.col("_plate"), "car_id"),
        _only_if_ok(s, F.col("_speed").cast("bigint"), "speed"),
        "status",
    )


def parse_number_lines(lines: DataFrame) -> DataFrame:
    """One integer per line to ``line_id, received_at, x, status``.

    The line loses surrounding spaces, TABs and CR; an optional sign and ASCII
    digits within bigint are good, anything else is ``bad_number``.
    """
    text = strip_chars("line", " \t\r")
    staged = lines.select("line_id", "received_at", text.alias("_t"))
    ok = is_integer_text("_t", allow_plus=True)
    return staged.select(
        "line_id",
        "received_at",
        F.when(ok, F.col("_t").try_cast("bigint")).alias("x"),
        F.when(ok, F.lit(OK)).otherwise(F.lit("bad_number")).alias("status"),
    )


def parse_registry_lines(lines: DataFrame) -> DataFrame:
    """Owner registry lines ``plate SPACE name`` to updates ``line_id, received_at, car_id, name``.

    A trailing CR is dropped and the line splits on single spaces; the name is
    the second field only (its first word). Lines without a plate and a name are
    not updates and are left out.
    """
    fields = F.split(F.regexp_replace("line", "\r\\z", ""), " ", -1)
    staged = lines.select(
        "line_id",
        "received_at",
        F.get(fields, 0).alias("car_id"),
        F.get(fields, 1).alias("name"),
    )
    update = (F.col("car_id") != "") & (F.col("name") != "")
    return keep_rows(staged, F.coalesce(update, F.lit(False)), ["line_id", "received_at", "car_id", "name"])


def parse_plate_queries(lines: DataFrame) -> DataFrame:
    """Plate lookup lines to ``line_id, received_at, car_id``; the plate keeps its case."""
    return lines.select("line_id", "received_at", strip_chars("line", " \t\r").alias("car_id"))


def export_files(lines: DataFrame) -> DataFrame:
    """Lines of the camera export proper: visible ``.csv`` files."""
    name = F.col("file_name")
    return lines.where(visible_file(name) & name.endswith(".csv"))


def convert_export_lines(lines: DataFrame) -> DataFrame:
    """Camera export CSV lines to tab-separated passage lines, with a status per line.

    Lines split on every comma (quotes do not protect commas). Fields 0, 2 and
    4 lose every single quote, and every field loses surrounding spaces, TABs
    and CR. Output: ``line_id, out_line, status``; ``out_line`` is
    ``monitor TAB plate TAB time TAB speed`` for good lines. Header lines get
    the status ``header``.
    """
    fields = F.split(F.col("line"), ",", -1)

    def field(i: int, unquote: bool) -> Column:
        raw = F.get(fields, i)
        if unquote:
            raw = F.replace(raw, F.lit("'"), F.lit(""))
        return strip_chars(raw, " \t\r")

    staged = lines.select(
        "line_id",
        F.size(fields).alias("_n"),
        field(0, True).alias("_monitor"),
        field(2, True).alias("_plate"),
        field(4, True).alias("_time"),
        field(6, False).alias("_speed"),
    )
    status = (
        F.when(F.col("_n") < 7, "too_few_fields")
        .when(F.col("_monitor") == "monitor_id", "header")
        .when((F.col("_monitor") == "") | (F.col("_plate") == ""), "empty_field")
        .when(parse_datetime_text("_time").isNull(), "bad_time")
        .when(~is_integer_text("_speed"), "bad_speed")
        .otherwise(OK)
    )
    staged = staged.withColumn("status", status)
    out_line = F.concat_ws("\t", "_monitor", "_plate", "_time", "_speed")
    return staged.select("line_id", _only_if_ok(F.col("status"), out_line, "out_line"), "status")


def parse_passage_lines(lines: DataFrame, column: str = "out_line", keep: list[str] | None = None) -> DataFrame:
    """Tab-separated passage lines (as published) back to typed columns, after the ``keep`` columns."""
    fields = F.split(F.col(column), "\t", -1)
    return lines.select(
        *(keep or []),
        F.get(fields, 0).alias("monitor_id"),
        F.get(fields, 1).alias("car_id"),
        parse_datetime_text(F.get(fields, 2)).alias("event_time"),
        F.get(fields, 3).try_cast("bigint").alias("speed"),
    )


def parse_click_records(records: DataFrame) -> DataFrame:
    """Click topic values ``url WHITESPACE referer`` to ``url, referer``.

    The value loses surrounding whitespace (space, TAB, CR, LF) and splits on
    runs of it; values with fewer than two tokens are dropped, and tokens past
    the second are ignored.
    """
    text = strip_chars(F.col("value").cast("string"), " \t\r\n")
    tokens = F.split(text, "[ \t\r\n]+", -1)
    staged = records.select(
        F.size(tokens).alias("_n"),
        text.alias("_text"),
        F.get(tokens, 0).alias("url"),
        F.get(tokens, 1).alias("referer"),
    )
    click = F.coalesce((F.col("_n") >= 2) & (F.col("_text") != ""), F.lit(False))
    return keep_rows(staged, click, ["url", "referer"])


def drop_containing(df: DataFrame, column: str, needle: str) -> DataFrame:
    """Drop rows whose ``column`` contains ``needle``, compared by exact code points."""
    return df.where(~F.col(column).contains(needle))
