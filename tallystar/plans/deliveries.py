"""Parsing the raw lines of delivered CSV files into typed, validated records.

Inputs use the `csv_lines` schema. Only the headers are grouped by file. Records are parsed in
whichever partition holds them, so one very large file parallelizes as well as many small ones.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, expr, get, transform, when

from tallystar.functions.csv_text import field_value, split_fields, parse_number_strict
from tallystar.functions.dates import parse_date_strict
from tallystar.operators.joins import join_dimension
from tallystar.operators.sizing import materialize_if_large
from tallystar.schemas import SOURCE_COLUMNS, SOURCE_TYPES

QUARANTINE_COLUMNS = (
    "line_id",
    "file_name",
    "line_no",
    "raw_text",
    "reason",
    "bad_column",
)

# Date formats that deliveries use, in order of preference.
DATE_FORMATS = ("yyyy-MM-dd", "MM/dd/yyyy", "dd/MM/yyyy")


def parse_file_headers(csv_lines: DataFrame) -> DataFrame:
    """Parse line 1 of each file that has one into `names`, empty if it is blank or malformed."""
    first_lines = (
        csv_lines.filter("line_no = 1")
        .groupBy("file_name")
        .agg(
            expr(
                r"regexp_replace(min_by(raw_text, line_id), r'\A\x{FEFF}', '') AS text"
            )
        )
    )
    names = when(expr("text != ''"), split_fields("text"))
    return first_lines.select("file_name", coalesce(names, array()).alias("names"))


def parse_records(
    csv_lines: DataFrame, headers: DataFrame, columns: Sequence[str] = ()
) -> DataFrame:
    """Parse every non-empty data line, extracting the given source columns as strings.

    Adds `fields` (null if the quoting is malformed), `well_formed`, and `header_ok`, which is true
    if the file's header contains all of `columns`. Null markers become null.
    """
    positions_sql = ", ".join(
        f"array_position(names, '{column.upper()}') - 1" for column in columns
    )
    layouts = headers.selectExpr(
        "file_name",
        "size(names) AS width",
        f"cast(array({positions_sql}) AS array<int>) AS places",
    )
    data_lines = csv_lines.filter("line_no != 1 AND raw_text != ''")
    # Use transform: one expression per column generates a method too large for the JVM to compile.
    field_values = transform(
        "places", lambda position: field_value(get("fields", position))
    )
    return (
        join_dimension(data_lines, materialize_if_large(layouts), ["file_name"], "left")
        .withColumn("fields", split_fields("raw_text"))
        .withColumn("texts", field_values)
        .selectExpr(
            *csv_lines.columns,
            "array_contains(places, -1) <=> false AS header_ok",
            "fields",
            "coalesce(array_size(fields) = width, false) AS well_formed",
            *(f"texts[{index}] AS {column}" for index, column in enumerate(columns)),
        )
    )


def validate_records(
    csv_lines: DataFrame,
    columns: Sequence[str] = SOURCE_COLUMNS,
    headers: DataFrame | None = None,
) -> DataFrame:
    """Return every record with the given source columns typed and its rejection `reason`, if any.

    Only `columns` are validated. `headers` defaults to `parse_file_headers(csv_lines)`.
    """
    numeric_types = {
        name: SOURCE_TYPES[name] for name in columns if SOURCE_TYPES[name] != "string"
    }
    parsed = parse_records(
        csv_lines,
        parse_file_headers(csv_lines) if headers is None else headers,
        columns,
    )
    typed = parsed.withColumnsRenamed(
        {column: f"{column}_text" for column in numeric_types}
    )
    typed = typed.withColumns(
        {
            column: parse_number_strict(f"{column}_text", data_type)
            for column, data_type in numeric_types.items()
        }
    )
    parse_error_cases = " ".join(
        f"WHEN {column}_text IS NOT NULL AND {column} IS NULL THEN '{column.upper()}'"
        for column in numeric_types
    )
    bad_column = (
        f"CASE WHEN NOT (header_ok AND well_formed) THEN NULL {parse_error_cases} END"
    )
    reason = """CASE WHEN NOT header_ok THEN 'bad_header'
                     WHEN fields IS NULL THEN 'broken_quoting'
                     WHEN NOT well_formed THEN 'field_count'
                     WHEN bad_column IS NOT NULL THEN 'bad_number' END"""
    return (
        typed.withColumn("bad_column", expr(bad_column))
        .withColumn("reason", expr(reason))
        .selectExpr(*csv_lines.columns, *columns, "reason", "bad_column")
    )


def count_date_format_matches(csv_lines: DataFrame) -> DataFrame:
    """Count the dates in each file's well-formed records that match each of DATE_FORMATS.

    Returns `date_values` (the number of dates), `fits` (matches per format), `best_format` (null
    if nothing matches) and `guessed` (the 1-based index of the first format that matches the
    file's first date). Files without dates are omitted.
    """
    format_numbers = range(1, len(DATE_FORMATS) + 1)
    first_match_cases = " ".join(
        f"WHEN day_{number} IS NOT NULL THEN {number}" for number in format_numbers
    )
    match_counts_sql = ", ".join(f"count(day_{number})" for number in format_numbers)
    return (
        parse_records(csv_lines, parse_file_headers(csv_lines), ["orderdate"])
        .selectExpr("file_name", "line_no", "if(well_formed, orderdate, NULL) AS text")
        .withColumns(
            {
                f"day_{n}": parse_date_strict("text", DATE_FORMATS[n - 1])
                for n in format_numbers
            }
        )
        .groupBy("file_name")
        .agg(
            expr("count(text) AS date_values"),
            expr(
                f"min_by(CASE {first_match_cases} END, if(text IS NULL, NULL, line_no)) AS guessed"
            ),
            expr(f"array({match_counts_sql}) AS fits"),
        )
        .filter("date_values > 0")
        .withColumn(
            "best", expr("int(array_position(fits, nullif(array_max(fits), 0)))")
        )
        .withColumn("best_format", expr(f"try_element_at(array{DATE_FORMATS}, best)"))
        .drop("best")
    )
