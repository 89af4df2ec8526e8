"""Strict date parsing and the monthly time index shared by reports."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import expr

EXPORT_DATE_FORMAT = "dd/MM/yyyy"

_DATE_PARTS = ("yyyy", "MM", "dd")


def check_date_format(date_format: str) -> None:
    """Require yyyy, MM and dd exactly once each, with optional `-`, `/`, `.` or space separators."""
    has_valid_tokens = re.fullmatch(r"(?:yyyy|MM|dd|[-/. ])+", date_format)
    if not has_valid_tokens or any(
        date_format.count(part) != 1 for part in _DATE_PARTS
    ):
        raise ValueError(f"unsupported date format: {date_format!r}")


def parse_date_strict(text: str, date_format: str = EXPORT_DATE_FORMAT) -> Column:
    """Parse `text` as a date, returning null unless it is valid and matches `date_format` exactly.

    Does not trim input or infer formats, and ignores the session time zone and parser policy.
    """
    check_date_format(date_format)
    pattern = "".join(
        "[0-9]" if symbol.isalpha() else f"[{symbol}]" for symbol in date_format
    )
    year, month, day = (
        f"substring({text}, {date_format.index(part) + 1}, {len(part)})"
        for part in _DATE_PARTS
    )
    return expr(
        rf"CASE WHEN {text} RLIKE r'\A{pattern}\z' AND {year} != '0000' "
        f"THEN try_cast(concat({year}, '-', {month}, '-', {day}) AS date) END"
    )


def format_export_date(date_col: str) -> Column:
    """Format a date in the export format, dd/MM/yyyy."""
    return expr(f"array_join(reverse(split(string({date_col}), '-')), '/')")


def time_index(date_col: str) -> Column:
    """Return year * 12 + month for `date_col`, so consecutive months differ by one."""
    return expr(f"year({date_col}) * 12 + month({date_col})")


def format_period(index: str = "time_index") -> Column:
    """Format a time index as a yyyy-MM label."""
    return expr(
        f"format_string('%04d-%02d', ({index} - 1) div 12, pmod({index} - 1, 12) + 1)"
    )
