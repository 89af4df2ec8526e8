"""Column expressions for parsing the fields of a raw CSV line.

Spark's CSV reader silently repairs malformed quoting and assumes all files share one header. Here,
each delivered file has its own header, and malformed lines must be rejected with a reason.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, replace, when

# Field values treated as null.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Accepted number format for each target data type.
NUMBER_PATTERNS = {
    "int": "-?[0-9]+",
    "bigint": "-?[0-9]+",
    "decimal(10,2)": "-?[0-9]+(?:[.][0-9]{1,2})?",
    "double": "-?[0-9]+(?:[.][0-9]+)?",
}

# Possessive quantifiers keep matching linear and avoid stack overflows on lines of any length.
_UNQUOTED_FIELD = '[^,"]*+'
_QUOTED_CONTENT = '(?:[^"]++|"")*+'
_FIELD = f'(?:"{_QUOTED_CONTENT}"|{_UNQUOTED_FIELD})'
_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"
_NEXT_FIELD = f',"?+((?<="){_QUOTED_CONTENT}|{_UNQUOTED_FIELD})"?+'


def split_fields(line: str) -> Column:
    """Split a line into fields without enclosing quotes, or return null if quoting is malformed.

    Embedded quotes remain escaped; call `unescape` on the fields you need.
    """
    return expr(f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')
                 WHEN {line} RLIKE r'{_LINE}'
                 THEN regexp_extract_all(concat(',', {line}), r'{_NEXT_FIELD}') END""")


def unescape(field: Column) -> Column:
    """Unescape doubled quotes in a field returned by `split_fields`."""
    return replace(field, lit('""'), lit('"'))


def field_value(field: Column) -> Column:
    """Return the unescaped value of a field from `split_fields`, or null for a null marker."""
    return when(~field.isin(*NULL_MARKERS), unescape(field))


def matches_number_pattern(text: str, data_type: str) -> Column:
    """Check whether `text` matches the number format for `data_type`, ignoring its range."""
    return expr(rf"{text} RLIKE r'\A{NUMBER_PATTERNS[data_type]}\z'")


def parse_number_strict(text: str, data_type: str) -> Column:
    """Parse `text` as `data_type`, returning null if it is malformed or out of range."""
    number = f"try_cast({text} AS {data_type})"
    if data_type == "double":
        number = f"if(octet_length({text}) < 300 OR abs({number}) < double('inf'), {number}, NULL)"
    return when(matches_number_pattern(text, data_type), expr(number))


def format_plain_decimal(number: str) -> Column:
    """Format a double with the same digits Spark prints, but without scientific notation."""
    text = f"string({number})"
    sign = f"if({number} < 0, '-', '')"
    digits = (
        f"trim(TRAILING '0' FROM translate(substring_index({text}, 'E', 1), '-.', ''))"
    )
    point_position = f"(try_cast(substring_index({text}, 'E', -1) AS int) + 1)"
    fraction = f"coalesce(nullif(substring({digits}, {point_position} + 1), ''), '0')"
    return expr(
        f"""CASE WHEN NOT contains({text}, 'E') THEN {text}
                 WHEN abs({number}) < 1
                 THEN concat({sign}, '0.', repeat('0', -{point_position}), {digits})
                 ELSE concat({sign}, rpad({digits}, {point_position}, '0'), '.', {fraction}) END"""
    )
