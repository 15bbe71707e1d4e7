"""Strict parsing of individual CSV lines.

Spark's built-in CSV reader is permissive: it accepts stray quotes, signs, exponents and partial
dates. Quarantining such lines requires the exact formats defined here. All unbounded quantifiers are
possessive, so a line of any length is matched in linear time and constant stack space.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType

_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'

# Accepted format for each data type. The only bigint columns are ids, which are unsigned.
_TYPE_PATTERNS = {
    "bigint": r"[0-9]{1,18}",
    "int": r"-?[0-9]{1,10}",
    "timestamp_ntz": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}",
}


def split_line(line: Column, field_count: int) -> Column:
    """Split a line into fields, keeping quotes. Return null for invalid quoting or a wrong field count."""
    is_well_formed = line.rlike(
        rf"\A(?:{_FIELD_PATTERN})(?:,(?:{_FIELD_PATTERN})){{{field_count - 1}}}\z"
    )
    quote_aware_split = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(
        is_well_formed,
        F.when(line.contains('"'), quote_aware_split).otherwise(F.split(line, ",")),
    )


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a well-formed field. Empty fields, quoted or not, become null."""
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(F.when(field.startswith('"'), unquoted).otherwise(field), F.lit(""))


def cast_field(text: Column, data_type: DataType) -> Column:
    """Cast text to `data_type`, returning null if it doesn't match that type's format."""
    if isinstance(data_type, StringType):
        return text
    if isinstance(data_type, DecimalType):
        pattern = rf"-?[0-9]{{1,{data_type.precision - data_type.scale}}}(?:\.[0-9]{{1,{data_type.scale}}})?"
    else:
        pattern = _TYPE_PATTERNS[data_type.simpleString()]
    return F.when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))
