"""Strict parsing of text fields from delimited files into typed values.

Spark's built-in casts are lenient: they accept padding, exponents and partial dates. Here a field
must match the expected format for its type, or it becomes null. The functions take and return SQL
strings because a load builds these expressions for dozens of columns at once.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

# The null marker used in export files (as a SQL literal) and the accepted format for each type.
NULL_MARKER = r"r'\N'"
INTEGER_PATTERN = r"-?[0-9]+"
NUMBER_PATTERN = r"-?[0-9]+(\.[0-9]+)?"
DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIMESTAMP_PATTERN = DATE_PATTERN + r" [0-9]{2}:[0-9]{2}:[0-9]{2}"


def parse_field_sql(field: str, data_type: DataType) -> str:
    """Return SQL that parses a text field, yielding null if missing, malformed or out of range."""
    match data_type:
        case StringType():
            return f"if({field} = {NULL_MARKER}, NULL, {field})"
        case IntegralType():
            return _cast_if_matches(field, INTEGER_PATTERN, data_type)
        case DecimalType():
            return _cast_if_matches(field, NUMBER_PATTERN, data_type)
        case DoubleType():
            number_sql = _cast_if_matches(field, NUMBER_PATTERN, data_type)
            return f"if(abs({number_sql}) < double('inf'), {number_sql}, NULL)"
        case DateType():
            return _cast_if_matches(field, DATE_PATTERN, data_type)
        case TimestampNTZType():
            return _cast_if_matches(field, TIMESTAMP_PATTERN, data_type)
    raise TypeError(f"delimited files cannot hold {data_type.simpleString()} values")


def is_invalid_field_sql(field: str, data_type: DataType) -> str:
    """Return a SQL predicate for unparseable fields, excluding empty strings and null markers."""
    return f"({field} NOT IN ('', {NULL_MARKER}) AND {parse_field_sql(field, data_type)} IS NULL)"


def _cast_if_matches(field: str, pattern: str, data_type: DataType) -> str:
    validated_sql = rf"if({field} RLIKE r'\A{pattern}\z', {field}, NULL)"
    return f"try_cast({validated_sql} AS {data_type.simpleString()})"
