"""Column expressions for parsing individual CSV records (RFC 4180).

``from_csv`` requires one schema for all rows and silently repairs invalid quoting. It is not used
here because field counts vary between export files and malformed records must be rejected.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_TEXT_PATTERN}"|[^",\r\n]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


def split_record(line: Column) -> Column:
    """Split a record into unquoted fields, returning null if the line is not valid CSV."""
    is_plain = ~(line.contains('"') | line.contains("\r") | line.contains("\n"))
    fields = regexp_extract_all(concat(lit(","), line), lit(f",({_FIELD_PATTERN})"))
    unquoted = transform(fields, _unquote)
    return when(is_plain, split(line, ",")).when(line.rlike(_RECORD_PATTERN), unquoted)


def has_odd_quotes(line: Column) -> Column:
    """Check for an odd number of quotes, as in the first and last lines of a multiline record."""
    return (octet_length(line) - octet_length(replace(line, lit('"')))) % 2 == 1


def has_unclosed_quoted_field(line: Column) -> Column:
    """Check whether a record's first line ends inside a quoted field.

    A quote opens a quoted field only if it is the field's first character.
    """
    return line.rlike(
        rf'\A(?:(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_TEXT_PATTERN}\z'
    )


def can_end_record(line: Column) -> Column:
    """Check whether a continuation line closes the open quote, followed only by complete fields."""
    return line.rlike(rf'\A{_QUOTED_TEXT_PATTERN}"(?:,{_FIELD_PATTERN})*+\z')


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)
