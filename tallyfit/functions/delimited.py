"""Column expressions for decoding and splitting lines of delimited text.

``from_csv`` requires a single schema and silently accepts unclosed quotes. Each input file has its
own header and malformed lines must be reported, so these expressions use regexes instead.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    decode,
    lit,
    make_valid_utf8,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)

# Field values that are treated as null.
NULL_MARKERS = ("", "NA", "NaN")

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long fields.
_QUOTED_CONTENT_PATTERN = r'[^"]*+(?:""[^"]*+)*+'


def decode_line(line_bytes: Column, encoding: str = "UTF-8") -> Column:
    """Decode a line and strip its trailing CR. Invalid UTF-8 becomes the replacement character."""
    text = (
        make_valid_utf8(line_bytes.cast("string"))
        if encoding == "UTF-8"
        else decode(line_bytes, encoding)
    )
    return regexp_replace(text, r"\r\z", "")


def strip_byte_order_mark(text: Column) -> Column:
    """Remove a leading byte-order mark (BOM)."""
    return regexp_replace(text, r"\A\x{FEFF}", "")


def split_raw_fields(line: Column, separator: str) -> Column:
    """Split a line into fields, preserving quotes. A field with an unclosed quote consumes the rest of the line."""
    escaped_sep = re.escape(separator)
    field_pattern = (
        rf'{escaped_sep}((?:"{_QUOTED_CONTENT_PATTERN}"?+)?+[^{escaped_sep}]*+)'
    )
    raw_fields = regexp_extract_all(concat(lit(separator), line), lit(field_pattern))
    return when(line.contains('"'), raw_fields).otherwise(split(line, escaped_sep))


def has_unclosed_quote(raw_field: Column) -> Column:
    """Check whether a raw field starts with a quote that is never closed. Returns false for null."""
    return coalesce(raw_field.rlike(rf'\A"{_QUOTED_CONTENT_PATTERN}\z'), lit(False))


def unquote(raw_field: Column) -> Column:
    """Unquote and unescape a field if it starts with a quote. Text after the closing quote is preserved."""
    pattern = rf'(?s)\A"({_QUOTED_CONTENT_PATTERN})"?+(.*+)'
    unescaped = replace(regexp_extract(raw_field, pattern, 1), lit('""'), lit('"'))
    unquoted = concat(unescaped, regexp_extract(raw_field, pattern, 2))
    return when(raw_field.startswith('"'), unquoted).otherwise(raw_field)


def null_if_missing(text: Column) -> Column:
    """Replace values in ``NULL_MARKERS`` with null."""
    return when(~text.isin(*NULL_MARKERS), text)
