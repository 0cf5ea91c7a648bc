r"""Column expressions for the headerless, single-quoted CSV dialect of converted dumps.

A field that starts with a single quote ends at the next unescaped single quote followed by a comma
or the end of the line. Inside it, `\'` is a single quote, `\\` is a backslash, and `\n` and `\r`
are line breaks; other quotes and backslashes are literal. Spark's CSV reader does not support this
dialect and silently accepts unclosed quotes, so records are read as text and parsed here.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_QUOTED_FIELD_PATTERN = r"'(?:[^'\\]++|\\['\\]?+|'(?!,|\z))++'"
_UNQUOTED_FIELD_PATTERN = r"[^',][^,]*+"
_NEXT_FIELD_PATTERN = rf"\G({_QUOTED_FIELD_PATTERN}|{_UNQUOTED_FIELD_PATTERN})(?:,|\z)"

# Line breaks are escaped to keep each record on one line, so that files stay splittable.
_LINE_BREAK_ESCAPES = {"\n": r"\n", "\r": r"\r"}


def extract_leading_fields(record: Column) -> Column:
    """Extract fields without unquoting, stopping at the first empty field or unclosed quote."""
    return F.regexp_extract_all(record, F.lit(_NEXT_FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """Unquote and unescape a field. This is the exact inverse of `quote`."""
    content = field
    for character, escape in _LINE_BREAK_ESCAPES.items():
        escape_pattern = rf"(?<!\\)((?:\\\\)*+)\{escape}"
        content = F.regexp_replace(content, escape_pattern, f"$1{character}")
    value = F.regexp_replace(content, r"\A'|\\(['\\])|'\z", "$1")
    return (
        F.when(~field.startswith("'"), field)
        .when(field.contains("\\"), value)
        .otherwise(F.substring(field, 2, F.length(field) - 2))
    )


def quote(value: Column) -> Column:
    """Escape and quote a value, preserving nulls."""
    for character, escape in {"\\": "\\\\", "'": "\\'", **_LINE_BREAK_ESCAPES}.items():
        value = F.replace(value, F.lit(character), F.lit(escape))
    return F.concat(F.lit("'"), value, F.lit("'"))


def format_record(*values: Column) -> Column:
    """Format the values as a CSV record, skipping nulls."""
    return F.concat_ws(",", *[quote(value) for value in values])
