"""Strict JSON and CSV parsing of text columns, without leaving the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field is an optional quoted section followed by anything up to a comma or line ending. All quantifiers
# are possessive, so matching takes linear time and cannot overflow the stack on long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_CSV_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'


def from_json_strict(text: Column | str, schema: str) -> Column:
    """Parse ``text`` with ``schema``, returning null unless it is exactly one valid JSON object.

    A field with a mismatched type becomes null without affecting other fields. ``from_json`` alone
    would also ignore malformed syntax inside a requested field and trailing content. To catch these,
    the text is first parsed in a JSON array followed by a sentinel, and is accepted only if the
    sentinel is the second and last element. The sentinel holds the text's hash, so the text cannot
    forge it.
    """
    options = {"allowSingleQuotes": "false"}
    digest = F.md5(text)
    wrapped_json = F.concat(F.lit("["), text, F.lit(',{"end":"'), digest, F.lit('"}]'))
    items = F.from_json(wrapped_json, "ARRAY<STRUCT<`end`: STRING>>", options)
    return F.when(
        F.slice(items["end"], 2, 2) == F.array(digest),
        F.from_json(text, schema, options),
    )


def split_csv_records(text: Column | str) -> Column:
    """Split CSV text into records, skipping blank lines. Quoted fields may span multiple lines."""
    records = F.regexp_extract_all(
        text, F.lit(rf"\G({_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+)(?:\r?\n|\z)")
    )
    return F.array_remove(records, "")


def csv_cells(record: Column) -> Column:
    """Split a CSV record into unquoted fields."""

    def unquote(field: Column) -> Column:
        quoted_content, suffix = (
            F.regexp_extract(field, rf'(?s)^"({_QUOTED_CONTENT_PATTERN})"?(.*)', group)
            for group in (1, 2)
        )
        unquoted = F.concat(F.replace(quoted_content, F.lit('""'), F.lit('"')), suffix)
        return F.when(field.startswith('"'), unquoted).otherwise(field)

    return F.transform(
        F.regexp_extract_all(
            F.concat(F.lit(","), record), F.lit(rf"\G,({_CSV_FIELD_PATTERN})")
        ),
        unquote,
    )
