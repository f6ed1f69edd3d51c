"""Compare product names and parse them from free-text carts, rule files and CSV lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Repeated groups use possessive quantifiers, so input of any length matches in linear time and constant stack space.
_IN_SINGLE_QUOTES = r"[^'\\]*(?:\\.[^'\\]*)*+"
_IN_DOUBLE_QUOTES = r'[^"\\]*(?:\\.[^"\\]*)*+'
_QUOTED_NAME = f"""(?:'{_IN_SINGLE_QUOTES}'|"{_IN_DOUBLE_QUOTES}")"""
_NAME_LIST = f" *{_QUOTED_NAME} *(?:, *{_QUOTED_NAME} *)*+"
_NAME_SET = rf"(?s)\A *(?:frozenset\(\{{{_NAME_LIST}\}}\)|\[{_NAME_LIST}\]) *\z"
_NAME_WITHOUT_QUOTES = f"""(?s)['"]((?<='){_IN_SINGLE_QUOTES}|{_IN_DOUBLE_QUOTES})."""
_ESCAPED_CHARACTER = r"(?s)\\(.)"
_OUTER_WHITE_SPACE = r"(?U)\A\s++|(?<!\s)\s++\z"
_CSV_FIELD = r'("(?:[^"]++|"")*+"|[^,]*),'
_CSV_QUOTING = r'\A"|"(")(?!\z)|"\z'


def either_contains(left: Column, right: Column) -> Column:
    """Check whether either string is a literal substring of the other."""
    return left.contains(right) | right.contains(left)


def is_similar_name(left: Column | str, right: Column | str) -> Column:
    """Check whether either name contains the other, ignoring case, e.g. "Plum" and "Net of Small Plums"."""
    return either_contains(F.lower(left), F.lower(right))


def join_names(names: Column | str) -> Column:
    """Join a sorted name set into a display label. Names may contain commas, so the label cannot be parsed back."""
    return F.array_join(names, ", ")


def is_name_set(text: str) -> Column:
    """Check whether a column holds a ``frozenset({...})`` or ``[...]`` literal of one or more quoted names."""
    return F.col(text).rlike(_NAME_SET)


def parse_name_list(text: str) -> Column:
    """Extract the quoted names from a string, preserving order. A backslash makes the next character literal."""
    names = F.regexp_extract_all(text, F.lit(_NAME_WITHOUT_QUOTES), 1)
    unescaped = F.transform(
        names, lambda name: F.regexp_replace(name, _ESCAPED_CHARACTER, "$1")
    )
    return F.when(F.col(text).contains("\\"), unescaped).otherwise(names)


def parse_name_set(text: str) -> Column:
    """Parse a string that passes :func:`is_name_set` into sorted, distinct names, without evaluating it as code."""
    return F.sort_array(F.array_distinct(parse_name_list(text)))


def format_name_list(names: Column | str) -> Column:
    """Format names as ``['a', 'b']``. Inverse of :func:`parse_name_list`."""

    def quote(name: Column) -> Column:
        for char in ("\\", "'"):
            name = F.replace(name, F.lit(char), F.lit("\\" + char))
        return F.concat(F.lit("'"), name, F.lit("'"))

    return F.concat(
        F.lit("["), F.array_join(F.transform(names, quote), ", "), F.lit("]")
    )


def split_terms(text: Column | str) -> Column:
    """Split a free-text cart on commas, trim Unicode whitespace and drop empty terms."""
    trimmed = F.transform(
        F.split(text, ","), lambda term: F.regexp_replace(term, _OUTER_WHITE_SPACE, "")
    )
    return F.array_remove(trimmed, "")


def split_csv_line(line_col: str) -> Column:
    """Split a CSV line into any number of fields. Fields may be double-quoted, with embedded quotes doubled."""

    def unquote(field: Column) -> Column:
        return F.when(
            field.like('"%"'), F.regexp_replace(field, _CSV_QUOTING, "$1")
        ).otherwise(field)

    fields = F.regexp_extract_all(F.concat(line_col, F.lit(",")), F.lit(_CSV_FIELD), 1)
    return F.when(
        F.col(line_col).contains('"'), F.transform(fields, unquote)
    ).otherwise(F.split(line_col, ","))
