"""String trimming, list splitting and rule-based labeling."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    btrim,
    get,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    trim,
    when,
)

from reelfold.functions import ColumnOrName

# The characters with the Unicode White_Space property.
WHITESPACE_CHARS = "".join(
    chr(code)
    for code in (
        *range(0x09, 0x0E),
        *(0x20, 0x85, 0xA0, 0x1680),
        *range(0x2000, 0x200B),
        *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
    )
)

# Delimiter for lists that are served as a single string.
LIST_SEPARATOR = "; "


def blank_to_null(text: ColumnOrName) -> Column:
    """Trim whitespace from `text`, returning null if the result is empty."""
    return empty_to_null(btrim(text, lit(WHITESPACE_CHARS)))


def empty_to_null(text: Column) -> Column:
    return when(text != "", text)


def regexp_extract_or_null(text: ColumnOrName, pattern: str) -> Column:
    """Extract group 1 of the first match of `pattern`, or null if there is no match.

    `regexp_extract` returns an empty string instead, and casting that costs an exception per row.
    """
    return get(regexp_extract_all(text, lit(pattern), 1), 0)


def sort_and_concat(items: ColumnOrName) -> Column:
    """Sort a string array in UTF-8 byte order and join its elements; null if the array is empty."""
    return when(size(items) > 0, array_join(sort_array(items), LIST_SEPARATOR))


def split_list(text: ColumnOrName) -> Column:
    """Split on semicolons, trimming surrounding spaces and dropping empty elements."""
    return array_remove(split(trim(text), " *; *"), "")


def first_matching_label(rules: Mapping[str, Column], otherwise: str = "ok") -> Column:
    """Return the label of the first matching rule. Null conditions are treated as false."""
    (label, condition), *remaining_rules = rules.items()
    case_expr = when(condition, label)
    for label, condition in remaining_rules:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)
