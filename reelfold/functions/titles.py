"""Parse and normalize film titles, genres and external identifiers."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    concat,
    forall,
    length,
    lit,
    regexp_replace,
    repeat,
    rtrim,
    split,
    substring_index,
    translate,
)

from reelfold.functions import ColumnOrName
from reelfold.functions.text import regexp_extract_or_null

# Catalog formats: the placeholder genre and a title's parenthesized year suffix. Year extraction
# allows trailing whitespace, but the suffix is stripped from a join key only at the very end.
NO_GENRES = "(no genres listed)"
TITLE_YEAR_PATTERN = r"\(([0-9]{4})\)\s*\z"
KEY_YEAR_SUFFIX_PATTERN = r" \([0-9]{4}\)\z"

# Formats of valid external title ids and knowledge-base item ids.
TITLE_ID_PATTERN = r"\Att[0-9]{7,9}\z"
ITEM_ID_PATTERN = r"\AQ[0-9]+\z"

# Footnote marks that charts append to a title.
FOOTNOTE_MARKS = " †‡*"

# All characters whose lowercase form contains an ASCII letter: A to Z, the dotted capital I and the
# Kelvin sign. Mapping only these avoids Unicode case tables and is locale-independent.
_UPPERCASE_CHARS = (
    ascii_uppercase + "\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}\N{KELVIN SIGN}"
)
_LOWERCASE_CHARS = ascii_lowercase + "ik"


def canonical_id(digits: ColumnOrName, prefix: str = "tt", width: int = 7) -> Column:
    """Zero-pad `digits` to `width` without truncating and prepend `prefix`, preserving nulls."""
    padding = repeat(lit("0"), width - length(digits))
    return concat(lit(prefix), padding, digits)


def item_id(uri: ColumnOrName) -> Column:
    """Extract the last path segment of an item's URI."""
    return substring_index(uri, "/", -1)


def all_match(values: ColumnOrName, pattern: str) -> Column:
    """Check whether every array element is non-null and matches `pattern`."""
    return forall(values, lambda value: value.rlike(pattern).eqNullSafe(True))


def title_year(title: ColumnOrName) -> Column:
    """Extract the parenthesized year at the end of a catalog title, or null if there is none."""
    return regexp_extract_or_null(title, TITLE_YEAR_PATTERN).try_cast("int")


def title_key(title: ColumnOrName) -> Column:
    """Normalize a title to a lowercase join key of a-z and 0-9. Accented letters are dropped."""
    return regexp_replace(
        translate(title, _UPPERCASE_CHARS, _LOWERCASE_CHARS), "[^a-z0-9]+", ""
    )


def catalog_title_key(title: ColumnOrName) -> Column:
    """Return the `title_key` of a catalog title without its year suffix, e.g. " (1999)"."""
    return title_key(regexp_replace(title, KEY_YEAR_SUFFIX_PATTERN, ""))


def strip_footnote_marks(title: ColumnOrName) -> Column:
    return rtrim(title, lit(FOOTNOTE_MARKS))


def genre_pieces(genres: ColumnOrName) -> Column:
    """Split genres and drop the placeholder, keeping whitespace, duplicates and empty strings."""
    return array_remove(split(genres, r"\|"), NO_GENRES)


def distinct_genres(genres: ColumnOrName) -> Column:
    return array_distinct(genre_pieces(genres))
