"""Numeric parsing and score arithmetic. Unparseable input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, replace, try_divide, when

from reelfold.functions import ColumnOrName
from reelfold.functions.text import regexp_extract_or_null

_WHITESPACE_CHAR = r"\p{IsWhite_Space}"
_WORD_CHAR = r"[\p{L}\p{Nd}_]"

PADDED_INTEGER_PATTERN = rf"\A{_WHITESPACE_CHAR}*+([+-]?[0-9]++){_WHITESPACE_CHAR}*+\z"
INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Rank, amount and year formats used in box-office charts.
LEADING_RANK_PATTERN = rf"\A([0-9]++)(?!{_WORD_CHAR})"
DOLLAR_AMOUNT_PATTERN = rf"\${_WHITESPACE_CHAR}*+([0-9,]++)"
STANDALONE_YEAR_PATTERN = rf"(?<!{_WORD_CHAR})((?:19|20)[0-9]{{2}})(?!{_WORD_CHAR})"


def lenient_integer(text: ColumnOrName, kind: str = "int") -> Column:
    """Parse an integer as `kind`, allowing a sign and surrounding whitespace; null on overflow."""
    return regexp_extract_or_null(text, PADDED_INTEGER_PATTERN).try_cast(kind)


def plain_integer(text: Column) -> Column:
    """Parse a 64-bit integer, rejecting any surrounding characters."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def plain_decimal(text: Column) -> Column:
    """Parse a decimal with no surrounding characters. Unlike a cast, reject "NaN" and "4d"."""
    return when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def leading_rank(text: ColumnOrName) -> Column:
    """Extract the rank at the start of a cell: "3." and "4 a" match, "3rd" does not."""
    return regexp_extract_or_null(text, LEADING_RANK_PATTERN).try_cast("int")


def dollar_amount(text: ColumnOrName) -> Column:
    """Extract the first amount after a dollar sign, in whole dollars."""
    return replace(
        regexp_extract_or_null(text, DOLLAR_AMOUNT_PATTERN), lit(",")
    ).try_cast("bigint")


def standalone_year(text: ColumnOrName) -> Column:
    """Extract the first 19xx or 20xx that isn't part of a longer word or number."""
    return regexp_extract_or_null(text, STANDALONE_YEAR_PATTERN).try_cast("int")


def sum_or_zero(values: ColumnOrName) -> Column:
    """Sum `values`, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(values), lit(0))


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Compute the mean of `value_col` weighted by `weight_col`; null if the weights sum to zero.

    Rows with a null value still contribute their weight to the denominator.
    """
    return try_divide(F.sum(col(value_col) * col(weight_col)), F.sum(weight_col))


def to_ten_point_scale(stars: Column) -> Column:
    """Convert a five-star rating to a ten-point scale for display alongside the external score."""
    return stars * 2


def percent(part: Column, total: Column) -> Column:
    """Compute a percentage rounded half up to two decimals; null if `total` is 0."""
    return F.round(try_divide(part * 100.0, total), 2)


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp `value` to the given bounds, preserving nulls."""
    return when(value < low, low).when(value > high, high).otherwise(value)


def round_for_ranking(mean: ColumnOrName) -> Column:
    """Round a mean to nine decimals so floating-point summation order can't affect rankings."""
    return F.round(mean, 9)
