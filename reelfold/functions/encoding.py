"""Decode bytes that mix UTF-8 and Windows-1252, even within one line."""

from codecs import BOM_UTF8

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    decode,
    encode,
    is_valid_utf8,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    substr,
    substring,
    transform,
    translate,
    when,
)

# Latin-1 maps each byte to one character, which lets a regular expression match raw bytes.
_SINGLE_BYTE_CHARSET = "ISO-8859-1"

# The well-formed UTF-8 byte sequences of RFC 3629, section 4.
_UTF8_SEQUENCE_PATTERNS = (
    r"[\x00-\x7F]++",
    r"[\xC2-\xDF][\x80-\xBF]",
    r"\xE0[\xA0-\xBF][\x80-\xBF]",
    r"[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}",
    r"\xED[\x80-\x9F][\x80-\xBF]",
    r"\xF0[\x90-\xBF][\x80-\xBF]{2}",
    r"[\xF1-\xF3][\x80-\xBF]{3}",
    r"\xF4[\x80-\x8F][\x80-\xBF]{2}",
)
_VALID_UTF8_PATTERN = f"(?:{'|'.join(_UTF8_SEQUENCE_PATTERNS)})++"

# Windows-1252 differs from Latin-1 only in these bytes; five of them are undefined.
_C1_BYTES = bytes(range(0x80, 0xA0))
_C1_LATIN1_CHARS = _C1_BYTES.decode("latin-1")
_C1_CP1252_CHARS = _C1_BYTES.decode("cp1252", "replace")


def has_bom(content: Column) -> Column:
    return substring(content, 1, len(BOM_UTF8)) == lit(BOM_UTF8)


def count_invalid_utf8_bytes(content: Column) -> Column:
    """Count the bytes that are not part of a valid UTF-8 sequence."""
    invalid = regexp_replace(
        decode(content, _SINGLE_BYTE_CHARSET), _VALID_UTF8_PATTERN, ""
    )
    return length(invalid).cast("bigint")


def repaired_text(content: Column) -> Column:
    """Decode `content` as UTF-8, using Windows-1252 for invalid bytes, and strip a leading BOM."""

    def decode_segment(segment: Column) -> Column:
        as_utf8 = encode(segment, _SINGLE_BYTE_CHARSET).cast("string")
        as_cp1252 = translate(segment, _C1_LATIN1_CHARS, _C1_CP1252_CHARS)
        return when(is_valid_utf8(as_utf8), as_utf8).otherwise(as_cp1252)

    body = substr(content, when(has_bom(content), len(BOM_UTF8) + 1).otherwise(1))
    raw_text = body.cast("string")
    segments = regexp_extract_all(
        decode(body, _SINGLE_BYTE_CHARSET),
        lit(rf"{_VALID_UTF8_PATTERN}|[\x80-\xFF]"),
        0,
    )
    return when(is_valid_utf8(raw_text), raw_text).otherwise(
        array_join(transform(segments, decode_segment), "")
    )
