import codecs
import random
from datetime import UTC, date, datetime

import pytest
from pyspark.sql.functions import col, lit

from reelfold.functions import encoding, numbers, text, times, titles
from reelfold.session import settings
from tests.support import arrow_to_rows, make_df

# 02:30 on this date falls in the daylight saving time gap of the test session's time zone.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 123456, tzinfo=UTC)

CASES = [
    (
        titles.canonical_id,
        "string",
        {"42": "tt0000042", "12345678": "tt12345678", "": "tt0000000"},
    ),
    (
        titles.title_year,
        "string",
        {"Tide (1999) \n": 1999, "Tide (1999-2001)": None, "(0042)": 42},
    ),
    (
        titles.title_key,
        "string",
        {"Amélie (2)": "amlie2", "クロ": "", "İ\N{KELVIN SIGN}": "ik"},
    ),
    (
        titles.catalog_title_key,
        "string",
        {
            "Tide! (1999)": "tide",
            "Tide (1999) ": "tide1999",
            "Tide (1999)\n": "tide1999",
        },
    ),
    (
        titles.strip_footnote_marks,
        "string",
        {"Tide † *": "Tide", "*Tide[a]\t": "*Tide[a]\t"},
    ),
    (
        titles.item_id,
        "string",
        {"http://x/entity/Q1": "Q1", "Q2": "Q2", "http://x/": ""},
    ),
    (
        titles.genre_pieces,
        "string",
        {"A|A| B|": ["A", "A", " B", ""], "(no genres listed)": []},
    ),
    (titles.distinct_genres, "string", {"A|A|a": ["A", "a"]}),
    (text.blank_to_null, "string", {"\xa0\ta b\r\n": "a b", "\N{EM SPACE} ": None}),
    (text.split_list, "string", {" A ;B; ;\tC": ["A", "B", "\tC"], " ; ": []}),
    (
        numbers.lenient_integer,
        "string",
        {" +7\t": 7, "12.5": None, "2147483648": None, "": None},
    ),
    (
        numbers.plain_integer,
        "string",
        {"-7": -7, "1,204": None, "7.0": None, "9" * 19: None},
    ),
    (numbers.plain_decimal, "string", {"7.5": 7.5, ".5": 0.5, "4d": None, "NaN": None}),
    (
        numbers.leading_rank,
        "string",
        {"3.": 3, "14 a": 14, "14a": None, "1_": None, "#1": None},
    ),
    (
        numbers.dollar_amount,
        "string",
        {"T$\xa02,500,000,000 $1": 2_500_000_000, "$,": None},
    ),
    (
        numbers.standalone_year,
        "string",
        {"2009[a]": 2009, "é1999 May 2001": 2001, "21000": None},
    ),
    (times.utc_year, "bigint", {946684799: 1999, 946684800: 2000, 2**62: None}),
    (
        times.utc_month,
        "bigint",
        {951868800: date(2000, 3, 1), 951868799: date(2000, 2, 1)},
    ),
    (
        times.instant,
        "bigint",
        {60: datetime(1970, 1, 1, 0, 1, tzinfo=UTC), 2**62: None},
    ),
    (
        times.utc_clock,
        "timestamp",
        {DST_GAP_TIMESTAMP: DST_GAP_TIMESTAMP.replace(tzinfo=None)},
    ),
    (
        times.utc_text,
        "timestamp",
        {DST_GAP_TIMESTAMP: "2024-03-10T02:30:00.123456+00:00"},
    ),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "function, kind, expected", CASES, ids=[c[0].__name__ for c in CASES]
)
def test_column_functions(spark, ansi, function, kind, expected):
    expected = {**expected, None: None}
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        input_df = make_df(spark, f"value {kind}", [(value,) for value in expected])
        result_df = input_df.select("value", function(col("value")))
        assert dict(arrow_to_rows(result_df.toArrow())) == expected


def test_weighted_mean_includes_weights_of_null_values_in_denominator(spark):
    data = [(5.0, 1), (3.0, 3), (None, 4), (9.0, None)]
    scores = make_df(spark, "score double, votes bigint", data)
    mean = numbers.weighted_mean("score", "votes")
    assert scores.agg(mean).first()[0] == 14 / 8
    assert scores.withColumn("votes", lit(0)).agg(mean).first()[0] is None


def test_percent_rounds_half_up(spark):
    shares = make_df(
        spark, "part bigint, whole bigint", [(1, 800), (201, 20000), (1, 0)]
    )
    actual = shares.select(numbers.percent(col("part"), col("whole"))).collect()
    assert [row[0] for row in actual] == [0.13, 1.01, None]


def test_encoding_repair_matches_python_codecs(spark):
    # Synthetic test data with deliberately invalid UTF-8 sequences.
    alphabet = [b"a", b"\r\n", b"\x00", "é€😀".encode(), codecs.BOM_UTF8]
    alphabet += [b"\xed\xa0\x80", b"\xc0\x80"]
    alphabet += [
        bytes([value])
        for value in (0x80, 0x81, 0x9F, 0xA9, 0xC3, 0xE2, 0xF0, 0xF4, 0xFF)
    ]
    rng = random.Random(1)
    contents = [b"".join(rng.choices(alphabet, k=rng.randrange(8))) for _ in range(500)]
    contents.append("aé".encode() * 200_000 + b"\xe9")

    invalid_byte_offsets = []

    def decode_as_cp1252(error):
        invalid_byte_offsets.append(error.start)
        return (
            error.object[error.start :][:1].decode("cp1252", "replace"),
            error.start + 1,
        )

    codecs.register_error("as_windows", decode_as_cp1252)
    content = col("content")
    repaired_df = make_df(
        spark, "content binary", [(value,) for value in contents]
    ).select(
        content,
        encoding.repaired_text(content),
        encoding.count_invalid_utf8_bytes(content),
    )
    for original, decoded, count in repaired_df.collect():
        invalid_byte_offsets.clear()
        body = bytes(original).removeprefix(codecs.BOM_UTF8)
        assert decoded == body.decode("utf-8", "as_windows")
        assert count == len(invalid_byte_offsets)
