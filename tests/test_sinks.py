import csv
import json
from pathlib import Path

import pytest
from pyspark.sql.functions import expr, spark_partition_id

from reelfold.errors import MissingInput
from reelfold.session import settings
from reelfold.sinks import delimited, reports
from tests.support import assert_same_rows, make_timestamp, make_df, rows

# Synthetic strings covering CSV edge cases such as nulls, quoting, escaping and line breaks.
TEXTS = [
    None,
    "",
    " ",
    " a ",
    '"',
    '""',
    '"a" b',
    "a,b",
    "\\",
    'a\\"',
    "\\N",
    "#x",
    "é😀",
]
TEXTS += ["a\nb", "a\r\nb", "a\rb", "\r", "\t", '\0"\0']


def list_part_files(directory) -> list[Path]:
    return sorted(Path(directory).glob("*.csv"))


def test_bulk_csv_round_trips_all_values(spark, tmp_path):
    data = [
        (text, 0.1 * n, make_timestamp(10, 7), text) for n, text in enumerate(TEXTS)
    ] + [(None,) * 4]
    df = make_df(
        spark, "first string, number double, moment timestamp, last string", data
    )
    assert_same_rows(delimited.write_bulk_csv(df, str(tmp_path)), data)


def test_bulk_csv_uses_loader_format_and_overwrites_part_files(spark, tmp_path):
    schema = "a string, b string, c string, d int, e timestamp"
    for _ in range(2):
        df = make_df(spark, schema, [(None, "", ' "\\', 1, make_timestamp(10))])
        delimited.write_bulk_csv(df, str(tmp_path))
    text = "".join(path.read_text() for path in list_part_files(tmp_path))
    assert text == ',""," ""\\",1,2024-03-10T00:00:00.000000+00:00\n'
    columns = json.loads((tmp_path / delimited.COLUMNS_FILE).read_text())
    assert [column["type"] for column in columns] == [
        *["text"] * 3,
        "integer",
        "timestamp",
    ]


def test_bulk_csv_limits_rows_per_part_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(delimited, "PART_ROWS", 10, raising=False)
    data = list(enumerate(TEXTS * 5))
    df = make_df(spark, "position int, text string", data).coalesce(1)
    stored_df = delimited.write_bulk_csv(df, str(tmp_path))
    assert max(rows(stored_df.groupBy("_metadata.file_name").count(), "count")) == (10,)
    assert len(set(rows(stored_df.select(spark_partition_id())))) > 1
    assert_same_rows(stored_df, data)


def test_ordered_csv_preserves_order_across_part_files(spark, tmp_path):
    texts = [text for text in TEXTS if text] * 20
    df = make_df(spark, "position int, text string", enumerate(texts)).repartition(3)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        export_dir = delimited.write_ordered_csv(
            df, str(tmp_path), df.columns, ["position"]
        )
    written_texts = []
    for path in list_part_files(export_dir):
        with path.open(newline="", encoding="utf-8") as csv_file:
            header, *records = csv.reader(csv_file)
        assert header == ["position", "text"]
        written_texts += [text for _, text in records]
    assert len(list_part_files(export_dir)) > 1 and written_texts == texts
    actual = rows(delimited.read_ordered_csv(spark, str(tmp_path)), "record_no", "text")
    assert actual == list(enumerate(texts, 1))


def test_failed_export_preserves_previous_export(spark, tmp_path):
    with pytest.raises(MissingInput):
        delimited.read_ordered_csv(spark, str(tmp_path))
    delimited.write_ordered_csv(spark.range(2), str(tmp_path), ["id"], ["id"])
    failing_df = spark.range(9).withColumn(
        "text", expr("IF(id < 8, 'x', raise_error('disk full'))")
    )
    with pytest.raises(Exception, match="disk full"):
        delimited.write_ordered_csv(failing_df, str(tmp_path), ["id", "text"], ["id"])
    assert rows(delimited.read_ordered_csv(spark, str(tmp_path))) == [(1, 0), (2, 1)]


def test_dated_report_preserves_nulls_and_adds_metadata(spark, tmp_path):
    report = make_df(
        spark, "share double, moment timestamp", [(None, make_timestamp(10, 7))]
    )
    assert rows(reports.write_dated_report(report, str(tmp_path), source="a")) == rows(
        report
    )
    record = json.loads("".join(path.read_text() for path in tmp_path.glob("*.json")))
    assert record.pop("created_at_utc").endswith("+00:00")
    assert record == {
        "share": None,
        "moment": "2024-03-10T07:00:00.000000+00:00",
        "source": "a",
    }
