"""CSV exports loaded as they arrive: odd text, columns in any order, restarts and broken files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException

from starmart.sources.raw import RawTables
from starmart.streaming import import_report, imported_table, stream_csv_import

from tests.conftest import assert_same_rows, rows_of

# Made-up reviews with line breaks, quotes, commas, padding and missing tokens.
FIRST = '''review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp
r1,o1,5,," two
lines, ""quoted"" ",2018-01-02 00:00:00,2018-01-03 10:11:12
r2,o2,1,NaN,"",2018-01-02 00:00:00,
'''
# The same columns in another order, with one more, and a byte order mark.
SECOND = '''﻿order_id,review_id,extra,review_answer_timestamp,review_creation_date,review_comment_message,review_comment_title,review_score
o3,r3,x,,2018-02-01T00:00:00,"é ☕",  padded  ,3
o3,r3,x,,2018-02-01T00:00:00,"é ☕",  padded  ,3
'''
DAY = dt.datetime(2018, 1, 2)
WANT = [
    ("r1", "o1", 5, None, ' two\nlines, "quoted" ', DAY, dt.datetime(2018, 1, 3, 10, 11, 12)),
    ("r2", "o2", 1, None, None, DAY, None),
    ("r3", "o3", 3, "  padded  ", "é ☕", dt.datetime(2018, 2, 1), None),
    ("r3", "o3", 3, "  padded  ", "é ☕", dt.datetime(2018, 2, 1), None),
]


def test_files_are_loaded_once_over_restarts(spark, tmp_path):
    landing, table = tmp_path / "in", str(tmp_path / "table")
    landing.mkdir()

    def load():
        stream_csv_import(spark, str(landing), "order_reviews", table, str(tmp_path / "progress"), 1)

    (landing / "a.csv").write_text(FIRST, encoding="utf-8")
    load()
    load()
    (landing / "b.csv").write_text(SECOND, encoding="utf-8")
    (landing / "empty.csv").write_text("")
    load()
    found = imported_table(spark, "order_reviews", table)
    assert_same_rows(rows_of(found), WANT)
    assert rows_of(import_report({"order_reviews": found})) == [("order_reviews", 4, 6)]


@pytest.mark.parametrize(
    "text, told",
    [
        (FIRST.replace("review_score", "score", 1), "lacks column review_score"),
        (FIRST + "r4,o4\n", "MALFORMED"),
        (FIRST + "r4,o4,many,,,2018-01-02 00:00:00,\n", "CAST_INVALID_INPUT"),
    ],
)
def test_broken_files_stop_the_import_until_they_are_mended(spark, tmp_path, text, told):
    landing, table, progress = tmp_path / "in", str(tmp_path / "table"), str(tmp_path / "progress")
    landing.mkdir()
    (landing / "a.csv").write_text(text, encoding="utf-8")
    with pytest.raises(StreamingQueryException, match=told):
        stream_csv_import(spark, str(landing), "order_reviews", table, progress)
    (landing / "a.csv").write_text(FIRST, encoding="utf-8")
    stream_csv_import(spark, str(landing), "order_reviews", table, progress)
    assert_same_rows(rows_of(imported_table(spark, "order_reviews", table)), WANT[:2])


def test_reviews_with_line_breaks_are_read_from_csv(spark, tmp_path):
    (tmp_path / "order_reviews.csv").write_text(FIRST, encoding="utf-8")
    reviews = RawTables(spark, str(tmp_path), fmt="csv").reviews.collect()
    assert [r["review_id"] for r in reviews] == ["r1", "r2"]
    assert reviews[0]["review_comment_message"].startswith(" two\nlines")
