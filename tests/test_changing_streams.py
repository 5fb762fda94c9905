"""Streamed results that late reviews change: any order of arrival and a restart end in the same results."""

from __future__ import annotations

import pytest

from shoplens.sources.tables import REVIEWS_SCHEMA
from shoplens.streaming import changes
from shoplens.streaming.reviews import review_stream
from table_checks import assert_rows_match, duck, spark_rows

JOBS = {
    "sessions": (changes.start_reviewer_sessions, changes.reviewer_sessions_table, changes.REVIEWER_SESSIONS_SQL),
    "alerts": (changes.start_rating_drop_alerts, changes.rating_drop_alerts_table, changes.RATING_DROP_ALERTS_SQL),
}


@pytest.mark.parametrize("name", JOBS)
def test_arrival_order_and_restarts_change_nothing(spark, odd, tmp_path, name):
    start, table, sql = JOBS[name]
    source, out, checkpoint = (str(tmp_path / x) for x in ("in", "out", "checkpoint"))
    rows = spark.read.schema(REVIEWS_SCHEMA).parquet(f"{odd}/reviews.parquet")
    parts = rows.randomSplit([1.0] * 3, seed=5)  # each part holds reviews of all times
    for part in parts:
        part.repartition(2).write.mode("append").parquet(source)
        start(review_stream(spark, source, max_files_per_trigger=1), out, checkpoint).awaitTermination()
    assert spark.read.parquet(f"{out}/results").select("batch").distinct().count() == 6
    assert_rows_match(spark_rows(table(spark, out)), duck(sql, odd))


def _arrives(spark, tmp_path, start, rows):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    full = [(r, a, None, None, None, stars, None, time, None) for r, a, stars, time in rows]
    spark.createDataFrame(full, REVIEWS_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    start(review_stream(spark, source), out, str(tmp_path / "checkpoint")).awaitTermination()
    return out


def test_a_late_review_joins_two_sessions(spark, tmp_path):
    day = changes.DAY
    out = _arrives(spark, tmp_path, changes.start_reviewer_sessions, [("R", "A", 5.0, 0), ("R", "A", 5.0, 60 * day), ("S", None, 1.0, 5)])
    found = changes.reviewer_sessions_table(spark, out)
    assert sorted(map(tuple, found.collect())) == [("R", 0, 0, 1, 1), ("R", 60 * day, 60 * day, 1, 1), ("S", 5, 5, 1, 0)]
    _arrives(spark, tmp_path, changes.start_reviewer_sessions, [("R", "B", 5.0, 30 * day)])
    found = changes.reviewer_sessions_table(spark, out)
    assert sorted(map(tuple, found.collect())) == [("R", 0, 60 * day, 3, 2), ("S", 5, 5, 1, 0)]


def test_late_reviews_withdraw_an_alert(spark, tmp_path):
    month = 31 * changes.DAY
    out = _arrives(spark, tmp_path, changes.start_rating_drop_alerts,
                   [("R", "A", 5.0, 0)] * 10 + [("R", "A", 4.5, month)] * 10 + [("R", "B", 5.0, 0)] * 10 + [("R", "B", 1.0, month)] * 10)
    assert sorted(r.asin for r in changes.rating_drop_alerts_table(spark, out).collect()) == ["A", "B"]
    _arrives(spark, tmp_path, changes.start_rating_drop_alerts, [("R", "A", 5.0, month + 5)])
    assert [r.asin for r in changes.rating_drop_alerts_table(spark, out).collect()] == ["B"]
    assert changes.rating_drop_alerts_table(spark, str(tmp_path / "none")).count() == 0
