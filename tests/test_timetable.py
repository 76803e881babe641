"""Tests for arrivals at schedule window boundaries."""

from __future__ import annotations

from datetime import date, datetime

from feedweir import Slot, Timetable
from feedweir.operators.timetable import window_start, with_schedule_window
from tests.support import collect_rows


def windows(warehouse, timetable: Timetable, arrivals: list[tuple]) -> list[tuple]:
    df = warehouse.spark.createDataFrame(
        arrivals, "feed_name string, received_at timestamp_ntz"
    )
    return collect_rows(
        with_schedule_window(df, warehouse.registry, timetable).drop(*df.columns)
    )


def test_window_starts_at_slot_time_and_spans_local_midnight(warehouse_of):
    day = date(2024, 3, 30)
    cases = {
        ("Board", datetime(2024, 3, 30, 17, 15)): ("eod_primary", day, 0),
        ("BOARD", datetime(2024, 3, 30, 17, 14, 59, 999_999)): (
            "eod_retry",
            date(2024, 3, 29),
            83_699,
        ),
        ("Board", datetime(2024, 3, 30, 18, 30)): ("eod_retry", day, 1_800),
        ("Resultsf_IND_Ex1", datetime(2024, 3, 30, 17, 59, 59)): (
            "results_hourly_23",
            day,
            1_499,
        ),
        ("Board", None): (None, None, None),
        ("Unknown", datetime(2024, 3, 30)): (None, None, None),
    }
    assert windows(warehouse_of(), Timetable(), list(cases)) == list(cases.values())


def test_slots_follow_dst_and_groups_without_slots_get_no_window(warehouse_of):
    noon_timetable = Timetable((Slot("eod", "noon", 12, 0),), "Europe/Berlin")
    arrivals = [("Board", datetime(2024, 3, day, 11)) for day in (30, 31)] + [
        ("Company_master", datetime(2024, 3, 30))
    ]
    expected = [
        ("noon", date(2024, 3, 30), 0),
        ("noon", date(2024, 3, 31), 3_600),
        (None, None, None),
    ]
    assert windows(warehouse_of(), noon_timetable, arrivals) == expected


def test_daily_window_count_matches_distinct_slot_times(spark):
    received_at_expr = (
        "timestampadd(MINUTE, id, TIMESTAMP_NTZ '2024-03-30 18:00') AS received_at"
    )
    minutes_df = spark.range(24 * 60).selectExpr(received_at_expr)
    assert minutes_df.select(window_start(Timetable())).distinct().count() == 21
