"""Test sensor health checks and hourly resampling against hand-computed results."""

from datetime import datetime
from decimal import Decimal

from brackish.monitoring.oxygen import count_suspect_alerts
from brackish.monitoring.sensors import detect_flatlines, find_logging_gaps
from brackish.monitoring.series import resample_hourly
from brackish.warehouse.staging import build_sensor_readings
from tests.support import assert_same_rows, make_df, oxygen, make_reading


def test_flatline_requires_same_value_at_eight_consecutive_timestamps(spark):
    values = [5] * 7 + [6] + [5] * 8 + [7]
    rows = [
        make_reading(value=value, timestamp=datetime(2018, 6, day))
        for day, value in enumerate(values, start=1)
    ]
    flatlines = detect_flatlines(make_df(spark, rows + rows[:3], "readings"))
    assert_same_rows(
        flatlines.selectExpr("day(started_at)", "day(ended_at)", "value", "n_instants"),
        [(9, 16, 5, 8)],
    )


def test_logging_gap_must_exceed_one_day_within_a_deployment(spark):
    rows = [
        make_reading(timestamp=time)
        for time in (
            "2018-06-01 12:00",
            "2018-06-02 12:00",
            "2018-06-03 12:00:01",
            None,
        )
    ]
    rows.append(make_reading(timestamp="2018-06-03 00:00", station="Elsewhere"))
    gaps = find_logging_gaps(
        build_sensor_readings(make_df(spark, rows, "readings"))
    ).select("st_name", "paused_at", "pause_s")
    assert_same_rows(gaps, [("Ledge", datetime(2018, 6, 2, 12), 86_401)])


def test_alerts_from_error_codes_or_out_of_period_readings_are_suspect(spark):
    rows = [
        oxygen(value, timestamp=time)
        for value in (0, "-99.999")
        for time in ("2018-12-31 23:59", "2019-01-01")
    ]
    rows += [oxygen(5, timestamp=None), oxygen(90, timestamp="2019-01-01")]
    assert_same_rows(
        count_suspect_alerts(build_sensor_readings(make_df(spark, rows, "readings"))),
        [("Shad Bay", "Ledge", 5, 2, 2, 3)],
    )


def test_resample_hourly_interpolates_gaps_up_to_six_hours_across_time_buckets(spark):
    # 13 June 2018 is the last day of a multi-day time bucket.
    values = {
        "13 22:30": "0",
        "13 23:30": "-0.001",
        "14 05:30": "5.999",
        "14 11:30:01": "9",
        "14 20:00": "1",
    }
    rows = [
        make_reading(timestamp=f"2018-06-{time}", value=value)
        for time, value in values.items()
    ]
    hourly_df = resample_hourly(
        make_df(
            spark,
            [*rows, make_reading(timestamp="2018-06-14 20:00", value=2)],
            "readings",
        )
    )
    expected = [
        (23, Decimal("-0.001"), True),
        *((hour, hour + Decimal("0.499"), True) for hour in range(6)),
    ]
    assert_same_rows(
        [(row.hour_at.hour, *row[-2:]) for row in hourly_df.collect()],
        [*expected, (20, 2, False)],
    )
