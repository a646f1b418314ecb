"""Tests that series with a row for every hour skip resampling and only series with gaps are expanded hourly."""

from gridweek.operators import long_gaps
from gridweek.operators.panel import whole
from gridweek.sources.series import measured_hours
from tests.support import MONDAY, hours, rows, series, write_tables


def test_contiguous_series_skips_gap_detection(spark, monkeypatch, tmp_path):
    find_gaps = long_gaps.find_gaps
    raise_error_expr = "array(int(raise_error('searched for gaps')))"
    monkeypatch.setattr(
        long_gaps, "find_gaps", lambda _, *args: find_gaps(raise_error_expr, *args)
    )
    folder = write_tables(
        tmp_path,
        series_hours=series(1, [0.1, 0.2, 0.3]) + series(2, [None, 0.2, None, 0.4]),
    )
    panel = whole(measured_hours(spark, folder))

    assert rows(panel.rows, "item_id", "target") == [
        (1, [0.1, 0.2, 0.3]),
        (2, [0.2, 0.2, 0.2, 0.4]),
    ]


def test_duplicate_hour_does_not_mask_missing_hour(spark, tmp_path):
    input_rows = (
        series(1, [0.1])
        + series(1, [0.2], MONDAY + hours(1) / 2)
        + series(1, [0.3], MONDAY + hours(2))
    )
    panel = whole(
        measured_hours(spark, write_tables(tmp_path, series_hours=input_rows))
    )

    assert rows(panel.rows, "target") == [([0.2, 0.2, 0.3],)]
