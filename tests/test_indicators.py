"""Tests for indicators, labels and feature panels on series small enough to verify by hand."""

import math
import random
from datetime import date

import pytest
from pyspark.sql.functions import col

from barweave.defaults import BAR_KEY, FEATURE_COLUMNS, LABEL_COLUMN
from barweave.operators import indicators, labels
from barweave.operators.features import build_causal_feature_panel, build_feature_panel
from barweave.operators.reshape import add_missing_bar_columns, union_panels
from tests.support import (
    assert_same_rows,
    column,
    day,
    is_close,
    collect_dicts,
    make_series,
)

RISING = [1, 2, 3, 4, 10]


def make_ohlcv_bars(spark, ticker, num_days, last_close=None):
    rng = random.Random(ticker)
    closes = [rng.uniform(90, 110) for _ in range(num_days)]
    closes[-1] = last_close or closes[-1]
    return add_missing_bar_columns(
        make_series(
            spark, ticker, close=closes, volume=[rng.randrange(1, 99) for _ in closes]
        )
    )


def test_returns_do_not_forward_fill_null_close(spark):
    returns = indicators.with_returns(
        make_series(spark, close=[1, 2, None, 4, 10]), [1, 2]
    )
    assert column(returns, "ret_1d") == [None, 1, None, None, 1.5]
    assert column(returns, "ret_2d") == [None, None, None, 1, None]


def test_moving_average_requires_full_window(spark):
    averages = indicators.with_moving_averages(
        make_series(spark, close=[*RISING, None, 1, 2, 6]), [3]
    )
    assert is_close(
        column(averages, "ma_3"), [None, None, 2, 3, 17 / 3, None, None, None, 3]
    )


def test_true_range_includes_gap_from_previous_close(spark):
    ranges = indicators.with_true_range(
        make_series(spark, high=[11, 14, 12], low=[9, 12, 8], close=[10, 13, 9]), 2
    )
    assert column(ranges, "true_range") == [2, 4, 5]
    assert column(ranges, "atr_2") == [None, 3, 4.5]


def test_rsi_treats_null_change_as_zero(spark):
    rsi = indicators.with_relative_strength(
        make_series(spark, close=[10, 11, 10, 12]), 3
    )
    assert is_close(column(rsi, "rsi_3"), [None, None, 50, 75])


@pytest.mark.parametrize(
    ("span", "closes", "expected"),
    [
        (3, RISING, [1, 1.5, 2.25, 3.125, 6.5625]),
        (4, [None, 1, None, 3], [None, 1, 1, 1.56 / 0.76]),
    ],
)
def test_exponential_moving_average(spark, span, closes, expected):
    assert is_close(
        column(
            indicators.with_ema(make_series(spark, close=closes), span), f"ema_{span}"
        ),
        expected,
    )


def test_skew_and_kurtosis_apply_small_sample_corrections(spark):
    last = (
        indicators.with_return_moments(make_series(spark, ret_1d=RISING), 5)
        .where(col("date") == day(4))
        .first()
    )
    assert (last.vol_5, last.ret_skew_5, last.ret_kurt_5) == pytest.approx(
        (3.535534, 1.697056, 3.152)
    )


def test_constant_prices_and_volumes_give_exact_zeros(spark):
    constant_df = (
        make_series(spark, close=[0.1] * 22, volume=[1e9 / 3] * 22)
        .transform(indicators.with_returns)
        .transform(indicators.with_return_moments)
        .transform(indicators.with_relative_strength)
        .transform(indicators.with_bollinger_bands)
        .transform(indicators.with_volume_features)
    )
    last = constant_df.where(col("date") == day(21)).first()
    assert (
        last.vol_21,
        last.ret_skew_21,
        last.rsi_14,
        last.bb_width,
        last.vol_21_z,
    ) == (0, 0, 0, 0, 0)
    assert last.ret_kurt_21 == -3


def test_outlier_has_no_effect_after_leaving_window(spark):
    bands = indicators.with_bollinger_bands(
        make_series(spark, close=[1e150, *RISING]), 5
    )
    assert column(bands, "bb_width")[-1] == pytest.approx(3.535534)


def test_volume_increase_from_zero_is_infinite(spark):
    changes = indicators.with_volume_features(
        make_series(spark, volume=[0, 0, 5, 10, 0, None])
    )
    assert column(changes, "vol_1d") == [None, None, math.inf, 1, -1, None]


def test_ties_get_average_rank_and_nulls_get_null_rank_and_zero_labels(spark):
    rows = [
        (ticker, day(0), value)
        for ticker, value in zip("ABCDE", [-1.0, 2.0, 2.0, 4.0, None])
    ]
    labelled = labels.with_labels(
        spark.createDataFrame(rows, f"ticker string, date date, {LABEL_COLUMN} double")
    )
    assert column(labelled, "cs_rank_ret21") == [0.25, 0.625, 0.625, 1, None]
    assert column(labelled, "label_dir") == [0, 1, 1, 1, 0]
    assert column(labelled, "label_quantile_top30") == [0, 0, 0, 1, 0]


def test_panel_drops_warm_up_rows_unlabelled_rows_and_close_only_tickers(spark):
    close_only = make_ohlcv_bars(spark, "CLOSES", 100).drop("volume")
    panel = build_feature_panel(
        union_panels(
            make_ohlcv_bars(spark, "SHORT", 83),
            make_ohlcv_bars(spark, "ENOUGH", 84),
            close_only,
        )
    )
    assert len(panel.columns) == 27
    assert [(row.ticker, row.date) for row in panel.collect()] == [("ENOUGH", day(62))]


def test_panel_keeps_close_only_tickers_when_only_label_is_required(spark):
    closes = add_missing_bar_columns(
        make_ohlcv_bars(spark, "CLOSES", 30).select(*BAR_KEY, "close")
    )
    assert column(build_feature_panel(closes, required=[LABEL_COLUMN]), "date") == [
        day(offset) for offset in range(9)
    ]


def test_causal_panel_features_have_no_lookahead(spark):
    def build_prior_features(last_close):
        bars = union_panels(
            make_ohlcv_bars(spark, "AAA", 70, last_close),
            make_ohlcv_bars(spark, "BBB", 70),
        )
        panel = build_causal_feature_panel(bars, fit_before=date(2023, 2, 15))
        return panel.where(col("date") < day(69)).select(*BAR_KEY, *FEATURE_COLUMNS)

    expected = collect_dicts(build_prior_features(1.0))
    assert len(expected) == 2 * (69 - 21)
    assert_same_rows(build_prior_features(5000.0), expected, BAR_KEY, tolerance=0)
