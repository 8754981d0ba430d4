"""Test physical plan properties that affect performance at scale but are not visible in query results."""

import re

import pytest

from barweave.queries import (
    accounts,
    forecasts,
    indicators,
    prices,
    strategies,
    training,
)


@pytest.fixture
def plan_of(spark, odd_market, settings, capsys):
    """Return a function that captures a query's physical plan, with auto-broadcast disabled to mimic large tables."""
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 1000,
        }
    )

    def explain(query):
        query(spark, odd_market).explain()
        return capsys.readouterr().out

    return explain


def shuffle_keys(plan):
    return [
        re.sub(r"#\d+", "", keys)
        for keys in re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    ]


@pytest.mark.parametrize(
    "query",
    [
        indicators.moving_averages,
        indicators.return_moments,
        indicators.macd_lines,
        training.fold_scalers,
        training.ridge_grid_search,
        forecasts.ensemble_weights,
        strategies.strategy_equity_curve,
        strategies.threshold_sweep,
    ],
)
def test_per_ticker_queries_shuffle_once_after_deduplication(plan_of, query):
    assert shuffle_keys(plan_of(query)) == ["ticker", "ticker, date"]


def test_calendar_grid_is_exploded_after_last_shuffle(plan_of):
    plan = plan_of(prices.align_calendar)
    assert sorted(shuffle_keys(plan)) == [
        "date",
        "date",
        "date",
        "ticker",
        "ticker, date",
    ]
    assert plan.count("ReadSchema: struct<date:date>") == 3
    assert plan.index("explode(sequence") < plan.index(
        "Exchange hashpartitioning(ticker"
    )


@pytest.mark.parametrize(
    "query",
    [
        prices.align_calendar,
        prices.watchlist_coverage,
        indicators.gap_filled_returns,
        training.history_coverage,
        training.ridge_walk_forward,
        accounts.strategy_book_equity,
    ],
)
def test_no_cross_joins_or_row_at_a_time_python_udfs(plan_of, query):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan_of(query)
    )


def test_scans_prune_columns_and_push_down_date_filter(plan_of):
    plan = plan_of(strategies.buy_and_hold)
    assert (
        "ReadSchema: struct<run_id:bigint,ticker:string,date:date,close:double>" in plan
    )
    assert "GreaterThanOrEqual(date,2023-01-01)" in plan


def test_top_picks_apply_window_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of(forecasts.daily_top_picks))
