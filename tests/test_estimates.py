"""Tests that approximate results stay within their stated error bounds."""

import numpy as np
import pandas as pd
import pytest

from barweave.defaults import LABEL_COLUMN
from barweave.queries import indicators, indicators_sql, prices
from tests.brute_force import read_latest_features
from tests.support import column, run_sql


@pytest.fixture(params=["odd", "sample"])
def data_dir(request, odd_market, sample_data):
    return odd_market if request.param == "odd" else str(sample_data / "sf0.1")


def assert_within_rank_error(estimate, values, probability, rank_error):
    values = np.asarray(values)[np.isfinite(values)]
    assert values.min() <= estimate <= values.max()
    assert (values < estimate).sum() <= (probability + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - rank_error) * len(values) - 1


def test_approx_top_quantile_cutoffs_are_within_rank_error(spark, data_dir):
    exact = pd.DataFrame(run_sql(indicators_sql.FORWARD_LABELS, data_dir)).dropna(
        subset=LABEL_COLUMN
    )
    labelled = (
        indicators.approx_top_quantile_labels(spark, data_dir).toArrow().to_pandas()
    )
    np.testing.assert_array_equal(
        *[
            pdf.sort_values(["ticker", "date"])[LABEL_COLUMN]
            for pdf in (labelled, exact)
        ]
    )
    assert (
        labelled["label_quantile_top30"]
        == (labelled[LABEL_COLUMN] >= labelled["cutoff"])
    ).all()
    for _, day_pdf in labelled.groupby("date"):
        (cutoff,) = day_pdf["cutoff"].unique()
        assert_within_rank_error(cutoff, day_pdf[LABEL_COLUMN].to_numpy(), 0.7, 0.01)


def test_approx_universe_size_is_close_to_exact_counts(spark, sample_data):
    data_dir = str(sample_data / "sf0.1")
    counts_sql = """SELECT date_trunc('month', date)::DATE AS month, count(*) AS deliveries,
        count(DISTINCT ticker) AS tickers, count(DISTINCT (ticker, date)) AS bars FROM price_bars GROUP BY ALL"""
    estimates = {
        row.month: row for row in prices.approx_universe_size(spark, data_dir).collect()
    }
    for exact in run_sql(counts_sql, data_dir):
        estimate = estimates.pop(exact["month"])
        assert estimate.deliveries == exact["deliveries"]
        assert (estimate.tickers, estimate.bars) == pytest.approx(
            (exact["tickers"], exact["bars"]), rel=0.05, abs=3
        )
    assert not estimates
