"""Build the feature panel: a universe's indicators and labels, winsorized and with incomplete rows dropped.

A panel is many times larger than its input bars, so it is never shuffled. Ranks are added while the rows are still
narrow, and the indicators are then computed within each series' partition.
"""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    get,
    isnull,
    rint,
    sort_array,
    struct,
    try_divide,
)

from barweave.defaults import (
    BAR_KEY,
    CAUSAL_FEATURES,
    FEATURE_COLUMNS,
    LABEL_COLUMN,
    RANK_FEATURE,
    TEST_START,
    TICKER_KEY,
)
from barweave.functions.windows import row_index
from barweave.operators import indicators, labels
from barweave.operators.bundles import gathered_by, gathered_in_buckets
from barweave.operators.ordering import get_max_group_rows
from barweave.operators.quantiles import winsorize
from barweave.operators.reshape import drop_incomplete, select_period
from barweave.operators.versions import clean_bars, repartition_by_ticker, without_nan
from barweave.sources.buckets import Buckets, materialize_bucketed
from barweave.storage import materialize

INDICATORS = (
    "ret_1d",
    "ret_2d",
    "ret_5d",
    "ret_21d",
    "ma_5",
    "ma_21",
    "ma_63",
    "ma_ratio_5_21",
    "mom_21",
    "atr_14",
    "vol_21",
    "rsi_14",
    "macd",
    "macd_sig",
    "bb_width",
    "vol_1d",
    "vol_21_mean",
    "vol_21_z",
    "ret_skew_21",
    "ret_kurt_21",
)
PANEL_MEASURES = ("close", *INDICATORS, LABEL_COLUMN, RANK_FEATURE)
PANEL_CLASSES = (labels.DIRECTION_LABEL, labels.TOP_LABEL)

# The bar columns required to compute the indicators.
QUOTE_COLUMNS = ("high", "low", "close", "volume")


class BucketLayout(NamedTuple):
    """A panel's target bucketing (``buckets``) and, optionally, its bars already bucketed that way (``stored``).

    The bucket columns must be constant within a series and are retained in the panel. ``stored`` only supports
    bars from a single universe.
    """

    buckets: Buckets
    stored: DataFrame | None = None


def write_bucketed_bars(raw_bars: DataFrame, *extra_columns: str) -> BucketLayout:
    """Clean the bars and write their quote columns and ``extra_columns`` to a bucketed scratch table in one shuffle."""
    buckets = Buckets.for_rows(raw_bars.sparkSession, raw_bars.count(), TICKER_KEY)
    bars = clean_bars(repartition_by_ticker(raw_bars, buckets.count)).select(
        *BAR_KEY, *QUOTE_COLUMNS, *extra_columns
    )
    return BucketLayout(buckets, materialize_bucketed(bars, buckets))


def with_window_indicators(
    bars: DataFrame, by: Sequence[str] = TICKER_KEY
) -> DataFrame:
    """Add the forward return and all non-EMA indicators. Unselected columns are pruned and never computed."""
    return (
        bars.transform(indicators.with_returns, by=by)
        .transform(labels.with_forward_return, by=by)
        .transform(indicators.with_relative_strength, by=by)
        .transform(indicators.with_true_range, by=by)
        .transform(indicators.with_volume_features, by=by)
        .transform(indicators.with_bollinger_bands, by=by)
        .transform(indicators.with_return_moments, by=by)
        .transform(indicators.with_moving_averages, by=by)
        .transform(indicators.with_trend)
    )


def build_indicator_panel(
    bars: DataFrame, universe: Sequence[str] = (), columns: Sequence[str] = INDICATORS
) -> DataFrame:
    """Return one row per clean bar with its close, the selected indicators and the forward return."""
    by = [*universe, "ticker"]
    output_columns = [*by, "date", "close", *columns, LABEL_COLUMN]
    windowed_df = with_window_indicators(bars, by)
    projected_df = windowed_df.select(
        *[name for name in windowed_df.columns if name in output_columns]
    )
    return without_nan(
        indicators.with_macd(projected_df, by=by).select(*output_columns)
    )


def build_feature_panel(
    bars: DataFrame,
    universe: Sequence[str] = (),
    required: Sequence[str] = PANEL_MEASURES,
    widest: int | None = None,
    layout: BucketLayout | None = None,
    recompute: bool = False,
) -> DataFrame:
    """Build the standard 27-column panel. Ranks and winsorization bounds are computed per ``universe``.

    Rows missing a ``required`` value contribute to ranks and bounds before being dropped. By default
    this drops the first 62 and last 21 bars of a series, or the whole series if it has no volume.

    This panel has look-ahead bias: its rank feature ranks the label, and its bounds are fitted on the full history.
    :func:`build_causal_feature_panel` avoids both.

    The panel is materialized in a scratch table before winsorization. With ``recompute``, only its extreme values are
    stored and it is computed twice: for the bounds and for the result. Multiple universes may need more passes.
    """
    widest = widest or labels.count_max_rows_per_date(bars, universe)
    by = [*universe, "ticker"]
    extra_columns = (
        [name for name in layout.buckets.by if name not in by] if layout else []
    )

    def add_rank_and_labels(df: DataFrame) -> DataFrame:
        returns = _repartition_by_date(
            labels.with_forward_return(df, by=by), widest, layout
        )
        return labels.with_labels(
            returns, universe=universe, widest=widest, peers=_has_bucketed_bars(layout)
        ).drop(LABEL_COLUMN)

    ranked_df = rank_bars(bars, add_rank_and_labels, by, layout)
    panel_df = build_indicator_panel(
        ranked_df,
        [*extra_columns, *universe],
        [*INDICATORS, RANK_FEATURE, *PANEL_CLASSES],
    )
    winsorized_df = _winsorize_complete_rows(
        panel_df, PANEL_MEASURES, required, universe, source=bars if recompute else None
    )
    return winsorized_df.select(
        *universe, *BAR_KEY, *PANEL_MEASURES, *PANEL_CLASSES, *extra_columns
    )


def build_causal_feature_panel(
    bars: DataFrame,
    fit_before: date = TEST_START,
    widest: int | None = None,
    layout: BucketLayout | None = None,
    recompute: bool = False,
) -> DataFrame:
    """Build a panel whose features have no look-ahead bias from ``fit_before`` onward.

    The rank feature ranks the trailing return. Only the features are winsorized, using bounds fitted before
    that date. The latest rows have no label yet and are kept for scoring.
    """
    rank_fn = partial(
        _compute_momentum_ranks,
        widest=widest or labels.count_max_rows_per_date(bars),
        layout=layout,
    )
    panel_df = build_indicator_panel(
        rank_bars(bars, rank_fn, TICKER_KEY, layout),
        columns=[*CAUSAL_FEATURES, RANK_FEATURE],
    )
    winsorized_df = _winsorize_complete_rows(
        panel_df,
        FEATURE_COLUMNS,
        FEATURE_COLUMNS,
        (),
        fit_before,
        source=bars if recompute else None,
    )
    return winsorized_df.select(*BAR_KEY, "close", *FEATURE_COLUMNS, LABEL_COLUMN)


def _winsorize_complete_rows(
    panel_df: DataFrame,
    columns: Sequence[str],
    required: Sequence[str],
    universe: Sequence[str],
    fit_before: date | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Fit bounds, then drop incomplete rows and winsorize. Passing the ``source`` bars skips materializing the panel."""
    panel_df = materialize(panel_df) if source is None else panel_df
    keys_df = select_period(panel_df if source is None else source, end=fit_before)
    fit_df = select_period(panel_df, end=fit_before)
    return winsorize(
        drop_incomplete(panel_df, required),
        columns,
        universe,
        fit_df,
        keys=keys_df,
        costly=source is not None,
    )


def with_momentum_rank(bars: DataFrame, widest: int | None = None) -> DataFrame:
    """Add the causal rank feature: the cross-sectional rank of the trailing return."""
    return _compute_momentum_ranks(bars, widest).drop("peers")


def _compute_momentum_ranks(
    bars: DataFrame, widest: int | None, layout: BucketLayout | None = None
) -> DataFrame:
    returns = _repartition_by_date(
        indicators.with_returns(bars, periods=[21]), widest, layout
    )
    return labels.with_cross_sectional_rank(
        returns, "ret_21d", RANK_FEATURE, widest=widest
    ).drop("ret_21d")


def _has_bucketed_bars(layout: BucketLayout | None) -> bool:
    return layout is not None and layout.stored is not None


def _repartition_by_date(
    returns: DataFrame, widest: int | None, layout: BucketLayout | None
) -> DataFrame:
    """Shuffle the returns of bucketed bars by date, packed in arrays, unless a date has too many rows for one task."""
    if _has_bucketed_bars(layout) and widest <= get_max_group_rows(
        returns.sparkSession
    ):
        return gathered_by(returns.drop("close"), "date", layout.buckets.count)
    return returns


def rank_bars(
    bars: DataFrame,
    rank_fn: Callable[[DataFrame], DataFrame],
    by: Sequence[str] = TICKER_KEY,
    layout: BucketLayout | None = None,
) -> DataFrame:
    """Add the columns that ``rank_fn`` derives from the closes. The result is partitioned by series and cheap to reread.

    Bucketed bars are not shuffled: only their returns are, and the ranks are materialized with the same bucketing.
    A rank feature accompanied by a ``peers`` count is encoded as an integer, which greatly reduces shuffle size.
    """
    key_columns = list(
        dict.fromkeys([*by, *(layout.buckets.by if layout else ()), "date"])
    )
    if not _has_bucketed_bars(layout):
        ranked_df = materialize(rank_fn(bars.select(*key_columns, *QUOTE_COLUMNS)))
        buckets = (
            layout.buckets
            if layout
            else Buckets.for_rows(bars.sparkSession, ranked_df.count(), by)
        )
        return ranked_df.repartition(buckets.count, *buckets.by)

    def join_to_bars(ranks_df: DataFrame) -> DataFrame:
        bucketed_ranks_df = gathered_in_buckets(ranks_df, layout.buckets)
        return _join_ranks_by_ticker(
            layout.stored,
            materialize_bucketed(bucketed_ranks_df, layout.buckets, in_place=True),
        )

    ranks_df = rank_fn(layout.stored.select(*key_columns, "close")).drop("close")
    if "peers" not in ranks_df.columns:
        return join_to_bars(ranks_df)
    # Ties get their average rank, so twice the rank is always an integer.
    scale = 2 * col("peers")
    encoded_df = ranks_df.withColumn(
        RANK_FEATURE, rint(col(RANK_FEATURE) * scale).cast("long")
    )
    return join_to_bars(encoded_df).withColumn(
        RANK_FEATURE, try_divide(RANK_FEATURE, scale)
    )


def _join_ranks_by_ticker(bars: DataFrame, ranks_df: DataFrame) -> DataFrame:
    """Join ranks to bars. Both tables must have the same tickers and dates.

    Joining on both keys would shuffle the bucketed tables, so each ticker's ranks are joined as one array. A null
    ticker never matches a join key, so its ranks come from a scalar subquery.
    """
    rank_columns = [name for name in ranks_df.columns if name not in BAR_KEY]
    rank_arrays_df = ranks_df.groupBy("ticker").agg(
        sort_array(collect_list(struct("date", *rank_columns))).alias("_ranks")
    )
    null_ticker_ranks = rank_arrays_df.where(isnull("ticker")).select("_ranks").scalar()
    joined_df = bars.withColumn("_row", row_index().cast("int")).join(
        rank_arrays_df, "ticker", "left"
    )
    joined_df = joined_df.withColumn(
        "_own", get(coalesce("_ranks", null_ticker_ranks), "_row")
    )
    return joined_df.select(*bars.columns, *(f"_own.{name}" for name in rank_columns))
