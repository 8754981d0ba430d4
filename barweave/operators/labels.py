"""Training labels and cross-sectional ranks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, try_divide

from barweave.defaults import (
    HORIZON,
    LABEL_COLUMN,
    RANK_FEATURE,
    TICKER_KEY,
    TOP_QUANTILE,
)
from barweave.functions.numeric import null_to_false, relative_change
from barweave.functions.windows import lead_value
from barweave.operators.ordering import count_largest_group, with_rank_stats
from barweave.operators.sketches import sketch_quantiles

DIRECTION_LABEL = "label_dir"
TOP_LABEL = "label_quantile_top30"


def forward_return(horizon: int = HORIZON, by: Sequence[str] = TICKER_KEY) -> Column:
    """Compute the close-to-close return over the next ``horizon`` rows; null near the end of a series."""
    return relative_change(lead_value("close", horizon, by), "close")


def with_forward_return(
    bars: DataFrame, horizon: int = HORIZON, by: Sequence[str] = TICKER_KEY
) -> DataFrame:
    """Add ``forward_return_<horizon>d``."""
    return bars.withColumn(f"forward_return_{horizon}d", forward_return(horizon, by))


def count_max_rows_per_date(df: DataFrame, universe: Sequence[str] = ()) -> int:
    """Return the maximum row count per date, which operators take as ``widest`` to choose a ranking strategy.

    Any upper bound is sufficient, so it is cheapest to count the raw bars before deduplication.
    """
    return count_largest_group(df, [*universe, "date"])


def with_cross_sectional_rank(
    df: DataFrame,
    value_column: str,
    output_column: str,
    universe: Sequence[str] = (),
    widest: int | None = None,
) -> DataFrame:
    """Add the value's percentile rank within its date, in (0, 1], and ``peers``, the number of values ranked."""
    ranked_df = with_rank_stats(
        df, value_column, [*universe, "date"], "standing", widest
    )
    return ranked_df.withColumns(
        {"peers": col("standing.peers"), output_column: _percentile_rank()}
    ).drop("standing")


def with_labels(
    df: DataFrame,
    quantile: float = TOP_QUANTILE,
    universe: Sequence[str] = (),
    widest: int | None = None,
    peers: bool = False,
) -> DataFrame:
    """Add the forward return's cross-sectional rank, direction label and top-quantile label.

    A return is at or above the interpolated quantile if and only if it is at least the first sorted value at or
    after that position, so the top label can be derived from the rank. A null return gives 0 for both labels.
    If ``peers`` is true, also add a ``peers`` column with the number of returns ranked on the date.
    """
    ranked_df = with_rank_stats(
        df, LABEL_COLUMN, [*universe, "date"], "standing", widest
    )
    is_top = col("standing.at_or_below") - 1 >= quantile * (col("standing.peers") - 1)
    labels = {
        RANK_FEATURE: _percentile_rank(),
        DIRECTION_LABEL: null_to_false(col(LABEL_COLUMN) > 0).cast("int"),
        TOP_LABEL: null_to_false(is_top).cast("int"),
    }
    return ranked_df.withColumns(
        labels | ({"peers": col("standing.peers")} if peers else {})
    ).drop("standing")


def _percentile_rank() -> Column:
    return try_divide("standing.rank", "standing.peers")


def estimate_top_labels(
    df: DataFrame, quantile: float = TOP_QUANTILE, rank_error: float = 0.01
) -> DataFrame:
    """Return the labeled rows with their date's approximate quantile ``cutoff`` and the top-quantile label.

    This avoids sorting each cross-section: sketches are merged per date, and the cutoffs, one per calendar day,
    are broadcast joined back. A cutoff's rank error is at most ``rank_error`` times the date's row count.
    """
    labeled_df = df.where(isnotnull(LABEL_COLUMN))
    quantiles_df = sketch_quantiles(
        labeled_df, [LABEL_COLUMN], [quantile], rank_error, by=["date"]
    )
    cutoffs_df = quantiles_df.select("date", col("estimates")[0][0].alias("cutoff"))
    is_top = (col(LABEL_COLUMN) >= col("cutoff")).cast("int")
    return labeled_df.join(broadcast(cutoffs_df), "date").select(
        *df.columns, "cutoff", is_top.alias(TOP_LABEL)
    )
