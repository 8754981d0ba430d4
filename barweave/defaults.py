"""Column names and date ranges shared across jobs."""

from datetime import date

# Every panel has one row per ticker and trading day.
TICKER_KEY = ("ticker",)
BAR_KEY = ("ticker", "date")
ACCOUNT_KEY = ("strategy", "ticker")

PRICE_COLUMNS = ("open", "high", "low", "close")
OHLCV = (*PRICE_COLUMNS, "volume")
BAR_VALUE_COLUMNS = (*PRICE_COLUMNS, "adj_close", "volume")

# Date range of the price history to load; the end is exclusive.
HISTORY_START = date(2010, 1, 1)
HISTORY_END = date(2025, 10, 31)

# Models are compared on [VALIDATION_START, TEST_START) and traded from TEST_START onward.
VALIDATION_START = date(2012, 1, 1)
TEST_START = date(2023, 1, 1)

# The label is the return over the next HORIZON bars.
HORIZON = 21
LABEL_COLUMN = "forward_return_21d"

# Features available as of each row's date, with no look-ahead.
CAUSAL_FEATURES = (
    "ret_1d",
    "ret_2d",
    "ret_5d",
    "ret_21d",
    "ma_ratio_5_21",
    "mom_21",
    "atr_14",
    "vol_21",
    "rsi_14",
    "macd",
    "macd_sig",
    "bb_width",
    "vol_1d",
    "vol_21_z",
    "ret_skew_21",
    "ret_kurt_21",
)

# In the standard panel this feature is the cross-sectional rank of the label, which causes target leakage.
RANK_FEATURE = "cs_rank_ret21"
FEATURE_COLUMNS = (*CAUSAL_FEATURES, RANK_FEATURE)

# Quantile bounds for clipping outliers, and the quantile threshold for classifying top returns.
CLIP_QUANTILES = (0.01, 0.99)
TOP_QUANTILE = 0.7

MODELS = ("ridge", "rf", "hgb")
ENSEMBLE = "ensemble"
SEED = 42


def prediction_column(model: str) -> str:
    """Return the name of a model's prediction column."""
    return f"prediction_{model}"


PREDICTION_COLUMNS = tuple(prediction_column(model) for model in MODELS)
