"""Trading feeds and the rules that generate entry and exit signals from them."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, desc, isnotnull, lit, row_number, when

from barweave.defaults import BAR_KEY, TEST_START, prediction_column
from barweave.functions.checks import require_columns
from barweave.functions.numeric import null_to_false, valid_price
from barweave.functions.trading import TradingConfig
from barweave.functions.windows import lag_value, lead_value, rolling_mean
from barweave.operators.joins import lookup_by_key
from barweave.operators.reshape import select_period
from barweave.operators.versions import get_priced_forecasts

# The standard rule enters when the forecast return is above the entry threshold and exits below the exit threshold.
ENTRY_THRESHOLD = 0.01
EXIT_THRESHOLD = -0.005

# Window lengths for the standard crossover rule. Moving averages within the tolerance are treated as equal,
# so floating-point noise on flat prices does not trigger a crossover.
FAST_WINDOW = 20
SLOW_WINDOW = 50
CROSSING_TOLERANCE = 1e-8


@dataclass(frozen=True, eq=False)
class Rule:
    """Entry and exit conditions evaluated on each feed row. Null is treated as no signal.

    ``needs`` defines derived columns to add to the feed first; columns with the same name are shared across rules.
    ``labels`` become columns that distinguish this rule's accounts from those of other rules.
    """

    entry: Column
    exit: Column
    needs: Mapping[str, Column] = field(default_factory=dict)
    labels: Mapping[str, object] = field(default_factory=dict)

    def labelled(self, **labels: object) -> "Rule":
        """Return a copy of this rule with its labels replaced."""
        return replace(self, labels=labels)

    def flags(self) -> list[Column]:
        """Return the non-null boolean columns ``is_entry`` and ``is_exit``."""
        return [
            null_to_false(self.entry).alias("is_entry"),
            null_to_false(self.exit).alias("is_exit"),
        ]

    def signal(self) -> Column:
        """Return a column that evaluates to 'entry', 'exit' or null."""
        return when(self.entry, "entry").when(self.exit, "exit")


def threshold_rule(
    forecast_column: str = "prediction",
    buy: float = ENTRY_THRESHOLD,
    sell: float = EXIT_THRESHOLD,
) -> Rule:
    """Enter on a forecast above ``buy`` and exit on one below ``sell``."""
    return Rule(col(forecast_column) > buy, col(forecast_column) < sell)


def crossover_rule(fast: int = FAST_WINDOW, slow: int = SLOW_WINDOW) -> Rule:
    """Enter when the fast moving average of the close crosses above the slow one, and exit when it crosses below."""
    spread = col(f"ma_{fast}") - col(f"ma_{slow}")
    is_above = spread > CROSSING_TOLERANCE
    is_below = spread < -CROSSING_TOLERANCE
    moving_averages = {
        f"ma_{window_size}": rolling_mean("close", window_size)
        for window_size in (fast, slow)
    }
    return Rule(
        is_above & ~lag_value(is_above),
        is_below & ~lag_value(is_below),
        moving_averages,
    )


def reversal_rule(
    rsi_column: str = "rsi_14", oversold: float = 30, overbought: float = 70
) -> Rule:
    """Enter when the RSI is below ``oversold`` and exit when it is above ``overbought``."""
    return Rule(col(rsi_column) < oversold, col(rsi_column) > overbought)


def standard_rules(
    buy: float = ENTRY_THRESHOLD,
    sell: float = EXIT_THRESHOLD,
    fast: int = FAST_WINDOW,
    slow: int = SLOW_WINDOW,
) -> list[Rule]:
    """Return the rules for the forecast strategy ('ml') and its moving-average baseline ('ma')."""
    ml_rule = threshold_rule(buy=buy, sell=sell)
    ma_rule = crossover_rule(fast, slow)
    return [ml_rule.labelled(strategy="ml"), ma_rule.labelled(strategy="ma")]


def build_trading_feed(
    predictions: DataFrame, model: str = "ridge", start: date = TEST_START
) -> DataFrame:
    """Return the latest forecasts with a valid close from ``start`` onward, using ``model`` for ``prediction``."""
    model_column = prediction_column(model)
    require_columns(predictions, [model_column], "The prediction table")
    return get_priced_forecasts(select_period(predictions, start)).withColumn(
        "prediction", col(model_column)
    )


def with_bar_prices(feed: DataFrame, bars: DataFrame) -> DataFrame:
    """Add each bar's open, high and low, plus ``has_bar``. Missing or invalid prices fall back to the feed's close."""
    price_columns = ("open", "high", "low")
    joined = lookup_by_key(
        feed, bars.select(*BAR_KEY, *price_columns, lit(True).alias("has_bar"))
    )
    prices = {name: coalesce(valid_price(name), "close") for name in price_columns}
    return joined.withColumns({**prices, "has_bar": isnotnull("has_bar")})


def next_bar(price_column: str = "close") -> list[Column]:
    """Return ``next_date`` and ``next_price``, the fill date and price for an order placed on the current row."""
    return [
        lead_value("date").alias("next_date"),
        lead_value(price_column).alias("next_price"),
    ]


def build_order_sheet(
    feed: DataFrame, rule: Rule, config: TradingConfig = TradingConfig()
) -> DataFrame:
    """Return each feed row's signals, fill date and price, and the ``shares`` an entry would buy with starting cash."""
    shares = when(rule.entry, config.position_size(lit(config.cash), col("close")))
    return feed.withColumns(dict(rule.needs)).select(
        *BAR_KEY, *rule.flags(), *next_bar(), shares.alias("shares")
    )


def find_crossovers(
    feed: DataFrame, fast: int = FAST_WINDOW, slow: int = SLOW_WINDOW
) -> DataFrame:
    """Return the rows where :func:`crossover_rule` generates a signal, with both moving averages."""
    rule = crossover_rule(fast, slow)
    moving_averages = col(f"ma_{fast}").alias("fast"), col(f"ma_{slow}").alias("slow")
    signals = feed.withColumns(dict(rule.needs)).select(
        *BAR_KEY, rule.signal().alias("signal"), *moving_averages
    )
    return signals.where(isnotnull("signal"))


def select_top_picks(
    forecasts: DataFrame,
    model: str,
    top_n: int = 10,
    threshold: float = ENTRY_THRESHOLD,
) -> DataFrame:
    """Return each date's ``top_n`` tickers with the highest forecasts above ``threshold``, breaking ties by ticker.

    Spark applies the limit in every task before the shuffle, so a date's full cross-section is never shuffled.
    """
    candidates = forecasts.withColumn(
        "prediction", col(prediction_column(model))
    ).where(col("prediction") > threshold)
    rank = row_number().over(
        Window.partitionBy("date").orderBy(desc("prediction"), "ticker")
    )
    ranked = candidates.select(
        "date", rank.alias("place"), "ticker", "prediction", "close"
    )
    return ranked.where(col("place") <= top_n)
