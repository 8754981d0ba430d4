"""Column expressions for order sizing, fees and cash flows."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, greatest, least, lit

# A closed trade counts as a win if it at least breaks even, within floating-point tolerance.
BREAK_EVEN_THRESHOLD = -1e-9


@dataclass(frozen=True)
class TradingConfig:
    """Position sizing and commission settings for an account.

    Attributes:
        cash: starting cash balance.
        cash_fraction: fraction of available cash to spend on each entry.
        commission: fee as a fraction of the traded value, charged on both buys and sells.
        exit_size: maximum number of shares to sell per exit; ``None`` closes the entire position.
    """

    cash: float = 100_000.0
    cash_fraction: float = 0.1
    commission: float = 0.002
    exit_size: int | None = None

    def position_size(self, cash: Column, price: Column) -> Column:
        """Return the number of whole shares to buy on entry, which may be zero."""
        return greatest(floor(cash * self.cash_fraction / price), lit(0))

    def sale_size(self, shares: Column) -> Column:
        """Return the number of held shares to sell on exit."""
        return shares if self.exit_size is None else least(shares, lit(self.exit_size))

    def fee(self, quantity: Column, price: Column) -> Column:
        """Return the commission on a fill."""
        return self.commission * F.abs(quantity) * price

    def cost(self, quantity: Column, price: Column) -> Column:
        """Return the net cash outflow of a fill, including commission; negative for a sale."""
        return quantity * price + self.fee(quantity, price)
