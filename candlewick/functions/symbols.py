"""Symbol rules: pair names, leveraged tokens and stablecoins."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stablecoin symbols the screen never trades, compared exactly and case-sensitively.
STABLECOINS = ["BUSD", "DAI", "GUSD", "PAX", "TUSD", "USDC", "USDD", "USDH", "USDJ", "USDP", "USDT"]

# Suffixes of leveraged tokens, compared exactly and case-sensitively.
LEVERAGED_SUFFIXES = ["BULL", "BEAR"]


def is_leveraged(quote: Column) -> Column:
    """True when the symbol ends in BULL or BEAR."""
    cond = F.lit(False)
    for suffix in LEVERAGED_SUFFIXES:
        cond = cond | quote.endswith(suffix)
    return cond


def is_stablecoin(quote: Column) -> Column:
    return quote.isin(STABLECOINS)


def is_excluded(quote: Column) -> Column:
    """Leveraged token or stablecoin; a null symbol counts as excluded."""
    return F.coalesce(is_leveraged(quote) | is_stablecoin(quote), F.lit(True))
