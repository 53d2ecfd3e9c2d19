"""Price expressions: copper to gold, safe ratios and report formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from listing_analytics import config

GOLD_TYPE = "decimal(19,4)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def copper_to_gold(copper, copper_per_gold: int = config.COPPER_PER_GOLD) -> Column:
    """Exact gold value of a copper amount, as DECIMAL(19,4).

    Every BIGINT copper amount divided by 10,000 fits exactly.
    """
    return (_col(copper).cast("decimal(23,4)") / F.lit(copper_per_gold)).cast(GOLD_TYPE)


def safe_ratio(numerator, denominator) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    num = _col(numerator).cast("double")
    den = _col(denominator).cast("double")
    return F.when(den != 0, num / den)


def round4(x) -> Column:
    """Round to 4 places, halves away from zero."""
    return F.round(_col(x), 4)


def gold_text(gold, places: int = 2, missing: str = "no data") -> Column:
    """Gold amount as text with exactly ``places`` decimals, or ``missing``.

    Rounding is done on the exact decimal, halves away from zero.
    """
    fixed = F.round(_col(gold).cast(GOLD_TYPE), places).cast(f"decimal(19,{places})").cast("string")
    return F.coalesce(fixed, F.lit(missing))
