"""Money arithmetic on decimals; amounts never pass through floating point."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Processor fee schedule: 2.9% of the amount plus a fixed 0.30 per row.
FEE_RATE = "0.029"
FEE_FIXED = "0.30"


def processor_fee(amount: Column | str) -> Column:
    """Expected processor fee, rounded half-even to cents (5.00 gives 0.44)."""
    amt = F.col(amount) if isinstance(amount, str) else amount
    raw = amt * F.lit(FEE_RATE).cast("decimal(4,3)") + F.lit(FEE_FIXED).cast("decimal(3,2)")
    return F.bround(raw, 2).cast("decimal(12,2)")


def div0(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, or 0.0 when the divisor is 0."""
    return (
        F.when(denominator == 0, F.lit(0.0))
        .otherwise(numerator.cast("double") / denominator.cast("double"))
    )
