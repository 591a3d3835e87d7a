"""Numeric expressions: counts held as text, percentages and money with warehouse rounding."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of digits, the only text accepted as a whole number.
WHOLE_NUMBER_PATTERN = "^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_whole_number_text(c: Column | str) -> Column:
    """True for NULL, blank, or a whole number after trimming spaces; false for other text."""
    t = F.trim(_col(c))
    return t.isNull() | (t == "") | t.rlike(WHOLE_NUMBER_PATTERN)


def whole_number(c: Column | str) -> Column:
    """Text to bigint after trimming: blank is 0, NULL stays NULL, other text gives NULL."""
    t = F.trim(_col(c))
    return (
        F.when(t == "", F.lit(0).cast("bigint"))
        .when(t.rlike(WHOLE_NUMBER_PATTERN), t.try_cast("bigint"))
        .otherwise(F.lit(None).cast("bigint"))
    )


def percentage(num: Column | str, den: Column | str) -> Column:
    """``num / den * 100`` in double precision; NULL when an operand is NULL or ``den`` is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double")) * F.lit(100.0)


def line_total_before_tax(quantity: Column | str, unit_price: Column | str) -> Column:
    """``quantity * unit_price``, exact, as decimal(18,2)."""
    return (_col(quantity).cast("decimal(10,0)") * _col(unit_price).cast("decimal(18,2)")).cast("decimal(18,2)")


def line_total_after_tax(quantity: Column | str, unit_price: Column | str, tax_rate: Column | str) -> Column:
    """Before-tax total times ``1 + tax_rate / 100``.

    The exact product is rounded half away from zero to 6 decimals and then to 2 decimals,
    so 1 x 5.01 at 0.499 % gives 5.04. Computed on ``total * (100 + rate)``, which is the
    amount scaled by 100 and exact at 5 decimals; rounding it to 4 and then 0 decimals is
    the same as rounding the amount to 6 and then 2.
    """
    before = line_total_before_tax(quantity, unit_price)
    scaled = before * (F.lit(Decimal("100")).cast("decimal(3,0)") + _col(tax_rate).cast("decimal(18,3)"))
    cents = F.round(F.round(scaled, 4), 0)
    return (cents * F.lit(Decimal("0.01"))).cast("decimal(18,2)")
