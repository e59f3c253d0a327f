"""VAT arithmetic on prices that include VAT.

Two splits are used, both rounding to 3 decimals half to even:

* net first, for unit prices, sale lines, headers and guide lines:
  net = round(gross / (1 + rate), 3), tax = gross - net
* tax first, for discounts and payments:
  tax = round(gross * rate / (1 + rate), 3), net = gross - tax

Spark divides decimals to at least 7 decimals before the final rounding.  For
rates with up to three decimals, (1 + rate) has a denominator below 10,000, so
a quotient that is not an exact tie lies at least 5e-8 away from one and the
intermediate rounding can never create or break a tie: the result equals the
exactly rounded value.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 3)


def _rate_lits(rate: Decimal) -> tuple[Column, Column]:
    rate = Decimal(str(rate))
    return F.lit(rate), F.lit(Decimal(1) + rate)


def vat_net_first(gross: Column, rate: Decimal) -> tuple[Column, Column]:
    """(net, tax) of a VAT-inclusive amount, splitting the net off first."""
    _, one_plus = _rate_lits(rate)
    net = F.bround(gross / one_plus, 3).cast(MONEY)
    tax = (gross - net).cast(MONEY)
    return net, tax


def vat_tax_first(gross: Column, rate: Decimal) -> tuple[Column, Column]:
    """(net, tax) of a VAT-inclusive amount, splitting the tax off first."""
    r, one_plus = _rate_lits(rate)
    tax = F.bround(gross * r / one_plus, 3).cast(MONEY)
    net = (gross - tax).cast(MONEY)
    return net, tax


def money(col: Column) -> Column:
    """Cast to decimal(18,3); overflow fails the job instead of wrapping."""
    return col.cast(MONEY)


def mean_3dp(col: Column) -> Column:
    """Mean of a decimal(18,3) column rounded half to even to 3 decimals.

    The sum is divided by the count at 13 or more decimals, so only groups of
    more than 10^10 rows could be misrounded.
    """
    return F.bround(F.sum(col) / F.count(col), 3).cast(MONEY)
