"""Exact decimal arithmetic for price reports.

Averaging doubles and rounding the result to cents can land on the wrong
side of a half-cent tie. Prices are therefore taken as exact decimals with
six places, sums are kept exact, and every rounding is an integer division
rounding half away from zero. Only the final value is turned into a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.columns import ColumnOrName, to_col

PRICE_DECIMAL = "decimal(18,6)"
_WHOLE = "decimal(38,0)"
_MICROS_PER_UNIT = 10**6
_MICROS_PER_CENT = 10**4


def exact_price(price: ColumnOrName) -> Column:
    """The price as an exact decimal with six places."""
    return to_col(price).cast(PRICE_DECIMAL)


def _micros(dec6: Column) -> Column:
    """A six-place decimal as a whole number of millionths."""
    return (dec6 * F.lit(_MICROS_PER_UNIT)).cast(_WHOLE)


def _int_div(a: Column, b: Column) -> Column:
    """SQL integral division; exact on whole decimals, truncating toward zero."""
    return F.call_function("div", a, b)


def round_div_half_away(num: Column, den: Column) -> Column:
    """Whole-number ``num / den`` rounded half away from zero; NULL when ``den`` is 0."""
    n, d = num.cast(_WHOLE), den.cast(_WHOLE)
    magnitude = _int_div((F.abs(n) * 2 + F.abs(d)).cast(_WHOLE), (F.abs(d) * 2).cast(_WHOLE))
    return F.when(d != 0, F.signum(n).cast("bigint") * F.signum(d).cast("bigint") * magnitude)


def mean_cents(sum_dec6: Column, count: Column) -> Column:
    """Mean in whole cents, rounded half away from zero, from the exact sum of
    six-place decimals and their number; NULL when ``count`` is 0."""
    return round_div_half_away(_micros(sum_dec6), count.cast(_WHOLE) * _MICROS_PER_CENT)


def cents_to_double(cents: Column) -> Column:
    """Whole hundredths to the nearest double of their value."""
    return (cents.cast("decimal(38,0)") / 100).cast("decimal(38,2)").cast("double")


def rounded_mean(price: ColumnOrName) -> Column:
    """Aggregate: exact mean of the non-null prices rounded half away from zero
    to cents, as a double; NULL when no price qualifies."""
    p = exact_price(price)
    return cents_to_double(mean_cents(F.sum(p), F.count(p)))


def rounded_mean_of(sum_dec6: Column, count: Column) -> Column:
    """Like :func:`rounded_mean`, from an already aggregated sum and count."""
    return cents_to_double(mean_cents(sum_dec6, count))


def percent_deviation(price: ColumnOrName, mean: ColumnOrName) -> Column:
    """``(price - mean) / mean * 100`` rounded half away from zero to 2 places.

    ``price`` is taken as a six-place decimal and ``mean`` as a two-place one
    (a mean that was already rounded). NULL when either is NULL or the mean is 0.
    """
    p_micros = _micros(exact_price(price))
    m_cents = (to_col(mean).cast("decimal(20,2)") * 100).cast(_WHOLE)
    hundredths = round_div_half_away(p_micros - m_cents * _MICROS_PER_CENT, m_cents)
    return cents_to_double(hundredths)


def percent_change(price: ColumnOrName, base: ColumnOrName) -> Column:
    """``(price - base) / base * 100`` of two six-place decimals, rounded half away from zero to 2 places.

    NULL when either is NULL or the base is 0.
    """
    now, then = _micros(to_col(price)), _micros(to_col(base))
    return cents_to_double(round_div_half_away((now - then) * 10_000, then))
