"""Scalar helpers over dirty input, all JVM-side built-ins."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decade(date_col: Column | str, years: int = 10) -> Column:
    """Calendar decade of a date: the year with its last digit set to 0
    (1879 -> 1870). ``years`` sets another bucket width; 1 groups by year."""
    year = F.year(_col(date_col))
    return (year - F.pmod(year, F.lit(years))).cast("int")


def lenient_long(text: Column | str) -> Column:
    """Integer text such as ``' +42 '`` as BIGINT: an optional sign and decimal
    digits, optionally surrounded by spaces; anything else (or overflow) is NULL."""
    t = _col(text)
    # \z is the true end of the text; $ would also accept a trailing line break.
    return F.when(t.rlike(r"^ *[+-]?[0-9]+ *\z"), F.trim(t).try_cast("bigint"))


def text_flag(text: Column | str, true_text: str = "True", false_text: str = "False") -> Column:
    """Text flag to BOOLEAN: exactly ``true_text`` is true, exactly ``false_text``
    is false, anything else (other case, NULL) is NULL."""
    t = _col(text)
    return F.when(t == F.lit(true_text), F.lit(True)).when(t == F.lit(false_text), F.lit(False))


def money(c: Column | str) -> Column:
    """A money amount kept to the cent as DECIMAL(18,2)."""
    return F.round(_col(c).cast("decimal(20,4)"), 2).cast("decimal(18,2)")


def epoch_millis_between(later: Column | str, earlier: Column | str) -> Column:
    """Fractional milliseconds from ``earlier`` to ``later`` (negative if earlier is later)."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1000.0)


# Decimal type for exact sums of floating-point money and measurements.
EXACT_SUM_TYPE = "decimal(38,6)"


def exact_sum(c: Column | str, times: Column | str | None = None) -> Column:
    """Sum of the non-NULL values as DOUBLE, each multiplied by the whole number
    ``times`` if given; NULL when there is none.

    Where every value fits ``EXACT_SUM_TYPE`` unchanged, as money does, the sum is
    exact, so it does not depend on partitioning or order. A group with any other value
    (infinite, NaN, very large, more decimals) gets the ordinary floating-point sum."""
    value = _col(c)
    exact = value.try_cast(EXACT_SUM_TYPE)
    fits = F.bool_and(value.isNull() | F.coalesce(exact.cast("double") == value.cast("double"), F.lit(False)))
    plain = value.cast("double")
    if times is not None:
        exact, plain = exact * _col(times), plain * _col(times)
    return F.coalesce(F.when(fits, F.try_sum(exact).cast("double")), F.sum(plain))


def exact_avg(c: Column | str) -> Column:
    """Mean of the non-NULL values: ``exact_sum`` divided by their count; NULL when
    there is none."""
    return F.try_divide(exact_sum(c), F.count(_col(c)).cast("double"))
