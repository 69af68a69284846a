"""Order-independent sums and averages of monetary amounts.

Amounts arrive as doubles, whose sums vary with partitioning and whose ties can round incorrectly.
A *money* value is therefore a struct. ``exact`` is a decimal, and ``rest`` is a double for amounts
the decimal cannot represent (NaN, infinity, extreme magnitudes). The value is their sum, so one
outlier does not affect the precision of the other amounts in its group. ``approx`` is the full
value as a double, used only as a fallback on decimal overflow. Money values can be persisted and
later added or subtracted.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, StructType

from cartlake.functions import ColumnOrName, as_column

_FULL_PRECISION_TYPE = DecimalType(33, 18)
_CENTS_TYPE = DecimalType(24, 2)

# Beyond this range, an average has no cent precision as a double and would overflow a long in cents.
_AVG_REMAINDER_TYPE = DecimalType(34, 18)

# At or above this magnitude, all 17 significant digits of a double fit in 18 decimal places.
_MIN_LOSSLESS_AMOUNT = 0.1

MONEY_TYPE = (
    StructType()
    .add("exact", DecimalType(38, 18))
    .add("rest", DoubleType())
    .add("approx", DoubleType())
)


def to_double(value: ColumnOrName) -> Column:
    """Cast the value to a double, returning null if it is not numeric."""
    return as_column(value).try_cast("double")


def is_finite(value: ColumnOrName) -> Column:
    """Return false for both infinities and for NaN, which Spark sorts above infinity."""
    return F.abs(value) < float("inf")


def as_money(amount: ColumnOrName) -> Column:
    """Convert the amount to a money struct without rounding."""
    amount = as_column(amount)
    exact = amount.try_cast(_FULL_PRECISION_TYPE)
    is_lossless = (F.abs(amount) >= _MIN_LOSSLESS_AMOUNT) | (
        exact.cast("double") == amount
    )
    return _split_amount(
        amount, exact, _fits_decimal(amount, _FULL_PRECISION_TYPE) & is_lossless
    )


def as_cents(amount: ColumnOrName) -> Column:
    """Convert the amount to a money struct, rounded half up to cents."""
    amount = as_column(amount)
    return _split_amount(
        amount, amount.try_cast(_CENTS_TYPE), _fits_decimal(amount, _CENTS_TYPE)
    )


def make_money(exact: Column, rest: Column, approx: Column) -> Column:
    return F.struct(exact.alias("exact"), rest.alias("rest"), approx.alias("approx"))


def sum_money(money: ColumnOrName) -> Column:
    """Sum the money structs in a group, returning a money struct."""
    money = as_column(money)
    no_overflow = F.count(money["exact"]) == F.count(money["approx"])
    exact = F.when(no_overflow, F.try_sum(money["exact"]))
    return make_money(exact, F.sum(money["rest"]), F.sum(money["approx"]))


def money_to_double(money: ColumnOrName) -> Column:
    """Convert a money struct to a double."""
    money = as_column(money)
    return F.coalesce(money["exact"].cast("double") + money["rest"], money["approx"])


def sum_amounts(amount: ColumnOrName) -> Column:
    """Return the unrounded sum of a group's amounts as a double, or 0 if there are none."""
    return F.coalesce(money_to_double(sum_money(as_money(amount))), F.lit(0.0))


def rounded_avg(total: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide the money struct ``total`` by ``count``, rounding half up to two decimals."""
    total, count = as_column(total), as_column(count)
    decimal_total = F.try_add(
        total["exact"], total["rest"].try_cast(_AVG_REMAINDER_TYPE)
    )
    fallback_avg = F.round(F.try_divide(money_to_double(total), count), 2)
    return F.coalesce(rounded_ratio(decimal_total, count), fallback_avg)


def rounded_ratio(amount: ColumnOrName, count: ColumnOrName) -> Column:
    """Divide an integer or decimal by ``count``, rounding half up to two decimals.

    Return null for a zero or null count. Integer division resolves ties exactly. Digits beyond the
    third decimal cannot affect the result, so they are truncated to stay within 38-digit precision.
    """
    amount = as_column(amount)
    count = as_column(count)
    magnitude = F.floor(F.abs(amount), F.lit(3))
    hundredths = F.call_function(
        "div", magnitude * 200 + count, F.nullifzero(count * 2)
    )
    return F.signum(amount) * hundredths / 100


def _fits_decimal(amount: Column, decimal_type: DecimalType) -> Column:
    return F.abs(amount) < 10.0 ** (decimal_type.precision - decimal_type.scale)


def _split_amount(
    amount: Column, decimal_amount: Column, is_representable: Column
) -> Column:
    """Store the amount in ``exact`` if representable, otherwise in ``rest``. Preserve nulls."""
    exact = F.when(is_representable, decimal_amount).when(F.isnotnull(amount), 0)
    return make_money(exact, F.when(is_representable, 0.0).otherwise(amount), amount)
