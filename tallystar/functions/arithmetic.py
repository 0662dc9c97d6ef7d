"""Exact decimal arithmetic for money, so that results do not depend on row order."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, try_mod

from tallystar.schemas import MONEY_TOTAL

_WIDE_DECIMAL = "decimal(38,2)"


def decimal_lit(number: Decimal | float | str) -> Column:
    """Create a decimal literal. A float literal would promote the whole expression to double."""
    return lit(Decimal(str(number)))


def money_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning null if there are none."""
    return F.sum(amount).cast(MONEY_TOTAL)


def money_or_zero(amount: Column | str) -> Column:
    """Cast the amount to `MONEY_TOTAL`, replacing null with 0."""
    return coalesce(amount, lit(0)).cast(MONEY_TOTAL)


def ratio(numerator: Column | str, denominator: Column | str, scale: int) -> Column:
    """Divide and round half away from zero; return null for a null operand or a zero denominator.

    Both operands must be counts or amounts with cent precision, and `scale` at most 3. Decimal
    division already rounds, so rounding again can cause a double-rounding error. Subtracting the
    remainder first truncates the quotient exactly to `scale + 1` decimal places.
    """
    dividend = _to_wide_decimal(numerator)
    divisor = _to_wide_decimal(denominator)
    remainder = try_mod(dividend, divisor * decimal_lit(Decimal(1).scaleb(-scale - 1)))
    return F.round(try_divide(dividend - remainder, divisor), scale).try_cast(
        f"decimal(22,{scale})"
    )


def percent(part: Column | str, total: Column | str, scale: int) -> Column:
    """Return `100 * part / total`, with the same rounding and null handling as `ratio`."""
    return ratio(_to_wide_decimal(part) * 100, total, scale)


def _to_wide_decimal(value: Column | str) -> Column:
    return (col(value) if isinstance(value, str) else value).cast(_WIDE_DECIMAL)
