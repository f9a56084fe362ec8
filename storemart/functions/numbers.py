"""Money and ratio expressions. Amounts stay decimal; ratios are doubles computed from exact sums."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from storemart.functions.columns import ColumnOrName, as_column
from storemart.functions.text import SPACE

MONEY_TYPE = DecimalType(18, 2)
MONEY_TOTAL_TYPE = DecimalType(38, 2)


def coalesce_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(value, F.lit(0))


def coalesce_money(amount: ColumnOrName) -> Column:
    """Replace a null amount with 0 and cast to `MONEY_TOTAL_TYPE`."""
    return coalesce_zero(amount).cast(MONEY_TOTAL_TYPE)


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Divide without rounding, returning null if either operand is null or the denominator is 0."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a manually entered amount such as `KES 15,000` or `15K`; null if it is invalid or overflows.

    Only digits and dots are kept, so a minus sign is dropped and `Ksh. 15,000` parses as 0.15. The thousands
    suffix is converted to an exponent so that it applies before the amount is rounded to cents.
    """
    mantissa = F.regexp_replace(text, "[^0-9.]+", "")
    exponent = F.when(as_column(text).rlike(rf"[Kk]{SPACE}*+\z"), "E3").otherwise("")
    return F.concat(mantissa, exponent).try_cast(MONEY_TYPE)
