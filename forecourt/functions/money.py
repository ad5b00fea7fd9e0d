"""Exact decimal aggregation of monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

MONEY_TYPE = "decimal(30,0)"


def exact_sum(amount_col: str) -> Column:
    """Sum a bigint amount column as a decimal to avoid overflow. Return null if every amount is null."""
    return F.sum(col(amount_col).cast("decimal(20,0)"))


def zero_if_null(total: Column | str) -> Column:
    """Replace a null total with 0 and cast to `MONEY_TYPE`."""
    return coalesce(total, lit(0)).cast(MONEY_TYPE)
