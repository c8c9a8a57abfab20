"""Column expressions that work on both batch and streaming DataFrames."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column. An existing Column is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def meets_min_ratio(
    count: ColumnOrName, total: ColumnOrName, min_ratio: Fraction
) -> Column:
    """Check whether `count` is at least `min_ratio` of `total`, without rounding error."""
    return (
        as_column(count) * min_ratio.denominator
        >= as_column(total) * min_ratio.numerator
    )
