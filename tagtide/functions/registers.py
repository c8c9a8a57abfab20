"""Single-register approximate distinct count (Flajolet and Martin, 1985).

A token's *register* is the number of trailing zero bits in its hash. The maximum register over n
distinct tokens is about log2(n), so two to that power estimates n. Registers merge with `max`, so
the estimate is unaffected by duplicates, row order and partitioning. Accuracy is low: the estimate
is always a power of two and is often several times too high or too low.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bitwise_not,
    call_function,
    conv,
    lit,
    md5,
    substring,
    when,
)

from tagtide.functions import ColumnOrName, as_column

HASH_BITS = 32


def hash32(token: ColumnOrName) -> Column:
    """Return the first 32 bits of the token's MD5, unsigned. This is portable across systems."""
    return conv(substring(md5(token), 1, 8), 16, 10).cast("bigint")


def trailing_zeros(number: ColumnOrName) -> Column:
    """Count the trailing zero bits of a BIGINT. Zero has no set bit, so it returns `HASH_BITS`."""
    number = as_column(number)
    trailing_mask = bitwise_not(number).bitwiseAND(number - 1)
    return (
        when(number == 0, HASH_BITS).otherwise(bit_count(trailing_mask)).cast("bigint")
    )


def register(token: ColumnOrName) -> Column:
    """Return a token's register value, from 0 to 32."""
    return trailing_zeros(hash32(token))


def estimate(max_register: ColumnOrName) -> Column:
    """Estimate the distinct count from a merged register."""
    one = lit(1).cast("bigint")
    return call_function("shiftleft", one, as_column(max_register).cast("int"))
