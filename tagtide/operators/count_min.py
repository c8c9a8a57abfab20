"""A count-min sketch (Cormode and Muthukrishnan, 2005) stored as a table of counters.

Every token increments one counter in each layer. Its estimate is the minimum of those counters,
which never underestimates, and overestimates only if it has a hash collision in every layer.
Sketches with the same dimensions merge by summing their counters.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    pmod,
    posexplode,
    xxhash64,
    zeroifnull,
)


@dataclass(frozen=True)
class CountMinConfig:
    """The dimensions of a sketch. With the defaults, fewer than one estimate in 10,000 is too high
    by more than 0.01% of all occurrences.
    """

    layers: int = 5
    width: int = 1 << 16

    def summarize(self, tokens: DataFrame, token_col: str) -> DataFrame:
        """Build the sketch's non-zero counters: `layer`, `cell` and `hits`."""
        cells = tokens.select(self._cells(token_col)).groupBy("layer", "cell")
        return cells.agg(count("*").alias("hits"))

    def estimate(
        self, counters: DataFrame, query_tokens: DataFrame, token_col: str
    ) -> DataFrame:
        """Return the `count_estimate` of each distinct token in `query_tokens`."""
        joined = query_tokens.select(token_col, self._cells(token_col)).join(
            counters, ["layer", "cell"], "left"
        )
        return joined.groupBy(token_col).agg(
            F.min(zeroifnull("hits")).alias("count_estimate")
        )

    @staticmethod
    def total(counters: DataFrame) -> Column:
        """Return the exact number of occurrences in the sketch as a scalar subquery."""
        return counters.where(col("layer") == 0).agg(zeroifnull(F.sum("hits"))).scalar()

    def _cells(self, token_col: str) -> Column:
        hashes = (xxhash64(lit(layer), token_col) for layer in range(self.layers))
        cells = array(*(pmod(value, lit(self.width)) for value in hashes))
        return posexplode(cells).alias("layer", "cell")
