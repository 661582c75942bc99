"""Duration aggregates whose buffers stay small regardless of the number of rows per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def exact_median(duration_col: str, frequency_col: str | None = None) -> Column:
    """Return the exact median, averaging the two middle values. Rows are weighted by ``frequency_col`` if given.

    Spark keeps one counter per distinct value and merges these before the shuffle. Timetables are in whole
    seconds, so even an edge with billions of hops needs a few thousand counters at most.
    """
    return F.percentile(duration_col, 0.5, F.col(frequency_col) if frequency_col else 1)


def approx_quantiles(duration_col: str, probabilities: Sequence[float]) -> Column:
    """Return an array of approximate quantiles, computed from a sketch of bounded size."""
    return F.percentile_approx(
        F.col(duration_col).cast("double"), list(probabilities), QUANTILE_ACCURACY
    )
