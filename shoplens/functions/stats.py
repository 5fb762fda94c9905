"""Statistical expressions that stay defined on degenerate input.

Spark's ``corr`` and the variance functions either raise (ANSI mode) or return NaN on constant
or single-value input; reports here want NULL for an undefined statistic, so these helpers
build the statistic from ``regr_*`` / moment aggregates with ``try_divide``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pearson(x: str | Column, y: str | Column) -> Column:
    """Pearson r over rows where both are non-null; NULL below two pairs or if either side is
    constant. Inputs should already have NaN mapped to NULL."""
    x, y = _col(x), _col(y)
    sxy = F.regr_sxy(y, x)
    sxx = F.regr_sxx(y, x)
    syy = F.regr_syy(y, x)
    denom = F.sqrt(sxx * syy)
    return F.when(denom > 0, F.try_divide(sxy, denom))


def round_half_even(c: str | Column, digits: int = 2) -> Column:
    """Round the way NumPy does: scale, round half to even on the binary value, scale back.

    0.125 -> 0.12 and 1.015 -> 1.01 (1.015 * 100 is 101.49999...), unlike ``bround``.
    """
    scale = float(10 ** digits)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def rmse(label: str | Column, prediction: str | Column) -> Column:
    """Root mean squared error of a prediction column against a label column."""
    diff = _col(label) - _col(prediction)
    return F.sqrt(F.avg(diff * diff))
