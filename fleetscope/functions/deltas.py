"""Counter-delta rules.

Monitor counters are cumulative. Two rules turn them into per-interval values:

* ``metric_delta`` -- the baseline rule: any fall of the counter is taken as a wrap
  past 2^63 - 1, so the delta is ``curr + (2^63 - 1 - base)``.
* ``restart_delta`` -- the interval rule: any fall is a restart of the counter, so the
  delta is the current value itself.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetscope.functions.numeric import col

#: Largest value of a 64-bit counter, the wrap point of the baseline rule.
MAX_COUNTER = 9223372036854775807


def metric_delta(curr, base, has_baseline) -> Column:
    """``curr`` without a baseline row; ``curr - base`` when ``base <= curr``; else the wrap value.

    A null ``curr`` gives null, and so does a null ``base`` in a baseline row. The wrap branch keeps the brackets so that no
    intermediate value exceeds the 64-bit range.
    """
    c, b = col(curr), col(base)
    return (F.when(~col(has_baseline), c)
            .when(b <= c, c - b)
            .otherwise(c + (F.lit(MAX_COUNTER) - b)))


def restart_delta(curr, prev) -> Column:
    """``curr - prev``, or ``curr`` when the counter fell (restart or wrap); null if either is null."""
    c, p = col(curr), col(prev)
    return F.when(c < p, c).otherwise(c - p)
