"""SQL expressions that compress long gaps, so the size of a packed series does not depend on its time span.

Within a gap, forward-filled values are constant and calendar features repeat weekly. Only a few weeks of a
long gap are therefore stored, one of which represents all the identical omitted weeks. Sums over the history
weight that week by its number of occurrences, which matches the uncompressed result. A single outlier record
dated year 1 thus adds about a thousand elements instead of seventeen million.

The expressions use these panel columns:

``span``       the uncompressed history length in hours; ``n_hours`` is the compressed length
``folds``      per long gap, the ``start`` index of the representative week and the number of omitted ``weeks``
``repeated``   the hours of those weeks: index ``t``, uncompressed index ``clock`` and omitted repeat count ``more``
"""

import math

from gridweek.functions.arrays import let, total
from gridweek.functions.clock import HOURS_PER_WEEK as WEEK
from gridweek.functions.columns import struct_expr
from gridweek.settings import RUNUP

# For the hour at index ``t``: its uncompressed offset from the first hour, and the number of omitted hours it represents.
CLOCK = f"aggregate(folds, t, (hour, gap) -> hour + IF(t >= gap.start + {WEEK}, {WEEK} * gap.weeks, 0))"
MORE = f"aggregate(folds, 0, (more, gap) -> more + IF(t >= gap.start AND t < gap.start + {WEEK}, gap.weeks, 0))"
REPEATED = f"""flatten(transform(folds, own -> transform(
    sequence(own.start, own.start + {WEEK - 1}), t -> {struct_expr(t="t", clock=CLOCK, more="own.weeks")})))"""


def find_gaps(hours: str, end: str, horizon: int) -> str:
    """Return SQL for the long gaps up to ``end``, each with its preceding hour (``after``) and the ``weeks`` to omit.

    Each gap retains one lookback window and two horizons, so compression does not affect lags or summaries. The omitted
    length is a multiple of both the horizon and a week, so horizon boundaries match those of the uncompressed history.
    """
    retained_weeks = RUNUP // WEEK + 2 * math.ceil(horizon / WEEK)
    step_weeks = math.lcm(horizon, WEEK) // WEEK
    omitted_weeks = f"int(((least(get(stamps, i + 1), {end} + 1) - hour) DIV {WEEK} - {retained_weeks}) DIV {step_weeks}) * {step_weeks}"
    gaps = f"transform(stamps, (hour, i) -> IF({omitted_weeks} > 0, {struct_expr(after='hour', weeks=omitted_weeks)}, NULL))"
    return let("stamps", hours, f"filter({gaps}, gap -> gap IS NOT NULL)")


def compressed_hour_index(hour: str) -> str:
    """Return SQL for an hour's index after removing the omitted weeks listed in the ``gaps`` column."""
    return f"aggregate(gaps, {hour}, (packed, gap) -> packed - IF(gap.after < {hour}, {WEEK} * gap.weeks, 0))"


def gap_folds_expr(first_hour: str) -> str:
    start = f"{compressed_hour_index('own.after')} - {first_hour} + {RUNUP + 1}"
    return f"transform(gaps, own -> {struct_expr(start=start, weeks='own.weeks')})"


def gap_weighted(values: str, first: int = 0) -> str:
    """Return SQL that extends a history array starting at index ``first`` so dot products include the omitted hours."""
    weighted_repeats = (
        f"transform(repeated, hour -> sqrt(hour.more) * packed[hour.t - {first}])"
    )
    return let(
        "packed",
        values,
        f"IF(size(repeated) = 0, packed, concat(packed, {weighted_repeats}))",
    )


def past_mean(values: str, first: int = 0) -> str:
    """Return SQL for the mean of a history array, including omitted hours. The result is exact for a constant array."""
    gap_deviation_sum = total(
        "repeated", f"value.more * (sample[value.t - {first}] - base)"
    )
    deviation_sum = f"{total('sample', 'value - base')} + {gap_deviation_sum}"
    return let(
        "sample",
        values,
        let(
            "base",
            "get(sample, 0)",
            f"base + try_divide({deviation_sum}, span - {first})",
        ),
    )


def past_root_mean_square(values: str, first: int = 0) -> str:
    return f"sqrt(try_divide({total(gap_weighted(values, first), 'value * value')}, greatest(span - {first}, 0)))"
