"""Measures and classifications of plan against production.

Percentages are rounded half to even, computed as the double
``actual / plan * 100`` in that order, so that they agree with the figures
users see in the reports.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Board statuses, in the order their rules are tried.
STATUS_UNSCHEDULED = "Sin programación"
STATUS_PENDING = "Pendiente"
STATUS_DONE = "Completado"
STATUS_IN_PROGRESS = "En proceso"
STATUSES = [STATUS_UNSCHEDULED, STATUS_PENDING, STATUS_IN_PROGRESS, STATUS_DONE]

# Progress bands of the completion reports: lower bound and label, first match wins.
PROGRESS_BANDS = [(100, "Completado"), (75, "Avanzando"), (50, "En proceso")]
PROGRESS_BAND_FLOOR = "Crítico"

# Bands of the day's progress bar (unrounded percent): >= 80, >= 40, otherwise.
DAY_BANDS = [(80, "high"), (40, "medium")]
DAY_BAND_FLOOR = "low"

# Bands of the board table cells: >= 100, >= 50, > 0, otherwise.
TABLE_BANDS = [(100, "complete"), (50, "half")]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pending(plan, actual, scale=None) -> Column:
    """Plan minus actual, floored at 0; rounded half-even to ``scale`` places if given."""
    diff = F.greatest(_col(plan) - _col(actual), F.lit(0))
    return F.bround(diff, scale) if scale is not None else diff


def _ratio_pct(actual, plan) -> Column:
    return _col(actual).cast("double") / _col(plan).cast("double") * F.lit(100.0)


def completion_pct(actual, plan, zero=0.0) -> Column:
    """actual / plan * 100 rounded half-even to one place, uncapped; ``zero`` without a plan."""
    return F.when(_col(plan) != 0, F.bround(_ratio_pct(actual, plan), 1)).otherwise(F.lit(zero).cast("double"))


def capped_pct(actual, plan) -> Column:
    """actual / plan * 100 clipped to 0..100, then rounded half-even to one place.

    A zero plan is decided first: 0/0 gives null, a positive actual 100 and a
    negative one 0, the limits the clipped ratio tends to.
    """
    a, p = _col(actual), _col(plan)
    on_zero = (F.when(a == 0, F.lit(None).cast("double"))
               .when(a > 0, F.lit(100.0)).otherwise(F.lit(0.0)))
    clipped = F.least(F.greatest(_ratio_pct(a, p), F.lit(0.0)), F.lit(100.0))
    return F.when(p == 0, on_zero).otherwise(F.bround(clipped, 1))


def production_status(plan_batches, actual_batches) -> Column:
    """Board status from batches: no plan, nothing made, nothing pending, in progress."""
    p, a = _col(plan_batches), _col(actual_batches)
    return (F.when(p == 0, STATUS_UNSCHEDULED)
            .when(a == 0, STATUS_PENDING)
            .when(p - a <= 0, STATUS_DONE)
            .otherwise(STATUS_IN_PROGRESS))


def _bands(c, bounds, floor, strict_last=None) -> Column:
    c = _col(c)
    expr = None
    for bound, label in bounds:
        expr = F.when(c >= bound, label) if expr is None else expr.when(c >= bound, label)
    if strict_last is not None:
        expr = expr.when(c > 0, strict_last)
    return expr.otherwise(floor)


def progress_band(pct) -> Column:
    """'Completado' >= 100, 'Avanzando' >= 75, 'En proceso' >= 50, else (null too) 'Crítico'."""
    return _bands(pct, PROGRESS_BANDS, PROGRESS_BAND_FLOOR)


def day_band(pct, plan_batches) -> Column:
    """'high' >= 80, 'medium' >= 40, else 'low'; null when there is no plan."""
    return F.when(_col(plan_batches) != 0, _bands(pct, DAY_BANDS, DAY_BAND_FLOOR))


def table_band(pct) -> Column:
    """'complete' >= 100, 'half' >= 50, 'started' > 0, else 'none'."""
    return _bands(pct, TABLE_BANDS, "none", strict_last="started")


def quantity_variance(actual, plan) -> Column:
    """Signed actual minus plan, rounded half-even to two places."""
    return F.bround(_col(actual) - _col(plan), 2)


def variance_class(variance) -> Column:
    """'over' above zero, 'under' below, otherwise 'even'."""
    v = _col(variance)
    return F.when(v > 0, "over").when(v < 0, "under").otherwise("even")
