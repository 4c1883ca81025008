"""Row filters of the reports.

Parameters that default to something found in the data (the latest due date,
the whole span) are resolved as scalar subqueries, so the choice runs on the
cluster inside the same plan and nothing is collected by the caller.
"""

from collections.abc import Iterable

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prodtrack.functions.measures import STATUS_UNSCHEDULED, STATUSES

DEFAULT_STATUSES = [s for s in STATUSES if s != STATUS_UNSCHEDULED]


def as_date(day: date | str | None) -> date | None:
    """A day given as a date, a datetime or an ISO text; anything else raises."""
    if isinstance(day, datetime):
        return day.date()
    if day is None or isinstance(day, date):
        return day
    if isinstance(day, str):
        return date.fromisoformat(day)
    raise TypeError(f"not a day: {day!r}")


def _date_lit(d) -> Column:
    return d if isinstance(d, Column) else F.lit(d).cast("date")


def latest_due_date(clean_schedule: DataFrame) -> Column:
    """The latest due date of the clean schedule, as a scalar-subquery column."""
    return clean_schedule.agg(F.max("due_date")).scalar()


def earliest_due_date(clean_schedule: DataFrame) -> Column:
    return clean_schedule.agg(F.min("due_date")).scalar()


def resolve_day(clean_schedule: DataFrame, day=None) -> Column:
    """The given day, or by default the latest due date of the schedule (not today)."""
    return latest_due_date(clean_schedule) if day is None else _date_lit(day)


def filter_day(df: DataFrame, day) -> DataFrame:
    return df.where(F.col("due_date") == _date_lit(day))


def date_range(start=None, end=None):
    """Normalise a range: a start alone means that one day; nothing means everything."""
    if start is not None and end is None:
        end = start
    return start, end


def filter_date_range(df: DataFrame, start=None, end=None) -> DataFrame:
    """Rows with start <= due_date <= end (inclusive); null dates never pass."""
    start, end = date_range(start, end)
    out = df.where(F.col("due_date").isNotNull())
    if start is not None:
        out = out.where(F.col("due_date") >= _date_lit(start))
    if end is not None:
        out = out.where(F.col("due_date") <= _date_lit(end))
    return out


def filter_overdue(df: DataFrame, as_of) -> DataFrame:
    """Rows due strictly before ``as_of``."""
    return df.where(F.col("due_date") < _date_lit(as_of))


def filter_line(df: DataFrame, line=None) -> DataFrame:
    """Exact match on the line, or every row when no line is given."""
    return df if line is None else df.where(F.col("line") == F.lit(line))


def search_match(pattern: str, *columns: str) -> Column:
    """Case-insensitive (Unicode) regular-expression search over the given columns.

    Null values never match.  A blank pattern (empty or only white space)
    matches everything; any other pattern is used untrimmed.
    """
    if pattern is None or pattern.strip() == "":
        return F.lit(True)
    regex = "(?iu)" + pattern
    hits = [F.coalesce(F.col(c).rlike(regex), F.lit(False)) for c in columns]
    out = hits[0]
    for h in hits[1:]:
        out = out | h
    return out


def filter_status(board: DataFrame, statuses: Iterable[str] | None = None) -> DataFrame:
    """Keep the listed statuses; by default all but 'Sin programación'; an empty list keeps all."""
    statuses = DEFAULT_STATUSES if statuses is None else list(statuses)
    return board if not statuses else board.where(F.col("status").isin(statuses))


def scheduled_only(df: DataFrame) -> DataFrame:
    """Rows with planned batches: the day's work list and the plan-versus-actual series."""
    return df.where(F.col("plan_batches") > 0)
