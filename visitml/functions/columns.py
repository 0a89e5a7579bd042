"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they run inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def fill_null(column: Column | str, default) -> Column:
    """``COALESCE(x, default)``: NULL becomes the default, other values stay."""
    c = F.col(column) if isinstance(column, str) else column
    return F.coalesce(c, F.lit(default))


def one_of(column: str, values: list) -> Column:
    """Whether a column holds one of the values, among which NULL may be."""
    held = F.col(column).isin([v for v in values if v is not None])
    return held | F.col(column).isNull() if None in values else held


def bought(path: str = "totals.transactions") -> Column:
    """A session that bought: transactions above zero. NULL is not a purchase."""
    return F.coalesce(F.col(path) > 0, F.lit(False))


def is_first_visit() -> Column:
    return F.coalesce(F.col("totals.newVisits") == 1, F.lit(False))


def is_return_visit() -> Column:
    """A return visit carries no ``newVisits`` at all; ``newVisits = 0`` is neither."""
    return F.col("totals.newVisits").isNull()


def month_of(date_col: str = "date") -> Column:
    """``yyyyMM`` of a ``yyyyMMdd`` text date."""
    return F.substring(F.col(date_col), 1, 6)


def as_date(text_col: str) -> Column:
    """A ``yyyyMMdd`` text read as a date; malformed text fails the job."""
    return F.to_date(F.col(text_col), "yyyyMMdd")


def days_between(start_text: str, end_text: str) -> Column:
    """Calendar days from one ``yyyyMMdd`` text date to another."""
    return F.datediff(as_date(end_text), as_date(start_text)).cast("bigint")


def session_key(separator: str = "-", visitor: str = "fullVisitorId", visit: str = "visitId") -> Column:
    """Visitor id, separator and visit id as one text key.

    ``concat`` (not ``concat_ws``) keeps NULL visitors NULL. With an empty
    separator, ("4", 56) and ("45", 6) both give "456".
    """
    parts = [F.col(visitor)]
    if separator:
        parts.append(F.lit(separator))
    parts.append(F.col(visit).cast("string"))
    return F.concat(*parts)


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


# Grade boundaries of a model's ROC AUC, each a strict lower bound, best first.
GRADE_BOUNDARIES = [(0.9, "good"), (0.8, "fair"), (0.7, "decent"), (0.6, "not great")]
GRADE_OTHERWISE = "poor"


def grade(auc: Column) -> Column:
    """First matching branch wins; NULL matches none and grades as 'poor'."""
    expr = None
    for bound, label in GRADE_BOUNDARIES:
        cond = auc > F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(GRADE_OTHERWISE))


def grade_value(auc: float | None) -> str:
    """The same grade for a number on the driver."""
    if auc is None or auc != auc:
        return GRADE_OTHERWISE
    for bound, label in GRADE_BOUNDARIES:
        if auc > bound:
            return label
    return GRADE_OTHERWISE
