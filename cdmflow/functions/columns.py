"""Column expressions shared by the jobs. All are built-in Spark functions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Encounter classes, matched exactly (case-sensitive, untrimmed), that form
# visits of each kind.
INPATIENT_CLASSES = ("inpatient",)
EMERGENCY_CLASSES = ("emergency", "urgent", "urgentcare")
OUTPATIENT_CLASSES = ("ambulatory", "wellness", "outpatient")
# The original SQL rolls up 'urgent' but not 'urgentcare' into emergency visits.
EMERGENCY_CLASSES_AS_WRITTEN = ("emergency", "urgent")

# A plain decimal number: optional sign, digits with an optional point and
# fraction (or a point and digits), optional exponent. ASCII digits only.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_date(c) -> Column:
    """The calendar date of a date or timestamp column."""
    return F.to_date(col(c))


def at_midnight(c) -> Column:
    """A date as a zoneless timestamp at 00:00."""
    return F.to_date(col(c)).cast("timestamp_ntz")


def parse_decimal_text(c, as_written: bool = False) -> Column:
    """Text that is a plain signed decimal as the nearest double, else NULL.

    ``as_written`` casts without the guard, as the original SQL does: text
    that is no number fails the query, and values are rounded to float.
    """
    text = col(c)
    if as_written:
        return text.cast("float").cast("double")
    return F.when(text.rlike(DECIMAL_TEXT_PATTERN), text.try_cast("double"))


def recode(c, mapping: dict, default=None, cast: str | None = None) -> Column:
    """A simple CASE: ``mapping`` from value to code, ``default`` otherwise."""
    expr = None
    for key, value in mapping.items():
        cond = col(c) == F.lit(key)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    expr = expr.otherwise(F.lit(default)) if default is not None else expr
    return expr.cast(cast) if cast else expr


def typed_null(data_type: str) -> Column:
    return F.lit(None).cast(data_type)


def emergency_classes(as_written: bool = False) -> tuple[str, ...]:
    return EMERGENCY_CLASSES_AS_WRITTEN if as_written else EMERGENCY_CLASSES


def visit_group(c, as_written: bool = False) -> Column:
    """'IP', 'ER' or 'OP' for an encounter class, NULL for classes forming no visit."""
    return (F.when(col(c).isin(*INPATIENT_CLASSES), F.lit("IP"))
            .when(col(c).isin(*emergency_classes(as_written)), F.lit("ER"))
            .when(col(c).isin(*OUTPATIENT_CLASSES), F.lit("OP")))
