"""Colours and labels for maps and charts."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    format_number,
    format_string,
    lit,
    when,
)

# Marker colours by grade, the fallback colour, and the tooltip template.
GRADE_COLORS = {"A": "green", "B": "orange", "C": "red"}
OTHER_COLOR = "gray"
TOOLTIP_FORMAT = "%s<br>Phone: %s<br>Grade: %s"


def grade_color(grade: Column) -> Column:
    """Map a grade to its marker colour. Pending, unknown and null grades are gray."""
    colors = [when(grade == letter, color) for letter, color in GRADE_COLORS.items()]
    return coalesce(*colors, lit(OTHER_COLOR))


def marker_tooltip(dba: Column, phone: Column, grade: Column) -> Column:
    """Format a marker tooltip, showing nulls as ``None``. Values are not escaped, so treat the result as untrusted."""
    return format_string(
        TOOLTIP_FORMAT, *[coalesce(field, lit("None")) for field in (dba, phone, grade)]
    )


def percent_label(percent: Column) -> Column:
    """Format a percentage with one decimal place and a percent sign, using half-even rounding."""
    return concat(format_number(percent, 1), lit("%"))
