"""Labels for grades and concentration bands."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# The official names of the composite grades: good, moderate, bad, very bad; and "not measured".
GRADE_LABELS = {1: "좋음", 2: "보통", 3: "나쁨", 4: "매우나쁨"}
NOT_MEASURED = "미측정"

# The bounds of the moderate PM2.5 band, in μg/m³.
MODERATE_LOW = 15.0
MODERATE_HIGH = 35.0


def grade_label(
    grade: Column, labels: Mapping[int, str] = GRADE_LABELS, default: str = NOT_MEASURED
) -> Column:
    """Return the label for a grade, or ``default`` if the grade is null or unmapped."""
    cases = [F.when(grade == value, label) for value, label in labels.items()]
    return F.coalesce(*cases, F.lit(default))


def band_label(
    value: Column, low: float = MODERATE_LOW, high: float = MODERATE_HIGH
) -> Column:
    """Label a value as ``below``, ``within`` (inclusive) or ``above`` the band; null stays null."""
    return (
        F.when(value < low, "below")
        .when(value <= high, "within")
        .when(value > high, "above")
    )
