"""The health department's rules for which inspections are eligible for a letter grade."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import char, col, substring, when

# Inspection types have the format "PROGRAMME / KIND". These are the graded programmes and their kinds.
GRADED_PROGRAMMES = ("Cycle Inspection", "Pre-permit (Operational)")
INITIAL_INSPECTION = "Initial Inspection"
REINSPECTION = "Re-inspection"
REOPENING_INSPECTION = "Reopening Inspection"

# Grades that are publicly posted at the location. P and Z mean "grade pending"; N means "not graded".
POSTED_GRADES = ("A", "B", "C", "P", "Z")
KNOWN_GRADES = (*POSTED_GRADES, "N")
PENDING_GRADES = ("P", "Z")
LOW_GRADES = ("B", "C")

# Maximum penalty scores (inclusive) for grades A and B.
MAX_A_SCORE = 13
MAX_B_SCORE = 27


def inspection_types(*kinds: str) -> tuple[str, ...]:
    """Return the full inspection type names for ``kinds`` in each graded programme."""
    return tuple(
        f"{programme} / {kind}" for programme in GRADED_PROGRAMMES for kind in kinds
    )


def is_inspection_kind(*kinds: str) -> Column:
    """Check whether ``inspection_type`` exactly matches one of ``kinds`` in a graded programme."""
    return col("inspection_type").isin(*inspection_types(*kinds))


def is_gradable(max_initial_score: int = MAX_A_SCORE) -> Column:
    """Check whether an inspection is eligible for a grade: any follow-up, or an initial inspection scoring an A."""
    return is_inspection_kind(REINSPECTION, REOPENING_INSPECTION) | (
        is_inspection_kind(INITIAL_INSPECTION) & (col("score") <= max_initial_score)
    )


def is_graded() -> Column:
    """Check whether a row has a posted grade."""
    return col("grade").isin(*POSTED_GRADES)


def is_critical() -> Column:
    """Check whether a row's violation is flagged as critical."""
    return col("critical_flag") == "Critical"


def best_posted_grade() -> Column:
    """Aggregate a group to its alphabetically first posted grade, or null if it has none."""
    # A numeric min lets Spark use hash aggregation; a string min would fall back to sort aggregation.
    return char(F.min(when(is_graded(), F.ascii("grade"))))


def code_family(code: Column) -> Column:
    """Extract the health code section from a violation code, such as ``04`` from ``04L``."""
    return substring(code, 1, 2)
