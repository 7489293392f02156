"""Score buckets and code-to-label mappings."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower bounds of the audience-score buckets, best first; anything below the
# last bound, and a missing score, is 'Poor'.
RATING_BUCKETS = (("Excellent", Decimal("4.5")), ("Good", Decimal("4.0")),
                  ("Average", Decimal("3.0")))
LOWEST_BUCKET = "Poor"
BUCKET_ORDER = ("Excellent", "Good", "Average", "Poor")

# Order status codes and their labels; other codes have no label.
STATUS_LABELS = {"A": "Active", "I": "Inactive", "P": "Pending"}


def rating_category(score: Column | str) -> Column:
    """Bucket a decimal audience score; comparisons stay exact on the decimal.

    A NULL score matches no bound and falls through to 'Poor'.
    """
    c = F.col(score) if isinstance(score, str) else score
    expr = None
    for label, bound in RATING_BUCKETS:
        cond = c >= F.lit(bound)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(LOWEST_BUCKET))


def status_mapping(code: Column | str, labels: dict | None = None) -> Column:
    """Map codes to labels with a simple CASE; unmapped codes give NULL."""
    c = F.col(code) if isinstance(code, str) else code
    expr = None
    for key, label in (labels or STATUS_LABELS).items():
        cond = c == F.lit(key)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
