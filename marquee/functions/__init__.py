"""Column expressions: everything here returns a ``Column`` and runs JVM-side."""

from marquee.functions.scores import rating_category, status_mapping, STATUS_LABELS
from marquee.functions.coerce import (
    parse_iso_date, coerce_decimal, fit_varchar, varchar_overflow, is_plain_decimal_text,
)

__all__ = [
    "rating_category", "status_mapping", "STATUS_LABELS", "parse_iso_date",
    "coerce_decimal", "fit_varchar", "varchar_overflow", "is_plain_decimal_text",
]
