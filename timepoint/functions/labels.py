"""Display labels for route types and stop-by-stop paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Labels for GTFS route types, and the fallback for unmapped types.
ROUTE_TYPES = {3: "Bus"}
OTHER_ROUTE_TYPE = "Other"

# Formatting for full paths and truncated path previews.
PATH_SEPARATOR = " → "
PREVIEW_SEPARATOR = " -> "
PREVIEW_STOPS = 5
PREVIEW_ENDING = " ..."


def route_type_label(route_type_col: str) -> Column:
    """Map a route type to its label, using the fallback for null and unmapped types."""
    label_cases = (
        F.when(F.col(route_type_col) == code, label)
        for code, label in ROUTE_TYPES.items()
    )
    return F.coalesce(*label_cases, F.lit(OTHER_ROUTE_TYPE))


def path_text(names_col: str) -> Column:
    """Join an array of stop names into a path string, preserving order."""
    return F.array_join(names_col, PATH_SEPARATOR)


def path_preview(names_col: str) -> Column:
    """Join the first ``PREVIEW_STOPS`` stop names, appending an ellipsis if the path is truncated."""
    preview = F.array_join(F.slice(names_col, 1, PREVIEW_STOPS), PREVIEW_SEPARATOR)
    return F.concat(
        preview,
        F.when(F.array_size(names_col) > PREVIEW_STOPS, PREVIEW_ENDING).otherwise(""),
    )
