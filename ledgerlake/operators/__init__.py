"""Schema-independent DataFrame transforms."""

from ledgerlake.operators.aggregates import row_count, summarise
from ledgerlake.operators.conform import SchemaMismatch, conform, project, required_guard
from ledgerlake.operators.filters import active_only, lacking, require_present
from ledgerlake.operators.joins import (Lookup, enrich, fits_broadcast, lookup,
                                        lookup_as_of, measure, measure_many)
from ledgerlake.operators.preview import preview
from ledgerlake.operators.versions import duplicate_profile, latest_versions

__all__ = [
    "Lookup", "SchemaMismatch", "active_only", "conform", "duplicate_profile", "enrich",
    "fits_broadcast", "lacking", "latest_versions", "lookup", "measure",
    "lookup_as_of", "measure_many", "preview", "project", "require_present", "required_guard", "row_count",
    "summarise",
]
