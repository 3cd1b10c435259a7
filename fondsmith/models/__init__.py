"""Models trained on the archive's history. Each is evaluated with a time-based train/test split."""

from fondsmith.models.record_type import suggest_record_type
from fondsmith.models.storage_time import estimate_storage_time

__all__ = [
    "estimate_storage_time",
    "suggest_record_type",
]
