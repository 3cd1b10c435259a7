"""Run configuration. It includes the run timestamp so that runs are reproducible."""

import json
from collections.abc import Mapping
from dataclasses import dataclass, field, fields
from datetime import UTC, date, datetime

_TIMESTAMP_FIELDS = {"as_of", "train_before"}


def _default_staging_folders() -> dict[str, str]:
    return {
        "AURORA": "intake",
        "DIGITIZATION": "scans",
        "AV_DIGITIZATION": "scans/av",
        "LEGACY_DIGITAL": "legacy",
    }


@dataclass(frozen=True)
class Settings:
    """Settings that vary by archive or by run.

    Attributes:
        as_of: The run timestamp. Rights are evaluated on its date, and it is set on new records.
        accession_year: The year of new accession numbers. Defaults to the year of `as_of`.
        repository_id: The catalogue repository that receives new records.
        service: The service name used in cataloguing status messages.
        intake_url: The base URL of intake records; links are normalised to it.
        manifest_url: The public viewer's base URL for manifests.
        download_url: The public viewer's base URL for file downloads.
        staging_folders: Staging folders keyed by origin, upper-cased with `_` for spaces.
        started_status: The intake status of an accession that has a catalogue record.
        complete_status: The intake status of a transfer that is fully catalogued.
        index_delay_seconds: The maximum delay before a changed agent appears in the search index.
        response_seconds: The lateness threshold for starting a request, finishing an attempt
            and enqueuing a message.
        train_before: The train/test cutoff. Models train on earlier data and test on the rest.
        files_per_batch: The maximum number of input files per micro-batch.
        poll_seconds: How often a stream polls for new files. When unset, it processes the
            available files and stops. A polling stream runs each batch as of the current time.
    """

    as_of: datetime = datetime(2025, 7, 1, tzinfo=UTC)
    accession_year: int | None = None
    repository_id: int = 2
    service: str = "cataloguing"
    intake_url: str = "https://intake.example/api"
    manifest_url: str = "https://viewer.example/manifests"
    download_url: str = "https://viewer.example/files"
    staging_folders: Mapping[str, str] = field(default_factory=_default_staging_folders)
    started_status: int = 30
    complete_status: int = 90
    index_delay_seconds: int = 360
    response_seconds: int = 3600
    train_before: datetime = datetime(2025, 1, 1, tzinfo=UTC)
    files_per_batch: int = field(default=1000, compare=False)
    poll_seconds: int | None = field(default=None, compare=False)

    def __post_init__(self) -> None:
        for name in _TIMESTAMP_FIELDS:
            if getattr(self, name).utcoffset() is None:
                raise ValueError(
                    f"{name} needs a UTC offset, as in 2025-07-01T00:00:00Z"
                )

    @classmethod
    def from_json(cls, text: str) -> "Settings":
        """Parse settings from a JSON object, using defaults for missing keys."""
        values = json.loads(text)
        for name in values.keys() & _TIMESTAMP_FIELDS:
            values[name] = datetime.fromisoformat(values[name])
        return cls(**values)

    def affecting_results(self) -> dict[str, object]:
        """Return the settings that must not change when a run is resumed, as JSON values."""
        values = {f.name: getattr(self, f.name) for f in fields(self) if f.compare}
        timestamps = {name: values[name].isoformat() for name in _TIMESTAMP_FIELDS}
        return values | timestamps | {"staging_folders": dict(self.staging_folders)}

    @property
    def moment(self) -> str:
        return self.as_of.isoformat()

    @property
    def day(self) -> date:
        return self.as_of.date()

    @property
    def year(self) -> int:
        return self.accession_year or self.as_of.year

    @property
    def repository(self) -> str:
        return f"/repositories/{self.repository_id}"


DEFAULTS = Settings()
