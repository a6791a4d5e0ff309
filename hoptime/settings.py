"""Job settings and their defaults."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

# Minimum sample count for a bucket's statistics to be considered reliable.
MIN_BUCKET_SAMPLES = 5

# Default cutoff for jobs that split the history into "before" and "after" periods.
DEFAULT_SPLIT = datetime(2025, 4, 21, tzinfo=timezone.utc)

DEFAULT_LOCAL_TIMEZONE = "America/Toronto"


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class TrackerSettings:
    """Settings for detecting segments from vehicle reports.

    Attributes:
        min_seconds: Minimum segment duration to store, inclusive.
        max_seconds: Maximum segment duration to store, inclusive.
        idle_seconds: Expire state for vehicles not polled within this time; None disables expiry.
        route_id: Track only reports for this route; None tracks all.
        direction_id: Track only reports in this direction; None tracks all.
        slice_seconds: Maximum time span per vehicle that one task sorts. Does not affect results.
    """

    min_seconds: int = 10
    max_seconds: int = 3600
    idle_seconds: int | None = None
    route_id: str | None = None
    direction_id: str | None = None
    slice_seconds: int = 900

    def __post_init__(self) -> None:
        _require(
            0 <= self.min_seconds <= self.max_seconds,
            "need 0 <= min_seconds <= max_seconds",
        )
        _require(
            self.idle_seconds is None or self.idle_seconds > 0, "need idle_seconds > 0"
        )
        _require(self.slice_seconds > 0, "need slice_seconds > 0")


@dataclass(frozen=True)
class CleaningSettings:
    """Thresholds for selecting valid samples from stored segments and flagging outliers.

    Attributes:
        min_seconds: Minimum valid segment duration, inclusive.
        max_seconds: Maximum valid segment duration, inclusive. Stricter than the tracker's bound,
            so that it can be relaxed later without collecting the data again.
        z_cutoff: A sample whose absolute modified z-score exceeds this is an outlier.
    """

    min_seconds: int = 10
    max_seconds: int = 1800
    z_cutoff: float = 6.0

    def __post_init__(self) -> None:
        _require(
            0 < self.min_seconds <= self.max_seconds,
            "need 0 < min_seconds <= max_seconds",
        )
        _require(self.z_cutoff > 0, "need z_cutoff > 0")


@dataclass(frozen=True)
class StreamSettings:
    """Trigger, output partitioning and batch size settings for a streaming job.

    Attributes:
        poll_seconds: Micro-batch trigger interval; None processes the available data and stops.
        period_hours: Event-time span of one partition of an updated table. A micro-batch
            rewrites the partitions that it touches, so keep this close to the time span of a
            batch. It must not change for the lifetime of an output directory.
        batch_bytes: Soft limit on input bytes per micro-batch. Excess input is deferred.
    """

    poll_seconds: int | None = 30
    period_hours: int = 1
    batch_bytes: int = 4 << 30

    def __post_init__(self) -> None:
        _require(
            self.poll_seconds is None or self.poll_seconds > 0, "need poll_seconds > 0"
        )
        _require(self.period_hours > 0, "need period_hours > 0")
        _require(self.batch_bytes > 0, "need batch_bytes > 0")
