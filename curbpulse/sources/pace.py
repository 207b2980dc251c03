"""Rate limits and lookback settings for streaming sources."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date, timedelta


@dataclass(frozen=True)
class RateLimit:
    """The trigger ``interval`` and the maximum number of files or records per micro-batch.

    File topics treat days before ``unread_since`` as already consumed and skip listing them.
    """

    interval: timedelta = timedelta(0)
    max_files: int | None = None
    max_records: int | None = None
    unread_since: date | None = None

    def __post_init__(self) -> None:
        if any(
            limit is not None and limit < 1
            for limit in (self.max_files, self.max_records)
        ):
            raise ValueError(
                "a micro-batch must be allowed at least one file and one record"
            )

    @property
    def is_limited(self) -> bool:
        return self.max_files is not None or self.max_records is not None

    def in_files(self) -> RateLimit:
        """Return a copy without ``max_records``, for jobs that enforce that limit themselves."""
        return replace(self, max_records=None)

    def file_options(self) -> dict[str, str]:
        if self.max_records is not None:
            raise ValueError(
                "files are taken whole: limit the files, or pace their publisher"
            )
        limit_options = (
            {}
            if self.max_files is None
            else {"maxFilesPerTrigger": str(self.max_files)}
        )
        # By default, Spark silently skips files over a week older than the latest file it has read.
        return {**limit_options, "maxFileAge": "36500d"}

    def broker_options(self) -> dict[str, str]:
        if self.max_files is not None:
            raise ValueError("a broker has no files: limit the records")
        return (
            {}
            if self.max_records is None
            else {"maxOffsetsPerTrigger": str(self.max_records)}
        )
