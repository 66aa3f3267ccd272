"""Settings of a load run."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class LoadConfig:
    """Settings shared by the daily load, the backfill and the streaming ingest.

    ``max_loss_pct`` is a percentage: 0.1 allows one lost line in 1,000.
    ``archive_root`` of ``None`` skips archiving (no audit row is written
    for a skipped archive). ``marts`` names the marts rebuilt after a load.
    ``on_duplicate='fail'`` stops a load whose records repeat a
    (line_hash, ts) key instead of keeping one row per key.
    """

    max_loss_pct: float = 0.1
    compression: str = "zstd"
    row_group_rows: int = 100_000
    max_line_bytes: int = 10_000_000
    min_line_chars: int = 10
    keep_staging: bool = False
    archive_root: str | None = None
    archive_prefix: str = "access-logs"
    jdbc_batch_rows: int = 200_000
    on_duplicate: str = "drop"
    marts: tuple[str, ...] = field(default=("fct_requests_hourly", "fct_errors_daily"))

    def archive_base(self) -> str | None:
        """The archive directory, ``<root>/<prefix>``, or None when archiving is off."""
        if self.archive_root is None:
            return None
        root = self.archive_root.rstrip("/")
        return f"{root}/{self.archive_prefix}" if self.archive_prefix else root
