"""Default job timestamps and access to the current time.

Jobs take the current time as an argument instead of reading it from Spark, so runs are
reproducible. All timestamps are timezone-naive UTC, like the order system's change timestamps.
"""

from datetime import UTC, datetime

# When the order system snapshot was taken; the default "now" for jobs that read the snapshot.
SNAPSHOT_TIME = datetime(2025, 12, 15)
# Default merge time for the change feed that follows the snapshot.
MERGE_TIME = datetime(2026, 1, 15)
# Watermark used before the first warehouse load.
INITIAL_WATERMARK = datetime(1900, 1, 1)


def now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)
