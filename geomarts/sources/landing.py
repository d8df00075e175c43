"""Landing deliveries: raw event rows with their receipt time and delivery file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from geomarts.sources.events import require_event_columns


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Read landing rows; they carry ``received_at`` and ``source_file`` besides the event."""
    raw = spark.read.parquet(path)
    missing = [c for c in ("received_at", "source_file") if c not in raw.columns]
    if missing:
        raise ValueError(f"landing lacks required columns: {', '.join(missing)}")
    return require_event_columns(raw)
