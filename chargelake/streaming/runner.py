"""Shared trigger and checkpoint setup for streaming queries."""

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def start_stream(
    writer: DataStreamWriter, lake_path: str, name: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that triggers every ``interval``. Without an interval, process all available data and stop."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{lake_path}/checkpoints/{name}")
        .trigger(**trigger)
        .start()
    )
