"""Structured Streaming forms of the cleaning job."""

from .trips import BatchPublisher, raw_file_stream, read_period_counts, stream_clean_trips, stream_period_counts

__all__ = ["BatchPublisher", "raw_file_stream", "read_period_counts", "stream_clean_trips", "stream_period_counts"]
