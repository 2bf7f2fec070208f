"""Streaming jobs over the shelf change log (see :mod:`shelfspark.streaming.shelf_stream`)."""

from shelfspark.streaming.shelf_stream import (
    stream_challenge_progress,
    stream_completions,
    stream_read_counts,
    stream_shelf_state,
)

__all__ = ["stream_challenge_progress", "stream_completions", "stream_read_counts", "stream_shelf_state"]
