"""File-stream loading of landing folders (Structured Streaming)."""

from tableload.streaming.ingest import start_stream, stream_once

__all__ = ["start_stream", "stream_once"]
