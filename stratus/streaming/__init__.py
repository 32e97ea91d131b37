"""Structured Streaming: message decoding, windowed statistics, idempotent table sinks."""
