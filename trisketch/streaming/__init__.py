"""Structured Streaming jobs over stored text streams, with checkpointed, idempotent sinks."""
