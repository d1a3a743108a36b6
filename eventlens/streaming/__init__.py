"""Continuous jobs with Structured Streaming: checkpointed, restartable, idempotent sinks."""
