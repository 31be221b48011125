"""Structured Streaming jobs: file sources in, checkpointed sinks out, restartable without loss or repeats."""
