"""Structured Streaming forms of the incremental jobs, each checkpointed and restartable."""
