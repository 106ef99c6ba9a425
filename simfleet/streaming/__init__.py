"""Structured Streaming forms of the incremental jobs, checkpointed and idempotent per micro-batch."""
