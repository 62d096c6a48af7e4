"""Structured Streaming jobs for the stateful and incremental operators."""
