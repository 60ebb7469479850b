"""Streaming jobs whose stored results do not depend on how rows are ordered or batched."""
