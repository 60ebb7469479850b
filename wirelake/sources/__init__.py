"""Data sources: the live feed, landed responses, input tables and the legacy string-typed lake."""
