"""Reports on stories, the source catalogue and lake operations."""
