"""Structured Streaming jobs for the capture path: landing broker records
as files, loading landed files, and keeping current state and history
right under late, replayed and out-of-order changes."""
