"""Incremental landing: new runs merged into stored clean tables, as
Structured Streaming jobs that survive stops, restarts and replays."""
