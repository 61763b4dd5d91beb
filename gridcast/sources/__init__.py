"""Readers and cleaners of raw landings, and table sinks."""
