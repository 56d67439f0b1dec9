"""Data profiling of the raw feeds, used to justify the cleaning rules."""
