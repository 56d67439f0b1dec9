"""Data sources and sinks: feeds, CSV deliveries, extracts and stored tables."""
