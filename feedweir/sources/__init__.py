"""Data sources and sinks: the feed API, landing directories and the warehouse."""
