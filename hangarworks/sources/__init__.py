"""Data sources and sinks: raw folders, export formats and the warehouse."""
