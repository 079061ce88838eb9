"""Read-only fleet reports that return DataFrames ready for charts or tables."""
