"""Models that predict which maintenance events will stay open for more than 48 hours."""
