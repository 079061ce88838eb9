"""Fleet maintenance analytics on Spark: load raw extracts, predict long repairs, report."""

__version__ = "0.2.0"
