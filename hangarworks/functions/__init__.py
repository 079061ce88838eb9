"""Column expressions. Each helper takes and returns Spark SQL strings, for `selectExpr` or `expr`.

None of them depends on the session time zone, and none raises on invalid data in ANSI mode.
"""
