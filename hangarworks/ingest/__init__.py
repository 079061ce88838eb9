"""Validation and cleaning rules for raw records, shared by batch loads and streams.

Each `validate_*` function returns one row per record: the target table's columns plus any
validation error. `filter_accepted` and `filter_rejected` in `operators.rules` split the result.
"""
