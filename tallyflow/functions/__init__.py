"""Row-level functions. All modules except `balancing` use only Spark's built-in functions.

Functions ending in `_sql` return SQL expression strings for use in declared fields.
"""
