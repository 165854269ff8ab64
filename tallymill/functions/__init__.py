"""Column expressions for splitting text and parsing numbers and dates.

All of them are built-in Spark expressions, and none depends on the session's ANSI mode or time
zone. Unparseable text yields null.
"""
