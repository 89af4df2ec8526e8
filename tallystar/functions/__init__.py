"""Column expressions that use only Spark built-in functions, so they benefit from codegen.

A column passed as a string can be a column name or a SQL expression.
"""
