"""Column expressions: pure functions from Columns to a Column.

They compile into Catalyst expressions, so they stay inside whole-stage code
generation and never call back into Python.
"""
