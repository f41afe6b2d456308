"""Generic DataFrame transformations with no finance-specific logic.

Column names are passed as parameters, and no operator sends an unbounded group to a single task.
Column names that start with an underscore are reserved for internal use.
"""
