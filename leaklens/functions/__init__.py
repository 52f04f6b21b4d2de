"""Column expressions shared by the operators.

Everything here builds native Spark ``Column`` expressions, so cleaning and
statistics stay inside whole-stage code generation instead of Python.
"""
