"""Column functions: JSON typing, UTC time arithmetic and text formats.

Everything here builds Spark expressions from built-in functions, so it stays
inside whole-stage code generation and never calls back into Python.
"""
