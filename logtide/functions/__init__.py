"""Column-level functions: decoding, JSON parsing, time handling and formatting.

Every function returns a Spark ``Column`` built from built-in expressions, so it
runs JVM-side inside whole-stage code generation; none is a Python UDF.
"""
