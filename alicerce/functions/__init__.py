"""SQL expressions shared by the jobs.

Each expression is a Spark SQL string, so it takes one JVM call regardless of length and runs inside
whole-stage code generation. None depends on the session's time zone or ANSI mode.
"""
