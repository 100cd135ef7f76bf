"""Airline reservation and operations jobs on Spark DataFrames.

The package answers reservation questions for whole tables of requests at
once: booking round trips from delimited passenger lists, admitting flights
against their weekly schedules, finding vacant side-by-side seats, loading
staff and crew rows under key checks, and reporting on the stored tables.

Layout:
    sources    table schemas, reading and appending stored tables
    functions  column expressions shared by the operators
    operators  DataFrame-in, DataFrame-out building blocks
    plans      jobs of (spark, tables_dir) that read tables and return results
    streaming  Structured Streaming versions of the write jobs
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
