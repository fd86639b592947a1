"""The merchant's predefined queries. Each takes a Spark session and a data directory, and returns a DataFrame.

Each query runs the production job with its usual settings. Job output goes to a temporary directory that lasts for
the session; the input tables are never modified. Each module has a companion `*_sql` module with equivalent DuckDB
queries for the results that can be expressed in SQL, and the tests compare the two.
"""
