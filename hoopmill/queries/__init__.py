"""Every job and report, exposed as a function of a Spark session and a data directory.

These are the simplest entry points: each takes ``(spark, data_dir)`` and returns a DataFrame.
The directory contains input tables or is a warehouse root, and is never modified. A query that runs
a job does so as a dry run in a new scratch warehouse; to persist the result, run the job from
:mod:`hoopmill.plans` or from the command line.
"""
