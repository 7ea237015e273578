"""Packaged jobs: each takes a Spark session and the folder holding the tables
and returns the job's result as a DataFrame, with default parameters from
``wattspark.plans.defaults``. The operators they compose live in
``wattspark.operators``."""
