"""wattspark: energy-use and emissions analytics on Spark.

Readings of electricity use per user and supplier are validated, corrected,
converted to CO2, compared, checked against monthly goals and alert
thresholds, prepared for reports and advice, and forecast per series — for
every user at once, with DataFrames, MLlib and Structured Streaming.
"""

__version__ = "0.1.0"
