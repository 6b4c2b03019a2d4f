"""tidewatch: analyses of many activity time series at once, on Spark.

A readings table has one row per reading: ``ds`` (``timestamp_ntz``), ``y``
(``decimal(10,2)``) and ``unique_id`` (``bigint``).  Every analysis is a
function from DataFrames to a DataFrame built only from built-in Spark
expressions, so Catalyst plans, prunes and pushes down the whole job.
"""

__version__ = "0.1.0"
