"""roadcast: road-speed ingestion, per-minute aggregation and short-term forecasting on Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function (usable with
``DataFrame.transform``) built from Spark SQL expressions, so Catalyst can push
filters and prune columns down to the scan.  Only the seasonal ARIMA estimator
runs Python on executors, one bounded series per task group.

Times are zone-less wall-clock values.  Run jobs in a session whose
``spark.sql.session.timeZone`` is ``UTC`` so that a day is always 24 hours.
"""

__version__ = "0.1.0"
