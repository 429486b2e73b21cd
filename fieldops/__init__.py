"""Field-service job analytics on Spark.

Dashboard views, time-series insights and forecasts, technician recommendation and
assignment, record validation and bulk command processing, and change-log streaming, all as
DataFrame jobs.
"""
