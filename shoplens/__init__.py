"""shoplens: real-time commerce analytics on Spark.

App logs and database change records become serving tables and reports:
daily active and new devices, revenue by day and hour, coupon-abuse alerts
over sliding windows, a sale-detail table joining orders, order lines and
users, member-document search, and the dashboard reports built on them.

Every operator is a function from DataFrames to a DataFrame built from Spark
built-in expressions, so the same logic runs on batch tables and, where the
operator allows it, on Structured Streaming input.
"""

__version__ = "0.1.0"
