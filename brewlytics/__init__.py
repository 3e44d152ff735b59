"""Set-based retail order and stock analytics on Spark DataFrames.

Operators take and return DataFrames (``brewlytics.operators``), jobs read a
table folder and run an operator end to end (``brewlytics.plans``), and the
continuous forms run on Structured Streaming (``brewlytics.streaming``).
"""

__version__ = "0.1.0"
