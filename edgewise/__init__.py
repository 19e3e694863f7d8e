"""Follower-graph analytics on PySpark.

An edge ``src -> dst`` means that user ``src`` follows user ``dst``. Operators take a DataFrame with
these two columns and return a DataFrame; jobs and streams wrap them with input and output.
"""

__version__ = "0.1.0"
