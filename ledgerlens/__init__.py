"""Customer, order and payment analytics on Spark.

The package turns raw, messy staging tables into a typed warehouse, audits the
raw rows against quality rules, reports on payment behaviour, derives
per-customer features, segments customers, predicts the segment of new
prospects and flags unusual customers and transactions.  Every job is a chain
of DataFrame functions that Spark plans and runs as one distributed job.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
