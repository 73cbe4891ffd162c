"""Subscription churn analytics on Apache Spark.

From members, payments and daily listening logs the package derives churn labels, builds
per-user features and sequences, profiles cohorts, and trains, tunes and applies classifiers.
Runnable jobs live in ``plans`` and ``streaming``; everything else transforms DataFrames.
"""

__version__ = "0.1.0"
