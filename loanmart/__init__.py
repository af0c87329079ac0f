"""Loan-default datamart on Spark: from raw lending extracts to labels, features and reports."""

__version__ = "0.1.0"
