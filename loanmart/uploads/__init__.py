"""Validation, parsing and schema inference for CSV files uploaded by branches."""
