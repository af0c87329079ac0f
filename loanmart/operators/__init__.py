"""Reusable DataFrame transformations: datamart business rules and skew-safe joins and ranking."""
