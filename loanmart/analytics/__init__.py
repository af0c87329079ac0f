"""Credit-risk reports on the portfolio, its loans and borrowers, and the feature store."""
