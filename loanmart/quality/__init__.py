"""Data quality audits that report what the datamart's rules silently drop, impute or duplicate."""
