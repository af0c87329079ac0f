SELECT nullif(COLUMNS(*), '') FROM customer_financials
