SELECT nullif(COLUMNS(*), '') FROM customer_attributes
