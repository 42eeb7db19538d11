SELECT nullif(COLUMNS(*), '') FROM customer_master
