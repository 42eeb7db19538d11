SELECT * EXCLUDE (opening) FROM ${opening_balance}
