SELECT * EXCLUDE (is_latest_unbroken) FROM ${statement_versions}
