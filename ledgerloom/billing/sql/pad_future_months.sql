SELECT * EXCLUDE (is_placeholder) FROM ${padded_mart} WHERE is_placeholder
