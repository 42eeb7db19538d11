SELECT * FROM ${trial_movements}
