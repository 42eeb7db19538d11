SELECT * FROM ${replace_partitions}
