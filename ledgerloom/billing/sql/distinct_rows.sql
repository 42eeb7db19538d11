SELECT DISTINCT company, channel, division, segment FROM ${project_columns}
