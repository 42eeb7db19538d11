"""Master data that business teams maintain in workbooks: sales targets, customer cards and material groups."""
