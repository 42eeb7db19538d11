"""Personnel cost: plan, headcount and actual cost per cost centre."""
