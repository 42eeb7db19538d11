SELECT * FROM ${billing_mart}
