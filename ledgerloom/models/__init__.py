"""Estimation, forecasting and scoring models for ledger and billing data."""
