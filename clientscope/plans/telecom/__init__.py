"""Telecom case: subscriber staging, charge distribution and churn profiles."""
