"""Retail case: receipt-line cleaning, profiles and sales segments."""
