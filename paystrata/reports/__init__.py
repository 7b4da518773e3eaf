"""Fraud reports built on the star schema."""
