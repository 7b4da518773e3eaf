"""Data quality checks on raw inputs and audits of pipeline outputs."""
