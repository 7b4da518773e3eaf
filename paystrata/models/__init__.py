"""Machine learning models trained on payment data."""
