"""Data quality reports for the sales feed."""
