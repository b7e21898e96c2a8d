"""Column expressions for money, dates, labels and JSON values."""
