"""Business reports built on validated sales."""
