"""Readers for the source tables, export files and the order system."""
