"""Batch jobs that load and maintain the warehouse."""
