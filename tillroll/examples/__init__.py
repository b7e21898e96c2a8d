"""Example task functions to use as templates for custom tasks."""
