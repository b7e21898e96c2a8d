"""Reports on scheduled jobs: their definitions, runs and costs."""
