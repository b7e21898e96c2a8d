"""Daily sales reporting on Apache Spark: ingest, validate, aggregate, chart and monitor."""
