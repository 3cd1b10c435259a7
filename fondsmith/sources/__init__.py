"""Data sources and sinks: schemas, input tables and output folders."""
