"""Column expressions shared by the models, ingest and reports."""
