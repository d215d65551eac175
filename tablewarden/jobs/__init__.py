"""Batch jobs that write output: configure runs, hooks, file ingestion and masked table publishing."""
