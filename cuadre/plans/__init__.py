"""Batch jobs that write to the warehouse: ingestion, repairs, budget upserts and report publishing."""
