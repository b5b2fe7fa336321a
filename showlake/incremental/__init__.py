"""Incremental jobs that merge new batches into existing tables, and slowly changing dimensions."""
