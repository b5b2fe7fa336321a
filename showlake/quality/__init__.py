"""Data quality checks for data that the pipeline would silently drop, fill or alter."""
