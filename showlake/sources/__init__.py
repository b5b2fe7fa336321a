"""Readers for the show catalogue's source data: landed JSON files and parsed raw tables."""
