"""Test data builders and comparison helpers."""
