"""Structured Streaming jobs that keep tables up to date, even when rows arrive out of order.

Some source rows arrive weeks late, so the jobs use no watermark and never drop late data. Without a watermark,
Spark's state store would grow unbounded, and it would shuffle all duplicates of a row to one task. The jobs keep
their state in tables instead, reducing each micro-batch before the shuffle and writing only the changed rows.
"""
