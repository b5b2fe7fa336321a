"""Helpers for injecting a failure at a specific point in a job."""

from __future__ import annotations

from contextlib import AbstractContextManager
from itertools import count
from unittest.mock import patch


class InjectedFailure(Exception):
    """Raised to simulate a job failure."""


def inject_failure(
    target: object, attribute: str, call: int = 1
) -> AbstractContextManager:
    """Temporarily patch a function or method to raise ``InjectedFailure`` instead of running on the given call."""
    original = getattr(target, attribute)
    call_counter = count(1)

    def wrapper(*args, **kwargs):
        if next(call_counter) == call:
            raise InjectedFailure("staged stop")
        return original(*args, **kwargs)

    return patch.object(target, attribute, wrapper)
