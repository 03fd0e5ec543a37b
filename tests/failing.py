"""Fault injection helpers for crashing a job at a chosen point."""

from __future__ import annotations

from contextlib import AbstractContextManager
from itertools import count
from unittest.mock import patch


class SimulatedCrashError(Exception):
    """Raised to simulate a job being killed."""


def patch_to_fail_once(
    target: object, attr_name: str, after: int = 0
) -> AbstractContextManager:
    """Patch a function to raise ``SimulatedCrashError`` once, letting the first ``after`` calls through."""
    original = getattr(target, attr_name)
    call_counter = count()

    def fail_once(*args, **kwargs):
        if next(call_counter) == after:
            raise SimulatedCrashError
        return original(*args, **kwargs)

    return patch.object(target, attr_name, fail_once)
