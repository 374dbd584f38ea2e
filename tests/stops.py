"""Fault injection helpers that simulate a node failure at a chosen point in a job."""

from contextlib import contextmanager
from itertools import count
from unittest import mock

import pytest


class SimulatedCrashError(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopped_at(owner, function: str, call: int = 1):
    """Inject a crash on the ``call``-th call to ``owner.function`` and assert the block raises it."""
    original = getattr(owner, function)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise SimulatedCrashError("stopped on purpose")
        return original(*args, **kwargs)

    with mock.patch.object(owner, function, fail_on_nth_call):
        # Match on the message because streaming queries wrap the error in their own exception type.
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
