"""Fault injection for simulating a process crash at a chosen step of a job."""

from collections.abc import Iterator
from contextlib import contextmanager
from unittest.mock import patch

import pytest

_INJECTED_FAILURE_MESSAGE = "failure made up for the test"


@contextmanager
def dying(
    target: object, method_name: str, *, call: int = 1, after: bool = True
) -> Iterator[None]:
    """Inject a failure after (or before) a method's nth call and assert the block raises it."""
    original, call_count = getattr(target, method_name), 0

    def wrapper(*args, **kwargs):
        nonlocal call_count
        call_count += 1
        if call_count != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError(_INJECTED_FAILURE_MESSAGE)

    with patch.object(target, method_name, wrapper), pytest.raises(
        Exception, match=_INJECTED_FAILURE_MESSAGE
    ):
        yield
