"""Fault injection for simulating a process crash at a chosen point in a job."""

from contextlib import contextmanager

import pytest

INJECTED_FAILURE_MESSAGE = "stopped by the test"


@contextmanager
def stopped_at(owner, method, after=False):
    """Inject a failure before `owner.method` runs (or after it, if `after`) and assert that the block raises it."""
    original_method = getattr(owner, method)

    def inject_failure(*args, **kwargs):
        if after:
            original_method(*args, **kwargs)
        raise RuntimeError(INJECTED_FAILURE_MESSAGE)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(owner, method, inject_failure)
        yield
