"""Fault injection helpers that crash a run at a chosen step."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

_CRASH_MESSAGE = "killed by the test"


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


def _expect_crash() -> AbstractContextManager:
    """Match the crash by message, since streaming queries wrap it in another exception type."""
    return pytest.raises(Exception, match=_CRASH_MESSAGE)


@contextmanager
def dying_before(owner: object, name: str) -> Iterator[None]:
    """Patch a function to crash instead of running, and expect the block to raise."""
    with patch.object(
        owner, name, side_effect=SimulatedCrash(_CRASH_MESSAGE)
    ), _expect_crash():
        yield


@contextmanager
def dying_after(owner: object, name: str) -> Iterator[None]:
    """Patch a function to crash right after it completes, and expect the block to raise."""
    original = getattr(owner, name)

    def call_then_crash(*args, **kwargs):
        original(*args, **kwargs)
        raise SimulatedCrash(_CRASH_MESSAGE)

    with patch.object(owner, name, call_then_crash), _expect_crash():
        yield


def fail_each_task_once(df: DataFrame) -> DataFrame:
    """Return the same rows, but fail each task's first attempt after it has emitted them."""

    def fail_first_attempt(batches: Iterator) -> Iterator:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError(_CRASH_MESSAGE)

    return df.mapInArrow(fail_first_attempt, df.schema)
