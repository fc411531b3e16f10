"""Retry external model calls on transient failures."""

import random
import time
from collections.abc import Callable
from dataclasses import dataclass


@dataclass(frozen=True)
class RetryPolicy:
    """Retry policy with a maximum number of attempts, exponential backoff and jitter."""

    attempts: int = 3
    pause_seconds: float = 1.0

    def call(self, func: Callable, *args: object):
        """Call ``func`` with retries and return its result. An exception from the final attempt propagates."""
        for attempt in range(self.attempts - 1):
            try:
                return func(*args)
            except Exception:
                time.sleep(self.pause_seconds * 2**attempt * random.uniform(0.5, 1.5))
        return func(*args)
