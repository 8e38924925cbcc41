"""Run parametrized test cases concurrently. On small tables, each case is mostly single-threaded query planning."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_concurrently(
    request: pytest.FixtureRequest, run_case: Callable[[str], object]
) -> Iterator[dict[str, Future]]:
    """Submit ``run_case(name)`` for each selected test that uses the calling fixture, and yield the futures by name.

    Call this with ``yield from`` inside a fixture.
    """
    dependent_tests = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        name: pool.submit(run_case, name)
        for name in dict.fromkeys(
            item.callspec.params["name"] for item in dependent_tests
        )
    }
    pool.shutdown(cancel_futures=True)
