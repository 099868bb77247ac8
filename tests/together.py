"""Run parametrized test cases concurrently, since a single case leaves most cores idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_concurrently(
    request: pytest.FixtureRequest, run_case: Callable[[str], object]
) -> dict[str, Future]:
    """Call ``run_case`` with the ``name`` param of each selected test using the calling fixture."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        names = dict.fromkeys(test.callspec.params["name"] for test in tests)
        return {name: pool.submit(run_case, name) for name in reversed(names)}
