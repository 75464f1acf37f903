"""Run small queries concurrently, since a single one leaves most cores idle."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pytest


def run_selected(
    request: pytest.FixtureRequest, run_query: Callable[[str], object]
) -> dict[str, Future]:
    """Call ``run_query`` concurrently for each distinct ``name`` parameter of the module's selected tests.

    Results are returned as futures, so an exception only fails the tests that use that result.
    """
    test_items = [
        item
        for item in request.session.items
        if item.module is request.module and "name" in item.fixturenames
    ]
    names = dict.fromkeys(item.callspec.params["name"] for item in test_items)
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in names}
