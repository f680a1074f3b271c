"""Running independent Spark jobs side by side.

Writes of unrelated tables (the four Bronze or Silver tables of one run) do
not depend on each other. Submitted from separate threads, their jobs share
the executors: a small table's job no longer leaves most of a large cluster
idle while the next write waits its turn.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_all(actions: Mapping[str, Callable[[], T]], max_workers: int = 4) -> dict[str, T]:
    """Run each action in its own thread; return results by name.

    The first failure is raised after every action has finished, so no write
    is left running behind the caller.
    """
    with ThreadPoolExecutor(max_workers=max_workers) as pool:
        futures = {name: pool.submit(fn) for name, fn in actions.items()}
    return {name: f.result() for name, f in futures.items()}
