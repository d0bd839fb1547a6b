"""What a Python worker remembers from task to task."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable

import pyarrow as pa

# What a dictionary takes up for each entry, about.
ENTRY_BYTES = 100

_latest: tuple[object, Callable[[], None]] | None = None


def keep_only(owner: object, forget: Callable[[], None]) -> None:
    """Let the worker remember the words of one operator: what the one before it kept goes.

    Workers outlive their tasks, so an operator's words would stay in memory
    while the next operator collects its own. Call it when a task starts, with
    what frees the owner's words.
    """
    global _latest
    if _latest is not None and _latest[0] is not owner:
        _latest[1]()
        _latest = None
        # What is freed goes back to the system, where other processes of the executor can use it.
        for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
            pool.release_unused()
    _latest = owner, forget


class WordMemory:
    """Results by word, in two generations of up to about ``limit`` bytes each.

    When the newer one is full, it becomes the older one and what that held is
    forgotten, but for words that are asked for again. So common words stay.
    """

    def __init__(self, limit: int) -> None:
        self.limit = limit
        self.forget()

    def forget(self) -> None:
        self.known: dict = {}
        self.older: dict = {}
        self.held = 0

    def start(self) -> None:
        """Make room, if need be. Everything recalled or added from here on stays until the next start."""
        if self.held > self.limit:
            self.older, self.known, self.held = self.known, {}, 0

    def recall(self, words: Iterable) -> list:
        """The words among those given that have no result yet; results of the others are in ``known``."""
        missing = [word for word in words if word not in self.known]
        self.add({word: self.older[word] for word in missing if word in self.older})
        return [word for word in missing if word not in self.known]

    def add(self, results: dict) -> None:
        self.known.update(results)
        self.held += sum(map(sys.getsizeof, results)) + sum(map(sys.getsizeof, results.values())) + ENTRY_BYTES * len(results)
