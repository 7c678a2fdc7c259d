"""Results for words seen lately, in bounded memory."""

from __future__ import annotations

from collections.abc import Callable


class RecentWords(dict):
    """Maps a word to ``compute(word)``, remembering at most about ``limit`` results.

    Half of the room is for words looked up since the last turn-over, half for those
    looked up before it.  So words that come up often stay, and rare ones make way.
    """

    def __init__(self, compute: Callable, limit: int):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, word: str):
        value = self.older.get(word)
        if value is None:
            value = self.compute(word)
        if len(self) >= self.limit // 2:
            self.older = dict(self)
            self.clear()
        self[word] = value
        return value
