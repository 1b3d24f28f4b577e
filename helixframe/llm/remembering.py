"""What a Python worker keeps from task to task: one thing at a time, bounded in bytes."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from functools import lru_cache
from typing import Any

#: Bytes of words and values after which a worker starts a new set of remembered ones.
#: The last set is kept beside it, so that frequent words are never forgotten.
REMEMBERED_BYTES = 80_000_000
#: What an entry takes besides its word and value.
ENTRY_BYTES = 120
#: Longer "words", such as passages of scripts without spaces, rarely come again and
#: aren't remembered.
LONGEST_WORD = 64


@lru_cache(maxsize=1)
def kept_by_worker(make: Callable[..., Any], *args: Hashable) -> Any:
    """``make(*args)``, made once and kept until this worker asks for something else.

    All operators share this one place, so that the memories of earlier stages
    don't add up in workers that Spark uses again.
    """
    return make(*args)


class WordMemory(dict):
    """Values by word, found on first use by ``find``; bytes or small numbers."""

    def __init__(self, find: Callable[[bytes], Any]):
        super().__init__()
        self.find, self.last, self.size = find, {}, 0

    def __missing__(self, word: bytes) -> Any:
        value = self.last.get(word)
        if value is None:
            value = self.find(word)
        if len(word) <= LONGEST_WORD:
            self.size += ENTRY_BYTES + len(word) + (len(value) if isinstance(value, bytes) else 0)
            if self.size > REMEMBERED_BYTES:
                self.last = dict(self)
                self.clear()
                self.size = 0
            self[word] = value
        return value
