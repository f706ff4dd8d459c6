"""Encoding texts by their distinct pieces: a Python worker encodes each piece once, as long as it remembers it."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from itertools import islice
from types import ModuleType

import numpy as np

#: Pieces that a worker remembers before it drops half of them.
MOST_PIECES = 500_000
#: Characters that are encoded at a time.
SLICE = 6_000_000


class Numbering(dict):
    """Numbers keys in the order in which they are first looked up."""

    def __missing__(self, key):
        self[key] = number = len(self)
        return number


def gather(starts: np.ndarray, sizes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Concatenate the runs of ``values`` that begin at ``starts`` and are ``sizes`` long."""
    ends = np.cumsum(sizes)
    at = np.arange(ends[-1] if len(ends) else 0)
    at += np.repeat(starts - ends + sizes, sizes)
    return values[at]


def slices(texts: list[str | None]) -> Iterator[slice]:
    """Parts of a list of texts with about ``SLICE`` characters each, so that memory stays bounded."""
    begin, size = 0, 0
    for k, text in enumerate(texts):
        size += len(text or "")
        if size >= SLICE or k == len(texts) - 1:
            yield slice(begin, k + 1)
            begin, size = k + 1, 0


def kept_by_worker(name: str, make: Callable):
    """What ``make`` returns, made once in a Python worker and kept for all of its tasks.

    Functions and their modules are unpickled anew for every task, so it hangs on
    a module that only the worker knows.
    """
    kept = vars(sys.modules.setdefault("voltaic_kept", ModuleType("voltaic_kept")))
    if name not in kept:
        kept[name] = make()
    return kept[name]


class PieceEncoder:
    """Encodes texts whose tokens never cross a space that follows a visible character.

    Byte-level vocabularies keep such a space with the word after it, so a text
    can be cut there, and a piece has the same tokens wherever it stands.
    ``encode`` gets a list of pieces and returns their token ids in one array,
    and the number of each piece's ids.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.clear()

    def clear(self) -> None:
        self.numbers = Numbering()
        self.ids, self.sizes, self.open = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, bool)

    def forget(self) -> None:
        """Drop the later half of the pieces; frequent ones are among the first."""
        keep = len(self.sizes) // 2
        self.numbers = Numbering(zip(islice(self.numbers, keep), range(keep)))
        self.ids, self.sizes, self.open = self.ids[: self.sizes[:keep].sum()].copy(), self.sizes[:keep].copy(), self.open[:keep].copy()

    def learn(self) -> None:
        """Encode the pieces that were numbered since the last call."""
        keys = list(self.numbers)[len(self.sizes) :]
        if keys:
            # A text's first piece is keyed as a tuple and has no space before it.
            pieces = [key[0] if isinstance(key, tuple) else " " + key for key in keys]
            ids, sizes = self.encode(pieces)
            self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
            self.open = np.concatenate([self.open, [piece[-1:].isspace() for piece in pieces]])

    def __call__(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and where each text's ids begin, with the end of the last."""
        if len(self.numbers) > MOST_PIECES:
            self.forget()
        number = self.numbers.__getitem__
        rows = []
        for text in texts:
            first, *rest = (text or "").split(" ")
            rows.append(np.fromiter(map(number, [(first,), *rest]), np.int64, len(rest) + 1))
        self.learn()
        for k, row in enumerate(rows):
            if self.open[row[:-1]].any():
                rows[k] = np.array([number(key) for key in joined(texts[k])])
        self.learn()
        flat, counts = np.concatenate([*rows, np.empty(0, np.int64)]), np.array([len(row) for row in rows], np.int64)
        starts = np.cumsum(self.sizes) - self.sizes
        before = np.append(0, np.cumsum(self.sizes[flat]))
        return gather(starts[flat], self.sizes[flat], self.ids), before[np.append(0, np.cumsum(counts))]


def joined(text: str) -> list:
    """The keys of a text's pieces, with each piece that ends in white space joined to the next."""
    first, *rest = text.split(" ")
    pieces = [first]
    for piece in rest:
        if pieces[-1][-1:].isspace():
            pieces[-1] += " " + piece
        else:
            pieces.append(" " + piece)
    return [(pieces[0],), *(piece[1:] for piece in pieces[1:])]
