"""Stretches of text that say the same words over and over, found while the text is read word by word.

A square is a stretch said twice in a row; squares of one period that overlap merge into a run.  Every
completed block of 2, 4, 8, ... words gets a catcher, which waits a short while for the block to return.
A run holds a block of every size it can hold in its first repeats, so a catcher of matching size meets
it, and a text is read once, in n log n steps or little more, however much it repeats.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from itertools import compress
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftway.llm.texts import per_value

PRIME = 2**61 - 1
BASE = 1_000_003
#: BASE to the power of each index, modulo PRIME; as long as the longest text read so far.
POWERS = [1]
RESULT = pa.struct([
    ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
    ("collapsed", pa.string())])


class Run(NamedTuple):
    """The words from ``start`` on, ``length`` of them, where words ``period`` apart are the same."""

    start: int
    length: int
    period: int


class SquareCatcher:
    """Finds the runs of a sequence of words that arrive one by one.

    Runs count if they have ``min_length`` words and say their period ``min_repeats`` (2 or more) times.
    """

    def __init__(self, min_repeats: int = 2, min_length: int = 2):
        self.min_repeats, self.min_length = min_repeats, min_length
        #: The smallest block that every run holds without its last repeat, wherever the run begins.
        self.smallest = 1
        while (4 * self.smallest - 1) * min_repeats <= (min_repeats - 1) * max(min_length, min_repeats):
            self.smallest *= 2
        self.words: list = []
        #: Hashes of the words up to each place, to compare stretches of any length in one step.
        self.hashes = [0]
        #: Catchers by their block's last word, as (end, size).
        self.catchers: dict[object, list[tuple[int, int]]] = {}
        #: Squares that are complete at a later word if the words go on as before, as {end: {(period, start)}}.
        self.awaited: dict[int, set[tuple[int, int]]] = defaultdict(set)
        #: Starts of the runs that the last word belongs to, by period.
        self.open: dict[int, int] = {}
        self.runs: list[Run] = []

    def same(self, a: int, b: int, size: int) -> bool:
        """Whether the ``size`` words before a and those before b have the same hash."""
        hashes = self.hashes
        return (hashes[a] - hashes[b] - (hashes[a - size] - hashes[b - size]) * POWERS[size]) % PRIME == 0

    def same_before(self, a: int, b: int) -> int:
        """How many words right before a equal those right before b, the smaller of the two."""
        low, high = 0, b
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if self.same(a, b, middle) else (low, middle - 1)
        return low

    def extend(self, words: Iterable) -> None:
        """Takes the next words."""
        own, hashes, catchers, smallest = self.words, self.hashes, self.catchers, self.smallest
        last, end = hashes[-1], len(own)
        for word in words:
            own.append(word)
            end += 1
            last = (last * BASE + hash(word)) % PRIME
            hashes.append(last)
            if self.open:
                for period in [p for p in self.open if own[-1 - p] != word]:
                    self.close(period, end - 1)
            if word in catchers:
                self.follow(word, end)
            if end in self.awaited:
                for period, start in self.awaited.pop(end):
                    self.report(start, period, end)
            size = smallest
            while not end % size:
                catchers.setdefault(word, []).append((end, size))
                size *= 2

    def follow(self, word, end: int) -> None:
        """Looks for blocks that return with the last word, and reports or awaits the squares they lie in."""
        repeats = self.min_repeats - 1
        waiting = [catcher for catcher in self.catchers[word] if (end - catcher[0]) * repeats < 4 * catcher[1] - 1]
        if not waiting:
            del self.catchers[word]
            return
        self.catchers[word] = waiting
        while len(POWERS) <= end:
            POWERS.append(POWERS[-1] * BASE % PRIME)
        for block_end, size in waiting:
            period, first = end - block_end, block_end - size
            # Smaller blocks meet the shorter periods.
            if period * repeats < 2 * size - 1 and size > self.smallest or not self.same(end, block_end, size):
                continue
            if any(period % p == 0 and since <= first for p, since in self.open.items()):
                continue
            start = block_end - self.same_before(end, block_end)
            if start + 2 * period <= end:
                self.report(start, period, end)
            else:
                self.awaited[start + 2 * period].add((period, start))

    def report(self, start: int, period: int, end: int) -> None:
        """Opens a run for a square and what follows it up to the last word, unless it is open already."""
        words = self.words
        if (period not in self.open and self.same(end, end - period, end - period - start)
                and words[start:end - period] == words[start + period:end]):
            self.open[period] = start

    def close(self, period: int, end: int) -> None:
        start = self.open.pop(period)
        self.runs.append(Run(start, end - start, period))

    def all_runs(self) -> list[Run]:
        """The runs of the words so far, by start, then period, which is the shortest that each has."""
        still = [Run(start, len(self.words) - start, period) for period, start in self.open.items()]
        found: dict[tuple[int, int], Run] = {}
        for run in sorted(self.runs + still, key=lambda run: (run.start, run.period)):
            if run.length >= max(self.min_length, self.min_repeats * run.period):
                found.setdefault((run.start, run.length), run)
        return list(found.values())


def find_runs(words: Iterable, min_repeats: int = 4, min_length: int = 6) -> list[Run]:
    """The runs of at least ``min_length`` words that say their period ``min_repeats`` (2 or more) times."""
    catcher = SquareCatcher(min_repeats, min_length)
    catcher.extend(words)
    return catcher.all_runs()


def collapse(text: str | None, min_repeats: int = 4, min_length: int = 6) -> dict:
    """The text's runs, and its words without repetitions: of each run only the first period stays.

    Words are separated by ASCII white space and joined by one space.  A null text has no runs and stays null.
    """
    if text is None:
        return {"runs": [], "collapsed": None}
    words = text.encode().split()
    runs = find_runs(words, min_repeats, min_length)
    if runs:
        kept = bytearray(b"\1") * len(words)
        for start, length, period in runs:
            kept[start + period:start + length] = bytes(length - period)
        words = compress(words, kept)
    return {"runs": [run._asdict() for run in runs], "collapsed": b" ".join(words).decode()}


def collapse_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     min_repeats: int = 4, min_length: int = 6) -> DataFrame:
    """(id, runs, collapsed) for every row: where its text repeats itself, and the text without that.

    Rows are independent: repeated ids and rows give a result each, and other columns are not read.  Null
    texts have no runs and a null ``collapsed``, texts without words an empty one; an empty table gives no rows.
    """
    found = per_value(lambda text: collapse(text, min_repeats, min_length), RESULT)(text_column)
    return documents.select(F.col(id_column).alias("id"), found.alias("found")).select("id", "found.*")
