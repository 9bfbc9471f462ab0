"""Finding passages of benchmark items in documents, whole texts against all items.

A passage is a run of ``window`` consecutive words of an item.  All passages are searched at once
with the multi-pattern search of Wu and Manber: a table of byte blocks tells how far the search may
jump without missing a passage, blocks that end a passage's first bytes lead to a bucket of passages,
and each of those is compared directly.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftway.llm.texts import beside, per_value

#: Letters and digits of ASCII, in lower case, and the bytes of all other characters make words.
WORD_BYTES = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))
FOUND = pa.struct([
    ("n_words", pa.int64()),
    ("hits", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))),
    ("items", pa.list_(pa.string())),
])


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


class PassageSearch:
    """Shift table and buckets over passages of at least ``shortest`` bytes."""

    def __init__(self, passages: dict[bytes, set[str]]):
        self.items = passages
        self.shortest = min(map(len, passages))
        self.block = max(1, min(8, self.shortest // 3))
        self.jump = self.shortest - self.block + 1
        self.shifts: dict[bytes, int] = {}
        self.buckets: dict[bytes, list[bytes]] = defaultdict(list)
        for passage in passages:
            self.buckets[passage[:self.shortest]].append(passage)
        for start in self.buckets:
            for end in range(self.block, self.shortest + 1):
                block = start[end - self.block:end]
                self.shifts[block] = min(self.shortest - end, self.shifts.get(block, self.jump))

    def occurrences(self, text: bytes) -> list[tuple[int, bytes]]:
        """(offset, passage) of every passage in the text, overlapping ones included."""
        found, shortest, block, jump = [], self.shortest, self.block, self.jump
        shift, bucket, end, length = self.shifts.get, self.buckets.get, self.shortest, len(text)
        while end <= length:
            step = shift(text[end - block:end], jump)
            if not step:
                start = end - shortest
                for passage in bucket(text[start:end], ()):
                    if text.startswith(passage, start):
                        found.append((start, passage))
                step = 1
            end += step
        return found


def passage_searches(items: list[tuple[str, str | None]], window: int) -> list[PassageSearch]:
    """One search over the full windows, and one over the items that are shorter than a window."""
    full, short = defaultdict(set), defaultdict(set)
    for item, text in items:
        words = words_of(text)
        for at in range(len(words) - window + 1):
            full[b" %b " % b" ".join(words[at:at + window])].add(item)
        if 0 < len(words) < window:
            short[b" %b " % b" ".join(words)].add(item)
    return [PassageSearch(passages) for passages in (full, short) if passages]


def find_passages(text: str | None, searches: list[PassageSearch]) -> dict:
    """Number of words, the hit word ranges (first and last word, from 0) and the items found."""
    words = words_of(text)
    joined = b" %b " % b" ".join(words)
    found = [hit for search in searches for hit in search.occurrences(joined)] if words else []
    if not found:
        return {"n_words": len(words), "hits": [], "items": []}
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    changes = np.zeros(len(words) + 1, np.int64)
    np.add.at(changes, np.searchsorted(gaps, [at for at, _ in found]), 1)
    np.add.at(changes, np.searchsorted(gaps, [at + len(passage) - 1 for at, passage in found]), -1)
    edges = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(changes) > 0]).astype(np.int8)))
    items = {item for passage in {passage for _, passage in found} for search in searches
             for item in search.items.get(passage, ())}
    return {"n_words": len(words), "items": sorted(items),
            "hits": [{"first": a, "last": b - 1} for a, b in edges.reshape(-1, 2).tolist()]}


@lru_cache(maxsize=1)
def loaded_searches(items: Broadcast, window: int) -> list[PassageSearch]:
    """The tables of one part of the items, built once in each Python worker."""
    return passage_searches(items.value, window)


def find_contamination(documents: DataFrame, benchmark: DataFrame, text_column: str = "text", window: int = 10,
                       part_bytes: int = 2_000_000) -> DataFrame:
    """``documents`` with a struct column ``contamination`` (n_words, hits, items).

    ``benchmark`` has item_id and text.  hits are the ranges of words inside any occurrence of a
    passage, items the sorted ids, as text, of the items with a passage in the document; an item
    without id goes by the empty text.  Null and empty texts have no words, on either side.

    The items go to the executors in parts of about ``part_bytes`` of text.  One part holds most
    benchmarks; for more, each part reads the documents once and only their findings are merged.
    """
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = max(1, math.ceil(size / part_bytes))
    context = documents.sparkSession.sparkContext

    def search_part(part: int):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(n_parts)) == part)
        sent = context.broadcast([tuple(row) for row in rows.toLocalIterator()])
        return per_value(lambda text: find_passages(text, loaded_searches(sent, window)), FOUND)

    if n_parts == 1:
        return documents.withColumn("contamination", search_part(0)(text_column))
    found = None
    for part in range(n_parts):
        hits = (documents.select(F.sha2(text_column, 256).alias("key"), search_part(part)(text_column).alias("one"))
                .filter(F.size("one.hits") > 0).dropDuplicates(["key"]).checkpoint())
        found = hits if found is None else found.union(hits)
    merged = found.groupBy("key").agg(F.flatten(F.collect_list("one.hits")).alias("hits"),
                                      F.array_sort(F.array_distinct(F.flatten(F.collect_list("one.items")))).alias("items"))
    count = per_value(lambda text: len(words_of(text)), pa.int64())
    rows = documents.select(F.struct("*").alias("row"), F.col(text_column).alias("text"), F.sha2(text_column, 256).alias("key"))
    return beside(rows.join(merged, "key", "left").withColumn("contamination", F.struct(
        count("text").alias("n_words"), joined_ranges(F.coalesce("hits", F.array())).alias("hits"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))), "row", "contamination")


def joined_ranges(ranges: Column) -> Column:
    """The ranges in order, overlapping and adjacent ones joined."""
    empty = F.array().cast("array<struct<first:long,last:long>>")

    def add(done, one):
        last = F.try_element_at(done, F.lit(-1))
        return F.when(one["first"] <= last["last"] + 1, F.concat(
            F.slice(done, 1, F.size(done) - 1),
            F.array(F.struct(last["first"].alias("first"), F.greatest(last["last"], one["last"]).alias("last"))),
        )).otherwise(F.concat(done, F.array(one)))

    return F.aggregate(F.array_sort(ranges.cast("array<struct<first:long,last:long>>")), empty, add)
