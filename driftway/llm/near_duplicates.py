"""Near-duplicate documents by the bit distance of 64-bit fingerprints.

A fingerprint holds, per bit, what most of a text's word shingles have in the bits of their hashes,
so texts that share most shingles differ in few bits.  Documents link when their fingerprints differ
in at most ``max_bits`` bits, and linked documents form groups.

Two fingerprints that differ in d bits share at least 8 - d of their 8 positional bytes.  The inverted
index therefore posts each fingerprint under every choice of 8 - d positional bytes: two fingerprints
meet in a posting list exactly when their tally of shared positional bytes reaches that minimum, and
no pair below it is ever formed.  Within a list only the d free bytes vary, and pairs are verified by
their bit distance.  Copies are folded into one fingerprint first, and a list yields one link per
member to its local group, never all pairs, so large groups of copies cost no more than small ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftway.llm.components import connected_components
from driftway.llm.texts import per_value

HASH_SEED = 42
ALL = (1 << 64) - 1
#: Shingles whose bits are counted at once, which bounds the memory a long text takes.
BLOCK = 1 << 14


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The text's fingerprint as a signed 64-bit integer; 0 if it has no word.

    A-Z is lower-cased, words are separated by ASCII white space, and every shingle counts as often
    as it occurs.  A text of fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(lengths) - 1
    starts = ends - lengths + 1
    span = min(shingle_words, len(words))
    starts, ends = starts[:len(words) - span + 1], ends[span - 1:]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), BLOCK):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in
                           zip(starts[at:at + BLOCK].tolist(), ends[at:at + BLOCK].tolist())], ">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts)).view(">i8")[0])


def local_links(members: list[int], max_bits: int, free: int) -> Iterator[tuple[int, int]]:
    """(member, smaller member) links that join the members within ``max_bits`` (1 or 2) of each other.

    Members are distinct and differ only in the bits of ``free``.  Two of them differ in at most two
    bits if both are at most one bit away from the same value, so the search takes one step per
    member and free bit, however many members there are.
    """
    if len(members) == 2:
        if (members[0] ^ members[1]).bit_count() <= max_bits:
            yield max(members), min(members)
        return
    flips = [0, *(1 << bit for bit in range(64) if free >> bit & 1)]
    near: dict[int, int] = {}
    top = {member: member for member in members}

    def find(member: int) -> int:
        while top[member] != member:
            top[member] = top[top[member]]
            member = top[member]
        return member

    for member in members:
        for flip in flips:
            other = near.get(member ^ flip)
            if other is not None:
                a, b = find(other), find(member)
                top[max(a, b)] = min(a, b)
            elif max_bits == 2 or not flip:
                near[member ^ flip] = member
    for member in members:
        if (root := find(member)) != member:
            yield member, root


def fingerprint_groups(fingerprints: DataFrame, max_bits: int = 2) -> DataFrame:
    """(fingerprint, root) for every fingerprint that links to another one; root names its group.

    ``fingerprints`` has distinct values in column ``fingerprint``.
    """
    if max_bits not in (1, 2):
        raise ValueError(f"max_bits must be 1 or 2, not {max_bits}")
    free = [sum(255 << 8 * byte for byte in chosen) for chosen in combinations(range(8), max_bits)]
    shared = np.array([~bits & ALL for bits in free], np.uint64)
    same_bytes = F.col("fingerprint").bitwiseAND(F.element_at(
        F.array(*(F.lit(int(bits)) for bits in shared.astype(np.int64))), F.col("positions") + 1))
    postings = (fingerprints.select("fingerprint", F.explode(F.sequence(F.lit(0), F.lit(len(free) - 1))).alias("positions"))
                .repartition("positions", same_bytes).sortWithinPartitions("positions", same_bytes))

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Cuts the sorted postings into lists; the last list of a batch waits for the next one."""
        members, positions = np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in chain(batches, [None]):
            if batch:
                members = np.concatenate([members, batch.column(0).to_numpy().astype(np.uint64)])
                positions = np.concatenate([positions, batch.column(1).to_numpy()])
            keys = members & shared[positions]
            cuts = np.flatnonzero((keys[1:] != keys[:-1]) | (positions[1:] != positions[:-1])) + 1
            edges = np.concatenate([[0], cuts, [len(members)] * (batch is None)]).astype(np.int64)
            lists = np.flatnonzero(np.diff(edges) > 1)
            found = {link for i, j in zip(edges[lists].tolist(), edges[lists + 1].tolist())
                     for link in local_links(members[i:j].tolist(), max_bits, free[positions[i]])}
            pairs = np.array(list(found), np.uint64).reshape(-1, 2).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])
            members, positions = members[edges[-1]:], positions[edges[-1]:]

    return connected_components(postings.mapInArrow(links, "a long, b long")).toDF("fingerprint", "root")


def near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Per row of ``documents``: id, text_hash, fingerprint (signed), component_id and is_kept.

    component_id is the smallest id reachable over links; null if no row of the group has an id.
    is_kept marks the row to keep of each group: the one with the smallest id, then text hash; exact
    copies of that row are marked too.  Null and empty texts have fingerprint 0 and link like others.
    """
    hashed = documents.select(
        F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"),
        per_value(lambda text: fingerprint(text, shingle_words), pa.int64())(text_column).alias("fingerprint"),
    ).checkpoint()
    first = F.struct(F.isnull("id").alias("no_id"), "id", "text_hash")
    distinct = hashed.groupBy("fingerprint").agg(F.min(first).alias("first"))
    rooted = (distinct.join(fingerprint_groups(distinct.select("fingerprint"), max_bits), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("first"))
    groups = rooted.select("fingerprint", "root").join(firsts, "root").select("fingerprint", "first")
    return hashed.join(groups, "fingerprint").select(
        "id", "text_hash", "fingerprint", F.col("first.id").alias("component_id"),
        (F.col("id").eqNullSafe(F.col("first.id")) & (F.col("text_hash") == F.col("first.text_hash"))).alias("is_kept"))


def without_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The rows of ``documents`` with one row of each group of near duplicates, all columns kept.

    Of rows with the same id and text any one stays, whatever their other columns hold.
    """
    kept = (near_duplicates(documents, id_column, text_column, shingle_words, max_bits)
            .filter("is_kept").select(F.col("id").alias("kept_id"), F.col("text_hash").alias("kept_hash")).distinct())
    rows = documents.select(F.struct("*").alias("row"), F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text_hash"))
    return (rows.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("text_hash") == F.col("kept_hash")), "left_semi")
            .dropDuplicates(["id", "text_hash"]).select("row.*"))
