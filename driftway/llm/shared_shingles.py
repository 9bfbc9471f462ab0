"""Near-duplicate documents by the share of word shingles they have in common, found with an LSH forest.

Every text gets a signature of hash minima: two texts agree at each place with the probability that
their sets of shingles overlap.  The forest sorts the signatures in several orders, each beginning at
another place, so that documents with the longest common prefix lie side by side, and compares neighbours.
A region whose beginning nobody shares ends there; the more documents share one, the deeper the
prefix that makes two of them neighbours.  So work grows with the documents of a region, not their pairs.

A first round links nearest neighbours.  The second looks further along the orders, but only between documents
that are not linked yet.  Every link is confirmed on the two full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driftway.llm.components import connected_components
from driftway.llm.texts import per_value
from driftway.session import new_work_dir
from driftway.sources.tables import store

#: Bytes of a signature, and of the beginning that two documents must share; each order begins that much later.
PLACES, BEGINNING = 128, 4
ORDERS = PLACES // BEGINNING
#: Odd factors that give each place its own order of the shingles.
FACTORS = (np.random.default_rng(7).integers(0, 2**31, PLACES, dtype=np.uint32) * 2 + 1)[:, None]
#: Shingles whose products are held at once.
BLOCK = 1 << 12
#: How much less than the texts their signatures may agree: more than four standard deviations.
SLACK = 0.15
#: How far each round looks along every order.
WINDOWS = (2, 16)
SKETCH = pa.struct([("n_shingles", pa.int64()), ("node", pa.int64()), ("signature", pa.binary())])


def shingle_hashes(text: str | None, shingle_words: int = 5) -> np.ndarray:
    """The distinct hashes of the text's word shingles, sorted; none for a text without words.

    A-Z is lower-cased and words are separated by ASCII white space.  A text of fewer words is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    span, joined = min(shingle_words, len(words)), b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:len(words) - span]]).tolist()
    digest = xxhash.xxh3_64_intdigest
    return np.unique(np.fromiter((digest(joined[a:b]) for a, b in zip(starts, (ends[span - 1:] - 1).tolist())), np.uint64, len(starts)))


@lru_cache(maxsize=16)
def remembered_hashes(text: str, shingle_words: int) -> np.ndarray:
    """As ``shingle_hashes``, for texts that are compared several times in a row."""
    return shingle_hashes(text, shingle_words)


def sketch(text: str | None, shingle_words: int = 5) -> dict:
    """Size and signature of the text's set of shingles; ``node`` is the same for equal sets, null for an empty one."""
    hashes = shingle_hashes(text, shingle_words)
    if not len(hashes):
        return {"n_shingles": 0, "node": None, "signature": None}
    short, lowest = (hashes >> np.uint64(32)).astype(np.uint32), np.full(PLACES, 2**32 - 1, np.uint32)
    for at in range(0, len(short), BLOCK):
        lowest = np.minimum(lowest, (FACTORS * short[at:at + BLOCK]).min(axis=1))
    return {"n_shingles": len(hashes), "node": xxhash.xxh3_64_intdigest(hashes.tobytes()) - 2**63,
            "signature": (lowest >> 4).astype(np.uint8).tobytes()}


def crowded_places(sets: DataFrame) -> DataFrame:
    """(node, place) where another set's signature has the same beginning, unless all such sets are linked."""
    starts = sets.select("node", "root", F.explode(F.sequence(F.lit(1), F.lit(PLACES), F.lit(BEGINNING))).alias("place"), "signature")
    starts = starts.select("node", "root", "place", F.xxhash64("place", F.expr(f"substring(signature, place, {BEGINNING})")).alias("region"))
    open_regions = starts.groupBy("region").agg(F.min("root").alias("low"), F.max("root").alias("high")).filter("low < high")
    return starts.join(open_regions, "region", "left_semi").select("node", "place")


def neighbours(sets: DataFrame, places: DataFrame, window: int, least_agreement: float) -> DataFrame:
    """Distinct pairs (a, b) of unlinked sets at most ``window`` apart in an order, whose signatures agree enough."""
    orders = places.join(sets.select("node", "root", "signature"), "node").select(
        "place", F.expr("concat(substring(signature, place), substring(signature, 1, place - 1))").alias("ordered"), "node", "root")

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Compares each row with those before it; the last rows of a batch are held for the next one."""
        place, node, root = (np.empty(0, np.int64) for _ in range(3))
        ordered = np.empty((0, PLACES), np.uint8)
        for batch in batches:
            held = len(node)
            place, node, root = (np.concatenate([old, batch.column(i).to_numpy().astype(np.int64)])
                                 for old, i in ((place, 0), (node, 2), (root, 3)))
            ordered = np.concatenate([ordered, np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(-1, PLACES)])
            for apart in range(1, min(window, len(node) - 1) + 1):
                later = np.arange(max(held, apart), len(node))
                near = ((place[later] == place[later - apart]) & (root[later] != root[later - apart])
                        & (ordered[later, :BEGINNING] == ordered[later - apart, :BEGINNING]).all(axis=1))
                later = later[near]
                later = later[(ordered[later] == ordered[later - apart]).mean(axis=1) >= least_agreement]
                ends = node[later], node[later - apart]
                yield pa.RecordBatch.from_arrays([pa.array(np.minimum(*ends)), pa.array(np.maximum(*ends))], ["a", "b"])
            place, node, root, ordered = (column[-window:] for column in (place, node, root, ordered))

    return (orders.repartitionByRange("place", "ordered").sortWithinPartitions("place", "ordered")
            .mapInArrow(pairs, "a long, b long").distinct())


def confirmed(pairs: DataFrame, texts: DataFrame, shingle_words: int, least_percent: int) -> DataFrame:
    """The pairs whose full sets of shingles share at least ``least_percent`` of their union."""
    def similar(one: str, other: str) -> bool:
        a, b = remembered_hashes(one, shingle_words), remembered_hashes(other, shingle_words)
        shared = len(np.intersect1d(a, b, assume_unique=True))
        return 100 * shared >= least_percent * (len(a) + len(b) - shared)

    one, other = texts.toDF("a", "text_a"), texts.toDF("b", "text_b")
    return pairs.join(one, "a").join(other, "b").filter(per_value(similar, pa.bool_())("text_a", "text_b")).select("a", "b")


def linked_sets(sets: DataFrame, texts_of, shingle_words: int, least_percent: int) -> DataFrame:
    """(node, root) of all sets that link to another one; ``texts_of`` fetches a text for each node it is given."""
    roots, texts = sets.select("node", F.col("node").alias("root")).limit(0), None
    for window in WINDOWS:
        placed = sets.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        places = crowded_places(placed).checkpoint()
        if texts is None:
            sets = sets.join(places, "node", "left_semi").checkpoint()
            texts = texts_of(sets)
        pairs = neighbours(placed, places, window, least_percent / 100 - SLACK)
        links = confirmed(pairs, texts, shingle_words, least_percent).checkpoint()
        if not links.isEmpty():
            roots = connected_components(links.union(roots)).checkpoint()
    return roots


def similar_documents(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      shingle_words: int = 5, least_percent: int = 85) -> DataFrame:
    """(id, n_shingles, component_id) for every row; links join texts that share ``least_percent`` of their shingles.

    ``component_id`` is the smallest id reachable over links, the row's own id if there are none, and null
    if no row of the group has an id.  Texts without words, null ones included, link with nothing.  Repeated
    rows link like other copies, only the two named columns are read, and an empty table gives no rows.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sketched = rows.select("id", F.xxhash64("text").alias("text_hash"),
                           per_value(lambda text: sketch(text, shingle_words), SKETCH)("text").alias("sketch")
                           ).select("id", "text_hash", "sketch.*").checkpoint()
    first = F.struct(F.isnull("id").alias("no_id"), "id", "text_hash")
    sets = (sketched.filter("node IS NOT NULL").groupBy("node")
            .agg(F.min(first).alias("first"), F.min("signature").alias("signature")).checkpoint())

    def texts_of(wanted: DataFrame) -> DataFrame:
        """One text for each node, from the row that its ``first`` names."""
        keys = wanted.select("node", F.col("first.id").alias("wanted_id"), F.col("first.text_hash").alias("text_hash"))
        found = rows.withColumn("text_hash", F.xxhash64("text")).join(keys, "text_hash").filter(F.col("id").eqNullSafe(F.col("wanted_id")))
        return store(found.select("node", "text"), new_work_dir(documents.sparkSession, "texts")).dropDuplicates(["node"])

    roots = linked_sets(sets, texts_of, shingle_words, least_percent)
    members = sets.select("node", "first").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = members.groupBy("root").agg(F.min("first").alias("lowest"))
    groups = members.join(lowest, "root").select("node", F.col("lowest.id").alias("component_id"))
    return (sketched.join(groups, "node", "left")
            .select("id", "n_shingles", F.when(F.isnull("node"), F.col("id")).otherwise(F.col("component_id")).alias("component_id")))
