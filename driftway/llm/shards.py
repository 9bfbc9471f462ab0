"""Shards of near equal size that keep similar documents together.

The documents are points in a space of metadata.  The space is cut in two at the weighted median of the
dimension in which its documents spread most, and the halves are cut on until each holds the target
size: a k-d tree.  Medians come from weights that Spark sums over all documents, narrowed down round by
round, so no step sorts a cell or gathers its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: A coordinate has 20 bits; 42 more bits order the documents that share it.
GRID = 1 << 20
TIES = 1 << 42
#: Weights that one round brings to the driver at most, over all cells.
SUMS = 1 << 16
ROWS_PER_BUCKET = 50_000


def by_cell(values: list) -> Column:
    """The value of the row's cell."""
    return F.get(F.lit(values), F.col("cell"))


def weighted_cuts(rows: DataFrame, place: Column, low: list[int], high: list[int], goals: list[float],
                  tolerance: float) -> list[int]:
    """By cell, the place below which its rows weigh as near to the goal as ``tolerance`` asks.

    ``rows`` has cell and weight, and places lie from ``low`` to below ``high``.  Each round sums weights
    by equal steps of what is left of that range and goes on in the step that reaches the goal.
    """
    cells, steps = range(len(low)), max(16, SUMS // len(low))
    low, high, before = list(low), list(high), [0] * len(low)
    while any(high[cell] - low[cell] > 0 for cell in cells):
        width = [max(1, -(-(high[cell] - low[cell]) // steps)) for cell in cells]
        sums = (rows.filter((place >= by_cell(low)) & (place < by_cell(high)))
                .groupBy("cell", F.floor((place - by_cell(low)) / by_cell(width)).alias("step"))
                .agg(F.sum("weight").alias("weight")).orderBy("cell", "step").collect())
        found: dict[int, list] = {}
        for cell, step, weight in sums:
            found.setdefault(cell, []).append((step, weight))
        for cell in cells:
            start = low[cell]
            for step, weight in found.get(cell, []):
                start = low[cell] + step * width[cell]
                if before[cell] + weight >= goals[cell]:
                    break
                before[cell] += weight
                start += width[cell]
            else:
                step, weight = 0, 0
            if width[cell] == 1 or weight <= tolerance:
                over = before[cell] + weight - goals[cell]
                start += width[cell] if weight and over < goals[cell] - before[cell] else 0
                low[cell] = high[cell] = start
            else:
                low[cell], high[cell] = start, min(high[cell], start + width[cell])
    return low


def cut_into_cells(rows: DataFrame, n_cells: int, dimensions: list[str], tolerance: float) -> DataFrame:
    """``rows`` with a column ``cell`` from 0 to ``n_cells`` - 1; it has weight, tie and the dimensions.

    A cell that is to become k cells is cut where its first half of them, rounded down, gets its share.
    """
    rows = rows.withColumn("cell", F.lit(0))
    leaves = [n_cells]
    while max(leaves) > 1:
        spans = {row["cell"]: row for row in rows.groupBy("cell").agg(
            F.sum("weight").alias("weight"), *(f(name).alias(f"{f.__name__}_{name}") for name in dimensions for f in (F.min, F.max))
        ).collect()}
        axis, low, high, goals = [], [], [], []
        for cell, parts in enumerate(leaves):
            span = spans.get(cell)
            widest = max(range(len(dimensions)), key=lambda i: span[f"max_{dimensions[i]}"] - span[f"min_{dimensions[i]}"]) if span else 0
            cuts = span is not None and parts > 1
            axis.append(widest)
            low.append(span[f"min_{dimensions[widest]}"] * TIES if cuts else 0)
            high.append((span[f"max_{dimensions[widest]}"] + 1) * TIES if cuts else 0)
            goals.append(span["weight"] * (parts // 2) / parts if cuts else 0)
        place = F.get(F.array(*dimensions), by_cell(axis)) * TIES + F.col("tie")
        cuts = weighted_cuts(rows, place, low, high, goals, tolerance)
        first, after = [], []
        for parts in leaves:
            first.append(len(after))
            after += [parts // 2, parts - parts // 2] if parts > 1 else [parts]
        splits = [int(parts > 1) for parts in leaves]
        rows = rows.withColumn("cell", by_cell(first) + by_cell(splits) * (place >= by_cell(cuts)).cast("int"))
        leaves = after
    return rows


def with_slots(rows: DataFrame) -> DataFrame:
    """``rows`` (cell, tie) with a column ``slot`` that numbers each cell's rows from 0 without gaps.

    Rows are numbered within small buckets, and the buckets' sizes give the number each one starts from.
    """
    n_buckets = rows.count() // ROWS_PER_BUCKET + 1
    rows = rows.withColumn("bucket", F.col("tie") % n_buckets)
    sizes = rows.groupBy("cell", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("cell").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("cell", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    own = F.row_number().over(Window.partitionBy("cell", "bucket").orderBy("tie", "id"))
    return (rows.withColumn("own", own).join(starts, ["cell", "bucket"])
            .withColumn("slot", F.col("start") + F.col("own") - 1).drop("bucket", "own", "start"))


def spread_over_shards(documents: DataFrame, n_shards: int, id_column: str = "doc_id", text_column: str = "text",
                       lang_column: str = "lang", tolerance: float = 0.0005) -> DataFrame:
    """Per row of ``documents``: id, size, text_crc32, shard and slot.

    size is the text's UTF-8 bytes plus 1; a null text has no bytes.  Shards from 0 to ``n_shards`` - 1 each
    hold the total size over ``n_shards``, but for about the share ``tolerance`` of that or one document.
    slot numbers a shard's rows from 0 without gaps.

    Dimensions are the text's size and its language.  Documents that share a coordinate are ordered by a
    hash of the text, then of the id, so equal texts stay together unless a cut has to go through them.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lang = F.coalesce(F.col(lang_column), F.lit(""))
    rows = documents.select(
        F.col(id_column).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        (F.pmod(F.xxhash64(text), F.lit(1 << 22)) * GRID + F.pmod(F.xxhash64(F.col(id_column)), F.lit(GRID))).alias("tie"),
        (F.ascii(lang) * 128 + F.ascii(F.substring(lang, 2, 1))).cast("long").alias("lang")).checkpoint()
    total, largest, last = rows.agg(F.sum("size"), F.max("size"), F.max("lang")).first()
    if total is None:
        return rows.select("id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    points = rows.select(
        "id", "size", "text_crc32", "tie", F.col("size").alias("weight"),
        F.floor(F.col("size") * (GRID - 1) / largest).alias("length"),
        F.floor(F.col("lang") * (GRID - 1) / max(1, last)).alias("language"))
    cells = cut_into_cells(points, n_shards, ["length", "language"], tolerance * total / n_shards)
    return with_slots(cells).select("id", "size", "text_crc32", F.col("cell").alias("shard"), "slot")
