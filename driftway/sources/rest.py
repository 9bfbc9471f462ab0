"""Fetching record URLs from a REST API on the executors, under a per-account request rate.

Requests are spread over ``tasks_per_account`` salted groups per account;
each group owns ``rate // tasks_per_account`` starts per ``period`` seconds,
so all tasks of an account together never start more than ``rate`` requests
in any window of ``period`` seconds, wherever the groups run.  Fetching is
I/O on the executors through a caller-supplied ``fetch(url) -> (status, body)``
(``status`` None for a connection failure); replies keep the failure rule
of the plain lookup: an error keeps its body and URL.
"""

from __future__ import annotations

import collections
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Fetch = Callable[[str], tuple]

REPLY_SCHEMA = ("account string, entity string, id string, url string, requested_at double, "
                "status int, body string")


class RateLimiter:
    """At most ``rate`` starts in any ``period`` seconds (sliding window of start times)."""

    def __init__(self, rate: int, period: float, clock: Callable[[], float] = time.monotonic,
                 sleep: Callable[[float], None] = time.sleep) -> None:
        if rate < 1:
            raise ValueError("rate must be at least 1")
        self.rate, self.period, self.clock, self.sleep = rate, period, clock, sleep
        self.starts: collections.deque[float] = collections.deque()

    def acquire(self) -> float:
        """Wait until a start is allowed; return the start time."""
        while True:
            now = self.clock()
            while self.starts and now - self.starts[0] >= self.period:
                self.starts.popleft()
            if len(self.starts) < self.rate:
                self.starts.append(now)
                return now
            self.sleep(self.period - (now - self.starts[0]))


def throttled_fetch(requests: DataFrame, fetch: Fetch, rate: int = 10, period: float = 5.0,
                    tasks_per_account: int = 1, clock: Callable[[], float] = time.time,
                    sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """Fetch every ``url`` of ``requests`` (columns account, entity, id, url) under the rate limit.

    Returns one row per request with its start time, status and body.
    """
    k = max(1, min(int(tasks_per_account), int(rate)))
    per_group = rate // k
    salted = requests.select("account", "entity", "id", "url",
                             F.pmod(F.xxhash64("url"), F.lit(k)).alias("fetch_group"))
    grouped = salted.repartition("account", "fetch_group").sortWithinPartitions("account", "fetch_group")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        limiters: dict[tuple, RateLimiter] = {}
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                lim = limiters.setdefault((row.account, row.fetch_group), RateLimiter(per_group, period, clock, sleep))
                started = lim.acquire()
                status, body = fetch(row.url)
                out.append((row.account, row.entity, row.id, row.url, started,
                            None if status is None else int(status), body))
            yield pd.DataFrame(out, columns=["account", "entity", "id", "url", "requested_at", "status", "body"]) \
                .astype({"status": "Int32"})

    return grouped.mapInPandas(run, REPLY_SCHEMA)


def fetch_with_retries(requests: DataFrame, fetch: Fetch, rounds: int = 5, wait_s: float = 5.0, rate: int = 10,
                       period: float = 5.0, tasks_per_account: int = 1, clock: Callable[[], float] = time.time,
                       sleep: Callable[[float], None] = time.sleep) -> DataFrame:
    """First-round fetches plus up to ``rounds`` more rounds for the URLs still failing.

    Each round's replies are checkpointed (to ``spark.checkpoint.dir``) so
    no later action fetches again, and rounds are ``wait_s`` apart.  Returns
    every reply with its ``attempt`` (1 to rounds + 1); a URL is asked again
    only while it has no success.
    """
    from driftway.operators.replies import is_success

    def one_round(reqs: DataFrame, attempt: int) -> DataFrame:
        got = throttled_fetch(reqs, fetch, rate, period, tasks_per_account, clock, sleep)
        return got.withColumn("attempt", F.lit(attempt)).withColumn("ok", is_success("status", "body")).checkpoint()

    replies = one_round(requests, 1)
    failed = replies.filter(~F.col("ok"))
    for attempt in range(2, rounds + 2):
        if failed.isEmpty():
            break
        sleep(wait_s)
        again = one_round(failed.select("account", "entity", "id", "url"), attempt)
        replies = replies.unionByName(again)
        failed = again.filter(~F.col("ok"))
    return replies


def final_outcomes(replies: DataFrame) -> DataFrame:
    """One outcome per URL: ok or dead, attempts made, and the last status."""
    return (replies.groupBy("account", "entity", "id", "url")
            .agg(F.count(F.lit(1)).alias("attempts"), F.max("ok").alias("_ok"),
                 F.max(F.struct("attempt", "status")).alias("_last"))
            .select("account", "entity", "id", "url", F.col("attempts").cast("int").alias("attempts"),
                    F.when(F.col("_ok"), "ok").otherwise("dead").alias("outcome"),
                    F.col("_last.status").alias("final_status")))


class ListingFailed(RuntimeError):
    """A list page was refused or malformed: the extraction run fails, as it must not land a partial list."""


def rest_list_ids(spark, entity: str, list_page: Callable[[str, int, int], dict], page_size: int = 1000,
                  base_url: str = "", pages_per_task: int = 8) -> DataFrame:
    """Ids of every record an entity's list endpoint returns, with their record URLs.

    ``list_page(entity, offset, limit)`` returns the parsed JSON page
    (``totalResults`` and ``items`` with ``id``).  The total is probed once on
    the driver; pages at offsets 0, ``page_size``, ... below it are fetched on
    the executors.  A reply without ``totalResults`` or ``items`` fails the
    run; zero results is a success.  Ids repeated across pages (offset paging
    over changing data) appear once.
    """
    probe = list_page(entity, 0, 1)
    if "totalResults" not in probe:
        raise ListingFailed(f"{entity}: probe reply has no totalResults")
    total = int(probe["totalResults"])
    schema = "offset long, id string"
    if total == 0:
        return spark.createDataFrame([], "id string, url string")
    n_pages = (total + page_size - 1) // page_size
    offsets = spark.range(0, n_pages, numPartitions=max(1, (n_pages + pages_per_task - 1) // pages_per_task)) \
        .select((F.col("id") * page_size).alias("offset"))

    def fetch_pages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for offset in pdf["offset"]:
                page = list_page(entity, int(offset), page_size)
                if "totalResults" not in page or "items" not in page:
                    raise ListingFailed(f"{entity}: page at offset {offset} has no totalResults or items")
                rows += [(int(offset), str(item["id"])) for item in page["items"]]
            yield pd.DataFrame(rows, columns=["offset", "id"])

    ids = offsets.mapInPandas(fetch_pages, schema).select("id").distinct()
    return ids.select("id", F.concat(F.lit(base_url.rstrip("/") + "/" if base_url else ""), F.lit(entity),
                                     F.lit("/"), F.col("id")).alias("url"))
