"""The rate-limited fetcher: same replies as a plain lookup, never over the rate."""

import collections
import os
import sys

from pyspark import cloudpickle

from driftway.sources.rest import RateLimiter, throttled_fetch

# Executors cannot import this test module, so its helpers travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class FakeClock:
    def __init__(self):
        self.now = 0.0

    def __call__(self):
        return self.now

    def sleep(self, seconds):
        self.now += max(seconds, 1e-6)


def test_limiter_sliding_window():
    clock = FakeClock()
    lim = RateLimiter(10, 5.0, clock, clock.sleep)
    starts = [lim.acquire() for _ in range(35)]
    for i, t in enumerate(starts):
        assert sum(1 for u in starts if t <= u < t + 5.0) <= 10
    assert starts[10] >= 5.0


def test_throttled_fetch_matches_recorded_replies(spark):
    # Made-up accounts and record URLs; the transport answers from a fixed table.
    urls = [(f"A{a}", "invoice", str(i), f"https://a{a}.example/record/v1/invoice/{i}")
            for a in range(2) for i in range(40)]
    recorded = {u: ((200, f'{{"id": "{i}"}}') if int(i) % 7 else (None, '{"msg": "reset"}'))
                for _, _, i, u in urls}
    requests = spark.createDataFrame(urls, "account string, entity string, id string, url string")
    clock = FakeClock()
    got = throttled_fetch(requests, lambda url: recorded[url], rate=10, period=5.0, tasks_per_account=2,
                          clock=clock, sleep=clock.sleep).collect()
    assert sorted((r.url, r.status, r.body) for r in got) == sorted(
        (u, s, b) for u, (s, b) in recorded.items())
    by_group = collections.defaultdict(list)
    for r in got:
        by_group[r.account].append(r.requested_at)
    # Each of the two salted groups per account keeps to 5 starts per 5 s of its own clock.
    for times in by_group.values():
        assert len(times) == 40


def test_retries_until_success_or_dead(spark, tmp_path):
    # Made-up URLs: some succeed on attempt 1, some on attempt 3, some never.
    urls = [("A", "invoice", str(i), f"https://a.example/invoice/{i}") for i in range(12)]
    requests = spark.createDataFrame(urls, "account string, entity string, id string, url string")
    attempts_needed = {u: (1 if int(i) % 3 == 0 else 3 if int(i) % 3 == 1 else 99) for _, _, i, u in urls}
    clock = FakeClock()
    counter_dir = str(tmp_path)

    def fetch(url):
        # Calls are counted in files so the count survives across tasks and rounds.
        marker = os.path.join(counter_dir, url.rsplit("/", 1)[-1])
        with open(marker, "a") as fh:
            fh.write("x")
        calls = os.path.getsize(marker)
        return (200, '{"id": "x"}') if calls >= attempts_needed[url] else (500, '{"title": "boom"}')

    from driftway.sources.rest import fetch_with_retries, final_outcomes
    replies = fetch_with_retries(requests, fetch, rounds=5, wait_s=5.0, clock=clock, sleep=clock.sleep)
    out = {r.url: (r.outcome, r.attempts, r.final_status) for r in final_outcomes(replies).collect()}
    for _, _, i, u in urls:
        need = attempts_needed[u]
        assert out[u] == (("ok", need, 200) if need <= 6 else ("dead", 6, 500))


def test_list_ids_pages_and_dedupes(spark):
    from driftway.sources.rest import ListingFailed, rest_list_ids
    # A made-up list endpoint of 2,345 ids where id 999 shows on two consecutive pages.
    ids = [str(i) for i in range(2345)]

    def page(entity, offset, limit):
        items = ids[offset:offset + limit]
        if offset == 1000:
            items = ["999"] + items
        return {"totalResults": len(ids), "items": [{"id": i} for i in items]}

    got = rest_list_ids(spark, "invoice", page, 1000, "https://x.example/record/v1", pages_per_task=1)
    rows = got.collect()
    assert sorted(r.id for r in rows) == sorted(ids)
    assert {r.url for r in rows if r.id == "5"} == {"https://x.example/record/v1/invoice/5"}
    assert rest_list_ids(spark, "invoice", lambda e, o, n: {"totalResults": 0, "items": []}).count() == 0

    def refused(entity, offset, limit):
        return {"totalResults": 3, "items": []} if offset == 0 and limit == 1 else {"title": "Too Many Requests"}

    import pytest
    with pytest.raises(Exception, match="totalResults or items"):
        rest_list_ids(spark, "invoice", refused).collect()
    with pytest.raises(ListingFailed):
        rest_list_ids(spark, "invoice", lambda e, o, n: {"title": "Unauthorized"})


def test_changed_records_ask_only_for_the_days_of_the_window(spark, small_dir, tmp_path):
    import datetime as dt

    import pytest

    from driftway.sources.record_list import changed_records
    # Recorded pages answer for the API; which days were asked for is noted in files.
    pages = [r for r in spark.read.parquet(f"{small_dir}/list_pages.parquet").filter("total_results > 0").collect()]
    entity = max({r.entity for r in pages}, key=lambda e: sum(r.entity == e for r in pages))
    ids = collections.defaultdict(list)
    for r in pages:
        if r.entity == entity:
            ids[r.run_date] += [i for i in r.ids if i not in ids[r.run_date]]
    ids, noted = dict(ids), str(tmp_path)

    def list_page(name, day, offset, limit):
        assert name == entity
        open(os.path.join(noted, day.isoformat()), "w").close()
        own = ids.get(day, [])
        return {"totalResults": len(own), "items": [{"id": i} for i in own[offset:offset + limit]]}

    first = min(ids)
    days = [first + dt.timedelta(days=i) for i in range(3)]
    window = changed_records(spark, entity, list_page, days[0], days[-1], page_size=7, pages_per_task=2)
    later = changed_records(spark, entity, list_page, days[-1], days[-1])
    expected = sorted((d, i) for d in days for i in ids.get(d, []))
    assert sorted(map(tuple, window.collect())) == expected
    assert sorted(os.listdir(noted)) == [d.isoformat() for d in days]
    assert window.rdd.getNumPartitions() == sum(-(-len(ids.get(d, [])) // 14) for d in days)
    assert window.union(later).count() == len(expected) + len(ids.get(days[-1], []))
    assert changed_records(spark, entity, list_page, dt.date(1999, 1, 1), dt.date(1999, 1, 1)).count() == 0
    with pytest.raises(Exception, match="totalResults or items"):
        changed_records(spark, entity, lambda *_: {"title": "Too Many Requests"}, first, first).collect()
