"""Ids of changed records as a Spark data source over a paginated list endpoint.

Each day of the window is listed by itself, and every range of pages of a day is one partition, so listing
runs on the executors and no id outside the window is asked for.

    changed_records(spark, "invoice", list_page, date(2024, 3, 10), date(2024, 3, 14))

``list_page(entity, day, offset, limit)`` returns the parsed page of records changed on that day, with
``totalResults`` and ``items``.

The window is an argument, not a pushed filter: Spark 4.1 keeps pushed filters of Python sources per loaded
source, so two differently filtered frames of one source would both read the window of the last one.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from driftway.sources.rest import ListingFailed

ListPage = Callable[[str, dt.date, int, int], dict]


class PageRange(InputPartition):
    """Consecutive pages of one day's list."""

    def __init__(self, day: dt.date, offsets: range) -> None:
        self.day, self.offsets = day, offsets


class RecordListReader(DataSourceReader):
    def __init__(self, entity: str, list_page: ListPage, first: dt.date, last: dt.date, page_size: int,
                 pages_per_task: int) -> None:
        self.entity, self.list_page, self.first, self.last = entity, list_page, first, last
        self.page_size, self.pages_per_task = page_size, pages_per_task

    def page(self, day: dt.date, offset: int, limit: int) -> dict:
        page = self.list_page(self.entity, day, offset, limit)
        if "totalResults" not in page or "items" not in page:
            raise ListingFailed(f"{self.entity}: page of {day} at offset {offset} has no totalResults or items")
        return page

    def partitions(self) -> list[PageRange]:
        days = [self.first + dt.timedelta(days=i) for i in range((self.last - self.first).days + 1)]
        step = self.page_size * self.pages_per_task
        found = []
        for day in days:
            total = int(self.page(day, 0, 1)["totalResults"])
            found += [PageRange(day, range(start, min(start + step, total), self.page_size)) for start in range(0, total, step)]
        # Spark asks for one partition at least.
        return found or [PageRange(self.first, range(0))]

    def read(self, partition: PageRange) -> Iterator[tuple]:
        for offset in partition.offsets:
            for item in self.page(partition.day, offset, self.page_size)["items"]:
                yield partition.day, str(item["id"])


def changed_records(spark: SparkSession, entity: str, list_page: ListPage, first: dt.date, last: dt.date,
                    page_size: int = 1000, pages_per_task: int = 8) -> DataFrame:
    """(modified_on, id) of an entity's records changed from the ``first`` to the ``last`` day, both included.

    An id that shows on two pages, as happens when records change while they are listed, comes twice.
    A refused or malformed page fails the job, as a partial list must not land.
    """

    class RecordList(DataSource):
        @classmethod
        def name(cls) -> str:
            return "record_list"

        def schema(self) -> str:
            return "modified_on date, id string"

        def reader(self, schema) -> RecordListReader:
            return RecordListReader(entity, list_page, first, last, page_size, pages_per_task)

    spark.dataSource.register(RecordList)
    return spark.read.format("record_list").load()
