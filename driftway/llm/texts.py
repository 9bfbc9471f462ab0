"""Running a Python function over whole values of a column in Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

#: Rows held as Python objects at once.
ROWS = 128


def per_value(function: Callable, result: pa.DataType) -> Callable[..., Column]:
    """A column function that calls ``function`` once per row with the whole values of its columns.

    Spark hands the rows over in batches bounded by rows and bytes, and only a few rows at a time become
    Python objects, so memory follows the longest text, not the table.
    """

    @F.arrow_udf(from_arrow_type(result))
    def apply(*columns: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()
        parts = [pa.array([function(*row) for row in zip(*(c.slice(at, ROWS).to_pylist() for c in columns))], type=result)
                 for at in range(0, len(columns[0]), ROWS)]
        return pa.concat_arrays(parts) if parts else pa.array([], type=result)

    return apply


def beside(rows: DataFrame, packed: str, *results: str) -> DataFrame:
    """The columns of the struct ``packed``, then the results; a column named like a result gives way to it.

    Operators pack the rows they are given, so their own columns meet none of the caller's.
    """
    taken = {result.lower() for result in results}
    kept = [name for name in rows.schema[packed].dataType.names if name.lower() not in taken]
    return rows.select(*(F.col(packed)[name].alias(name) for name in kept), *results)
