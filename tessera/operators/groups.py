"""A caller's own Python rule per group, for rules that neither an aggregate nor a window can state."""

from __future__ import annotations

import sys
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

Rule = Callable[[Iterator[tuple]], Iterable[tuple]]


def apply_per_group(df: DataFrame, by: Sequence[str], order: Sequence[str], given: Sequence[str], rule: Rule, results: str) -> DataFrame:
    """``df`` with the columns ``results`` (a schema) that ``rule`` works out, one group after the other.

    ``rule`` gets an iterator over the ``given`` columns of one group in ``order``. It yields one tuple
    of results for each row before it asks for the next, and keeps what it has to remember in its own
    variables. Rows stream through it in batches, so a group of any size takes no more memory than
    the rule does. Groups run side by side; null keys form a group. ``order`` should be a total order.
    """
    names = df.columns
    added = StructType.fromDDL(results)
    schema = StructType([*df.schema.fields, *added.fields])
    types = [to_arrow_type(field.dataType) for field in added.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: deque[pa.RecordBatch] = deque()

        def rows() -> Iterator[tuple[tuple, tuple]]:
            for batch in batches:
                if batch.num_rows:
                    waiting.append(batch)
                    keys, values = (zip(*(batch.column(name).to_pylist() for name in part)) for part in (by, given))
                    yield from zip(keys, values)

        found = chain.from_iterable(rule(map(itemgetter(1), group)) for _, group in groupby(rows(), itemgetter(0)))
        for first in found:
            batch = waiting.popleft()
            own = zip(first, *islice(found, batch.num_rows - 1))
            columns = [pa.array(values, kind) for values, kind in zip(own, types)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], [*names, *added.names])

    return df.repartition(*by).sortWithinPartitions(*by, *order).mapInArrow(run, schema)


# Tasks get the helpers of this module by value, so they also run where the library is not installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
