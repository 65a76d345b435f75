"""Adding columns that are computed from a text column, one Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType


ROWS_AT_ONCE = 1000


def add_columns(
    rows: DataFrame, column: str, compute: Callable[[pa.Array], list[pa.Array]], schema: str, end: Callable[[], None] | None = None
) -> DataFrame:
    """``rows`` with the columns of ``schema``, which ``compute`` makes from the values of ``column``.

    ``compute`` gets a few thousand values at once, nulls included, and returns an
    array for each new column. Columns of ``rows`` with these names are replaced.
    ``end`` runs when a task is done, to give back what it remembers.
    """
    new = StructType.fromDDL(schema)
    kept = [k for k, c in enumerate(rows.columns) if c not in new.names]
    source = rows.columns.index(column)
    packed = rows.select(F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row"))
    fields = packed.schema["row"].dataType.fields
    out = StructType([StructField("row", StructType([fields[k] for k in kept] or [StructField("none", BooleanType())])), *new.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                row = batch.column(0).slice(start, ROWS_AT_ONCE)
                rest = [row.field(k) for k in kept] or [pa.nulls(len(row), pa.bool_())]
                same = pa.StructArray.from_arrays(rest, [fields[k].name for k in kept] or ["none"])
                yield pa.RecordBatch.from_arrays([same, *compute(row.field(source))], ["row", *new.names])
        if end:
            end()
        # The process goes on to other tasks; memory that this one needed at its peak is given back.
        pa.default_memory_pool().release_unused()

    made = packed.mapInArrow(run, out)
    return made.select(*(F.col("row")[fields[k].name].alias(fields[k].name) for k in kept), *(F.col(f"`{c}`") for c in new.names))
