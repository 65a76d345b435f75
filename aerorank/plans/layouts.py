"""Flight extracts with different column names and optional columns, merged into one table.

Which optional columns an extract has is decided for that extract and carried in
its rows, so that merged rows do not forget where their values came from.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerorank import columns as C
from aerorank.operators.conform import conform_columns
from aerorank.operators.keys import greatest_per_key
from aerorank.plans.features import DEP_DELAY, with_delays, with_label
from aerorank.plans.ingest import normalize_keys, split_incomplete
from aerorank.sources.tables import FLIGHT_LEGS

PLANNED_TURN = "planned_turn_minutes"
MERGED_COLUMNS = [*C.KEY5, "aircraft_type", PLANNED_TURN, DEP_DELAY, "difficult", C.LOADED_AT]


def conform_layout(extract: DataFrame, name: str) -> DataFrame:
    """The flight columns of an extract, its planned turn and its departure delay.

    A planned ground time or a delay that the extract supplies wins over the
    scheduled ground time and the delay by its times. Columns it lacks are NULL.
    A missing key column is an error that names the extract and the column.
    """
    found = conform_columns(extract, name)
    types = {f.name: f.dataType for f in FLIGHT_LEGS.fields} | {C.DEP: "string", C.ARR: "string", "aircraft_type": "string"}
    has = lambda c: c in found.columns
    planned = next((c for c in ("planned_ground_time_minutes", "scheduled_ground_time_minutes") if has(c)), None)
    minutes = lambda c: (F.col(c) if c else F.lit(None)).cast("double")
    flights = found.select(
        *((F.col(c) if has(c) else F.lit(None)).cast(types[c]).alias(c) for c in C.FLIGHT_COLUMNS),
        minutes(planned).alias(PLANNED_TURN),
        *([minutes(DEP_DELAY).alias(DEP_DELAY)] if has(DEP_DELAY) else []),
    )
    return normalize_keys(with_delays(flights).select(*C.FLIGHT_COLUMNS, PLANNED_TURN, DEP_DELAY))


def merge_layouts(extracts: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """The labelled latest delivery of each flight over all ``extracts``, and rows without a complete key."""
    rows = reduce(DataFrame.unionByName, (conform_layout(extract, name) for name, extract in extracts.items()))
    flights, quarantine = split_incomplete(rows)
    return with_label(greatest_per_key(flights, C.KEY5, [C.LOADED_AT])).select(*MERGED_COLUMNS), quarantine
