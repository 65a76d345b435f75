"""Add the flight key columns of an extract under their canonical names.

Extracts name the same column differently. A name is read as words, and each
column states which words it needs. A station column, say, ends with a word that
tells the end of the flight and words that describe a station; what stands
before does not matter. The original columns stay, and the canonical copies are
appended in one projection.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerorank import columns as C

PLANNED = frozenset({"scheduled", "sched", "plan", "planned"})
ORIGIN = frozenset({"departure", "dep", "origin", "org"})
DESTINATION = frozenset({"arrival", "arr", "destination", "dest"})
# These name a time as often as a place, so a station column needs more than them.
EVENTS = frozenset({"departure", "arrival"})
STATION = frozenset({"airport", "station", "iata", "code"})
TIME = frozenset({"datetime", "time"})


@dataclass(frozen=True)
class Meaning:
    """What a column's name has to say, apart from ``names``, which are accepted before any other column.

    Either a word of each ``needed`` set, and else only ``allowed`` words (any
    if that is None), or an ending: a word of ``place`` and words for a station.
    """

    names: tuple[str, ...] = ()
    needed: tuple[frozenset[str], ...] = ()
    allowed: frozenset[str] | None = frozenset()
    place: frozenset[str] = frozenset()

    def fits(self, words: list[str]) -> bool:
        if self.place:
            bare = list(words)
            while bare and bare[-1] in STATION:
                bare.pop()
            return bool(bare) and bare[-1] in self.place and (len(bare) < len(words) or bare[-1] not in EVENTS)
        known = self.allowed is None or set(words) <= self.allowed.union(*self.needed)
        return bool(self.needed) and known and all(one.intersection(words) for one in self.needed)


_LOCAL = frozenset({"local"})
MEANINGS = {
    C.COMPANY: Meaning(("company id", "airline id", "carrier", "carrier id")),
    C.FLIGHT_NUMBER: Meaning(("flight number", "flight", "flightno", "flight no", "flt number", "flt num")),
    C.DEP: Meaning(("scheduled departure station code",), place=ORIGIN),
    C.ARR: Meaning(("scheduled arrival station code",), place=DESTINATION),
    C.DEP_TS: Meaning((), (PLANNED, ORIGIN, TIME, _LOCAL), frozenset({"date"})),
    C.ARR_TS: Meaning((), (PLANNED, DESTINATION, TIME, _LOCAL), frozenset({"date"})),
    "aircraft_type": Meaning(("fleet type", "aircraft")),
    "ssr_wheelchair": Meaning((), (frozenset({"wheelchair", "wheelchairs", "wch", "wchr"}),), None),
    "umnr_flag": Meaning((), (frozenset({"umnr", "unaccompanied"}),), None),
    "transfer_bag_count": Meaning((), (frozenset({"transfer"}), frozenset({"bag", "bags"})), None),
    "checked_bag_count": Meaning((), (frozenset({"checked"}), frozenset({"bag", "bags"})), None),
}


class MissingKeyColumn(KeyError):
    """A required key column has no matching column in the table."""


def source_of(columns: list[str], canonical: str) -> str | None:
    """The column that supplies ``canonical``, or None. Of several equally good ones the first is taken."""
    if canonical in columns:
        return canonical
    meaning = MEANINGS.get(canonical, Meaning())
    spelled = {name: re.findall(r"[a-z0-9]+", name.lower()) for name in reversed(columns)}
    by_name = {" ".join(words): name for name, words in spelled.items()}
    exact = [by_name[name] for name in meaning.names if name in by_name]
    return next(iter(exact + [name for name in columns if meaning.fits(spelled[name])]), None)


def conform_columns(
    df: DataFrame,
    table: str,
    required: list[str] | None = None,
    optional: list[str] | None = None,
) -> DataFrame:
    """``df`` with canonical copies of its key columns, unchanged in value.

    ``required`` defaults to KEY5; a missing one raises :class:`MissingKeyColumn`
    naming the table and the column. ``optional`` columns are added when found.
    """
    required = list(C.KEY5) if required is None else required
    optional = [C.ARR_TS, "aircraft_type"] if optional is None else optional
    sources = {name: source_of(df.columns, name) for name in [*required, *optional]}
    for name in required:
        if sources[name] is None:
            raise MissingKeyColumn(f"{table}: no column for required key {name!r}; columns are {df.columns}")
    copies = {name: F.col(source) for name, source in sources.items() if source and source != name}
    return df.select("*", *(column.alias(name) for name, column in copies.items()))
