"""A prefix tree over ordered sets, searched for sets that overlap enough."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple


class Entry(NamedTuple):
    """A set from some common element on.

    ``rest`` are the known elements behind that one, in order; ``left`` is how
    many there are behind it in all, known or not; ``size`` that of the set.
    """

    node: int
    group: int
    size: int
    left: int
    rest: tuple[int, ...]


def required(a: int, b: int, percent: int) -> int:
    """The least overlap of sets of these sizes that makes ``percent`` of their union."""
    return -(-percent * (a + b) // (100 + percent))


@dataclass
class Node:
    run: tuple[int, ...]  # elements that all sets below share next
    smallest: int  # smallest set below
    left: int  # most elements that a set below has behind the common one
    group: int | None  # group of all sets below, None if several
    ends: list[Entry] = field(default_factory=list)
    children: list[Node] = field(default_factory=list)


def build(entries: list[Entry]) -> Node:
    """The tree of ``entries``, which must be sorted by ``rest``. It may be as deep as the longest of them."""
    top: list[Node] = []
    todo = [(0, len(entries), 0, top)]
    while todo:
        # Entries from at to stop share their first depth elements.
        at, stop, depth, siblings = todo.pop()
        part, end = entries[at:stop], depth
        first, last = part[0].rest, part[-1].rest
        while end < min(len(first), len(last)) and first[end] == last[end]:
            end += 1
        groups = {e.group for e in part}
        node = Node(first[depth:end], min(e.size for e in part), max(e.left for e in part), groups.pop() if len(groups) == 1 else None)
        siblings.append(node)
        while at < stop and len(entries[at].rest) == end:
            node.ends.append(entries[at])
            at += 1
        while at < stop:
            key, begin = entries[at].rest[end], at
            while at < stop and entries[at].rest[end] == key:
                at += 1
            todo.append((begin, at, end, node.children))
    return top[0]


def search(tree: Node, probe: Entry, percent: int) -> Iterator[Entry]:
    """Sets of other groups that may overlap ``probe`` enough, none left out.

    The overlap so far is carried down and shared by all sets below. A subtree
    is left as soon as the elements that remain on either side cannot bring the
    overlap to what its smallest set requires. Elements behind the last that is
    known of ``probe`` may be shared as well, so they still count as remaining.
    """
    mine, known = set(probe.rest), probe.rest[-1:]
    stack = [(tree, 1, 0)]
    while stack:
        node, common, depth = stack.pop()
        if node.group == probe.group:
            continue
        depth += bisect_right(node.run, known[0]) if known else 0
        common += len(mine.intersection(node.run))
        ahead = probe.left - (bisect_right(probe.rest, node.run[-1]) if node.run else 0)
        if common + min(ahead, node.left - depth) < required(probe.size, node.smallest, percent):
            continue
        for entry in node.ends:
            sizes = sorted((entry.size, probe.size))
            if (
                entry.group != probe.group
                and 100 * sizes[0] >= percent * sizes[1]
                and common + min(ahead, entry.left - depth) >= required(*sizes, percent)
            ):
                yield entry
        stack += [(child, common, depth) for child in node.children]
