"""Texts that insult, told by a general word list and by the words that a corpus uses like it.

Insults stand in texts that are well formed otherwise, so nothing about a
text's shape shows them: each word is looked at itself, in any case and
without the punctuation around it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerorank.llm.batches import add_columns
from aerorank.llm.words import Piece, pieces

#: Words that hardly serve for anything but an insult; one is enough.
INSULTS = """
    idiot idiots idiotic moron morons moronic imbecile imbeciles stupid dumbass loser losers scum scumbag scumbags
    bastard bastards bitch bitches asshole assholes arsehole arseholes dimwit halfwit nitwit dickhead douchebag shithead
    fuckwit wanker twat bonehead blockhead numbskull cretin lowlife dipshit
    arschloch arschlöcher idioten dummkopf vollidiot trottel schwachkopf blödmann miststück wichser hurensohn
    connard connards connasse salaud salope abruti abrutie crétin imbécile enculé
    idiota idiotas imbécil estúpido estúpida gilipollas cabrón pendejo pendeja hijoputa
""".split()
#: Words that insult people but also describe things; it takes two different ones.
SLIGHTS = """
    dumb fool fools foolish jerk jerks clown clowns pathetic worthless disgusting trash garbage filthy vermin pig pigs
    ugly coward cowards useless ridiculous creep creeps freak freaks parasite parasites
    dumm dreck abschaum erbärmlich widerlich wertlos nul minable pathétique ordure dégoûtant débile
    basura patético asqueroso inútil payaso tarado escoria
""".split()
#: A word of the corpus counts as an insult after this many different combinations of listed words beside it.
LEAST = 10


def _hashes(words: list[str]) -> np.ndarray:
    return next(pieces(pa.array([" ".join(words)]), bare=True)).words


_LISTED = np.concatenate([_hashes(INSULTS), _hashes(SLIGHTS)])
_ORDER = np.argsort(_LISTED)
_WEIGHTS = np.repeat([2, 1], [len(INSULTS), len(SLIGHTS)])[_ORDER]
_LISTED = _LISTED[_ORDER]


def _places(words: np.ndarray, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``words`` are in the sorted ``known``, and where there."""
    if not len(known):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    place = np.minimum(np.searchsorted(known, words), len(known) - 1)
    at = np.flatnonzero(known[place] == words)
    return at, place[at]


def combinations(piece: Piece) -> np.ndarray:
    """For each text a number for the listed words that it holds, 0 if they make no insult."""
    at, place = _places(piece.words, _LISTED)
    cell = np.unique(piece.text_of[at] * len(_LISTED) + place)
    text_of, place = cell // len(_LISTED), cell % len(_LISTED)
    insults = np.bincount(text_of, _WEIGHTS[place], piece.n_texts) >= 2
    found = np.zeros(piece.n_texts, np.uint64)
    np.add.at(found, text_of, _LISTED[place])
    return np.where(insults, found | np.uint64(1), np.uint64(0)).view(np.int64)


@dataclass(frozen=True)
class Insults:
    """The word list and ``learned``, sorted hashes of more words of the same use."""

    learned: np.ndarray

    def found(self, texts: pa.Array) -> np.ndarray:
        """Whether each text insults."""
        return np.concatenate([self._of_piece(p) for p in pieces(texts, bare=True)])

    def _of_piece(self, piece: Piece) -> np.ndarray:
        at, _ = _places(piece.words, self.learned)
        return (combinations(piece) != 0) | (np.bincount(piece.text_of[at], minlength=piece.n_texts) > 0)


def _distinct_words(texts: pa.Array) -> list[pa.Array]:
    listed, words = [], []
    for piece in pieces(texts, bare=True):
        listed.append(combinations(piece))
        words += [np.unique(w).view(np.int64) for w in np.split(piece.words, piece.word_bounds[1:-1])]
    return [pa.array(np.concatenate(listed)), pa.array(words, pa.list_(pa.int64()))]


def learn(texts: DataFrame) -> Insults:
    """The words of ``texts`` (column ``text``) that stand beside listed insults more often than not.

    Texts with the same listed words count once, so that many copies of one
    insulting text do not turn its other words into insults.
    """
    rows = add_columns(texts, "text", _distinct_words, "listed bigint, words array<bigint>")
    each = rows.select("listed", F.explode("words").alias("word")).groupBy("word", "listed").count()
    beside, without = F.count_if(F.col("listed") != 0), F.sum(F.when(F.col("listed") == 0, F.col("count")).otherwise(0))
    of_word = each.groupBy("word").agg(beside.alias("beside"), without.alias("without"))
    # Two standard deviations above one half, so that chance does not decide.
    sure = F.col("beside") - 2 * F.sqrt("beside") > F.col("without")
    found = of_word.where((F.col("beside") >= LEAST) & sure).select("word").toArrow()
    return Insults(np.sort(found["word"].to_numpy().view(np.uint64)))
