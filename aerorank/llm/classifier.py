"""A quality classifier that needs no labelled rows.

Overlapping heuristic labellers vote on every text. Expectation-maximisation
estimates how accurate each is, and the resulting probabilities are the labels
from which a linear scorer over hashed word shapes learns. The scorer sees the
text itself, so it also judges texts on which the labellers abstain.

Insults are judged apart: they stand in texts of any shape, so how far that
labeller agrees with the others says nothing about it. Its word list, and words
that the corpus uses in the same way, make a text poor.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerorank.llm import insults
from aerorank.llm.batches import add_columns
from aerorank.llm.rules import probability, quality_votes, rules
from aerorank.llm.votes import count_votes, label_model
from aerorank.llm.words import POWERS, Piece, mix, pieces

FEATURES = 1 << 13
SAMPLE = 20_000


def _shape_codes() -> np.ndarray:
    """Small letters, capitals and digits are one sign each; other signs stand for themselves."""
    codes = np.arange(256)
    codes[128:] = codes[97:123] = 97
    codes[65:91] = 65
    codes[48:58] = 48
    return codes


_CODES = _shape_codes()


def shapes(piece: Piece) -> np.ndarray:
    """A hash of each word's shape: its signs in order, runs of equal signs taken as one (``Well!!`` is ``Aa!``)."""
    if not len(piece.starts):
        return np.empty(0, np.uint64)
    codes = _CODES[piece.data]
    changes = np.ones(len(codes), bool)
    changes[1:] = codes[1:] != codes[:-1]
    changes[piece.starts] = True
    changes &= ~np.isin(codes, (9, 10, 11, 12, 13, 32))
    rank = np.cumsum(changes)
    up, down = POWERS.upto(len(codes) + 1)
    signs = np.where(changes, mix(codes.astype(np.uint64)), np.uint64(0))
    return mix(np.add.reduceat(signs * up[rank], piece.starts) * down[rank[piece.starts]])


def hashed(piece: Piece) -> tuple[np.ndarray, np.ndarray]:
    """Feature and text of each observation: word shapes, pairs of them, and words said twice in a row."""
    shape, text_of = shapes(piece), piece.text_of
    pair = np.flatnonzero(text_of[1:] == text_of[:-1])
    again = pair[piece.words[pair] == piece.words[pair + 1]]
    keys = [shape, mix(shape[pair] * np.uint64(3) + shape[pair + 1]), np.full(len(again), 1, np.uint64)]
    return (np.concatenate(keys) % np.uint64(FEATURES)).astype(np.int64), np.concatenate(
        [text_of, text_of[pair], text_of[again]]
    )


@dataclass(frozen=True)
class Scorer:
    """Weight of each hashed feature; a text's score is their mean over its words, plus the last weight.

    A text that insults or has no words scores 0.
    """

    weights: np.ndarray
    insults: insults.Insults = insults.Insults(np.empty(0, np.uint64))

    def scores(self, texts: pa.Array) -> np.ndarray:
        found = []
        for piece in pieces(texts):
            feature, text_of = hashed(piece)
            total = np.bincount(text_of, self.weights[feature], piece.n_texts)
            score = total / np.maximum(piece.n_words, 1) + self.weights[-1]
            found.append(np.where(piece.n_words > 0, score, -np.inf))
        score = np.concatenate(found)
        good = 1 / (1 + np.exp(-np.clip(score, -50, 50)))
        return np.where(self.insults.found(texts) | np.isneginf(score), 0.0, good)


def sparse_features(texts: pa.Array) -> list[pa.Array]:
    """For each text its features and their shares of the words."""
    keys, values = [], []
    for piece in pieces(texts):
        feature, text_of = hashed(piece)
        cell, count = np.unique(text_of * FEATURES + feature, return_counts=True)
        share = count / np.maximum(piece.n_words, 1)[cell // FEATURES]
        cuts = np.searchsorted(cell, np.arange(1, piece.n_texts) * FEATURES)
        keys += np.split(cell % FEATURES, cuts)
        values += np.split(share, cuts)
    return [pa.array(keys, pa.list_(pa.int64())), pa.array(values, pa.list_(pa.float64()))]


def fit(keys: list[np.ndarray], values: list[np.ndarray], labels: np.ndarray, rounds: int = 300) -> Scorer:
    """Logistic regression on soft labels by accelerated gradient steps."""
    sizes = [len(k) for k in keys]
    row, key, value = np.repeat(np.arange(len(keys)), sizes), np.concatenate(keys), np.concatenate(values)
    weights, before = np.zeros(FEATURES + 1), np.zeros(FEATURES + 1)
    rate = 4 / (np.bincount(row, value**2, len(keys)).mean() + 1)
    for k in range(rounds):
        ahead = weights + k / (k + 3) * (weights - before)
        z = np.bincount(row, ahead[key] * value, len(keys)) + ahead[-1]
        off = 1 / (1 + np.exp(-np.clip(z, -50, 50))) - labels
        slope = np.append(np.bincount(key, off[row] * value, FEATURES), off.sum()) / len(keys)
        before, weights = weights, ahead - rate * (slope + 1e-5 * ahead)
    return Scorer(weights)


def train(docs: DataFrame, text: str = "text", sample: int = SAMPLE) -> Scorer | None:
    """A scorer for texts like those of ``docs``; None if there are none.

    The labellers' accuracies come from the votes of all rows. A random sample
    of about ``sample`` rows is labelled with them and fits the scorer; more
    rows would not change a model of this size.
    """
    texts = docs.select(F.col(f"`{text}`").cast("string").alias("text"))
    votes = count_votes(quality_votes(texts))
    if not votes:
        return None
    chosen = texts.sample(min(1.0, sample / sum(votes.values())), seed=1)
    label = probability(label_model(votes, len(rules())))
    labelled = quality_votes(chosen).withColumn("label", label).where("n_words > 0").select("text", "label")
    rows = add_columns(labelled, "text", sparse_features, "keys array<bigint>, shares array<double>")
    found = rows.select("label", "keys", "shares").toArrow()
    if not found.num_rows:
        return None
    keys, shares = ([np.asarray(x) for x in found[c].to_pylist()] for c in ("keys", "shares"))
    return replace(fit(keys, shares, found["label"].to_numpy()), insults=insults.learn(chosen))


def classify(docs: DataFrame, text: str = "text", threshold: float = 0.5, sample: int = SAMPLE) -> DataFrame:
    """``docs`` with ``quality`` (probability of good quality) and ``kept``; null and empty texts have quality 0."""
    scorer = train(docs, text, sample)
    if scorer is None:
        return docs.withColumns({"quality": F.lit(0.0), "kept": F.lit(False)})
    scored = add_columns(docs, text, lambda texts: [pa.array(scorer.scores(texts))], "quality double")
    return scored.withColumn("kept", F.col("quality") >= threshold)
