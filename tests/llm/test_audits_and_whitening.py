"""Filter audits, license scans and whitening against plain versions, through the published queries.

Rows include nulls, repeats, very long texts, and columns named like those that are added.
"""

from __future__ import annotations

import math
import random
import re
from fractions import Fraction
from itertools import permutations

import numpy as np
import pytest

from aerorank.llm import filter_audit, licenses, queries, whitening


def _prose(seed: int, n: int = 60) -> str:
    return " ".join(random.Random(seed).choices([f"w{k}ord" for k in range(300)], k=n))


def _folder(spark, path, **tables) -> str:
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return str(path)


# ---------------------------------------------------------------------------
# Filters
# ---------------------------------------------------------------------------

TEXTS = [
    None, "", "", "short text", "short text", _prose(1), _prose(1), _prose(1), _prose(2) + " #tag", _prose(3).upper(),
    "again and again " * 30, "again and again " * 30, _prose(4) + "\x0b\n| table |", "Ä" * 70_000, _prose(5, 30_000), _prose(6) + "&",
]  # fmt: off


def _failures(texts: list[tuple[int | None, str]]) -> list[set[str]]:
    found = []
    for key, text in texts:
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
        tests = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": key is not None and any(t == text and k is not None and k < key for k, t in texts),
        }
        found.append({name for name, failed in tests.items() if failed})
    return found


def _plain_audit(docs, good, toxic) -> dict:
    failed = _failures([(key, text or "") for key, text, _ in docs])
    parts = {source or "" for _, _, source in docs}
    out = {}
    for order in permutations("ABCDE"):
        left = set(range(len(docs)))
        for step, name in enumerate(order, 1):
            gone = {k for k in left if name in failed[k]}
            for part in parts:
                mine = {k for k, d in enumerate(docs) if (d[2] or "") == part}
                out[part, "".join(order), step] = [
                    len((left - gone) & mine),
                    len(gone & mine),
                    sum(name in failed[k] for k in mine - left),
                    sum(failed[k] == {name} for k in mine),
                    sum(docs[k][0] in good for k in gone & mine),
                    sum(docs[k][0] in toxic for k in gone & mine),
                ]
            left -= gone
    for part in parts:
        for name in "ABCDE":
            steps = [("".join(o), o.index(name) + 1) for o in permutations("ABCDE")]
            total = sum(out[part, o, s][1] for o, s in steps)
            for o, s in steps:
                out[part, o, s].append(total)
    return out


def test_filter_interactions_match_removal_in_every_order(spark, tmp_path):
    docs = [(k, text, [None, "", "x", "y"][k % 4]) for k, text in enumerate(TEXTS)] + [(None, _prose(1), "x"), (3, "short text", "x")]
    labels = [(3, 1, 0), (5, 1, 0), (7, 1, 1), (8, 0, 1), (10, 1, None), (11, None, 1), (99, 1, 1)]
    folder = _folder(
        spark,
        tmp_path,
        documents=(docs, "doc_id bigint, text string, source string"),
        labels=(labels, "doc_id bigint, quality int, toxic int"),
    )
    found = {tuple(r)[:3]: list(r)[3:] for r in queries.filter_interactions(spark, folder).collect()}
    good, toxic = {k for k, q, _ in labels if q == 1}, {k for k, _, t in labels if t == 1}
    assert found == _plain_audit(docs, good, toxic)


def test_filter_audit_of_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string, source string, failed int")
    conditions = queries.quality_filters(docs["text"])
    assert filter_audit.audit(docs, conditions, "E", {}).count() == 0


def test_filter_audit_without_copies_keeps_own_conditions(spark):
    rows = spark.createDataFrame([(1, "a", "p", 5), (2, "b", "p", 1)], "doc_id int, text string, source string, row int")
    found = filter_audit.audit(rows, {"X": rows["row"] > 2, "Y": rows["text"] == "b"}, None, {}).collect()
    assert {(r["filter_order"], r["step"]): (r["kept"], r["removed"], r["shapley"]) for r in found} == {
        ("XY", 1): (1, 1, 2), ("XY", 2): (0, 1, 2), ("YX", 1): (1, 1, 2), ("YX", 2): (0, 1, 2)
    }  # fmt: off


# ---------------------------------------------------------------------------
# Licenses
# ---------------------------------------------------------------------------

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def _plain_notices(text: str) -> tuple:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = sorted(
        (at, label) for phrase, label in PHRASES.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()
    )
    return (
        len(words),
        len(places),
        places[0][0] if places else None,
        places[-1][0] if places else None,
        ",".join(sorted({label for _, label in places})),
    )


LICENSED = [
    None, "", "...", "GNU General Public License", "gnu general-public\nLICENSE, cc cc by; by", "MIT license " * 3000, "mit licenſe, mit Kcense",
    _prose(1) + " Apache License CC BY-NC 4.0 " + _prose(2), "public license gnu general", "apache\x00license", "éapache license", _prose(3, 20_000) + " cc by",
    "the mit. the license mit license", "x mit x license apache mit license", "a gnu general public gnu general public license",
]  # fmt: off


def test_license_phrases_match_a_plain_scan(spark, tmp_path):
    texts = LICENSED + [" ".join(random.Random(k).choices("gnu general public license apache cc by mit of".split(), k=k)) for k in range(40)]
    rows = [(k, text) for k, text in enumerate(texts)] + [(3, texts[3]), (None, texts[4])]
    folder = _folder(spark, tmp_path, documents=(rows, "doc_id bigint, text string"))
    found = queries.license_notices(spark, folder).collect()
    assert len(found) == len(rows)
    by_id = {r["doc_id"]: r for r in found}
    for key, text in rows:
        row = by_id[key]
        assert tuple(row)[1:6] == _plain_notices(text or ""), text
        assert set(row["base_labels"].split(",")) <= set(row["labels"].split(",")) | {""}
        assert 0 <= row["score"] <= 1 and (row["score"] == 1 or not row["n_base"])


def test_passages_are_found_from_their_share_on(spark):
    """Each passage with words left out, anywhere in a text, against the share of its words in every block."""
    notices = licenses.PASSAGES
    texts = []
    for k, notice in enumerate(notices * 3):
        draw, words = random.Random(k), notice.words
        kept = [w for w in words if draw.random() > k / len(notices) / 12]
        texts.append(f"{_prose(k, draw.randrange(90))} {' '.join(kept)} {_prose(k + 50, draw.randrange(90))}")
    docs = spark.createDataFrame([(k, t, "old") for k, t in enumerate(texts)], "k int, body string, licenses string")
    for row in licenses.find_licenses(docs, "body", notices).collect():
        words, expected = row["body"].split(), set()
        for notice in notices:
            size, own = len(notice.words), set(notice.words)
            for start in range(0, len(words), size):
                common = len(own & set(words[start : start + 2 * size]))
                if 100 * common >= 80 * len(own):
                    expected.add((notice.label, start, common / len(own)))
        assert {(m["label"], m["places"][0], m["share"]) for m in row["licenses"]} == expected
    assert licenses.find_licenses(docs.where("false"), "body").count() == 0


# ---------------------------------------------------------------------------
# Whitening
# ---------------------------------------------------------------------------


def _points(vectors) -> list[list[int] | None]:
    usable = lambda v: v is not None and len(v) == 5 and all(x is not None and math.isfinite(x) for x in v)
    return [[math.floor(64 * x) + 1_000_000 for x in v] if usable(v) else None for v in vectors]


def test_whitening_matches_exact_covariance(spark, tmp_path):
    draw = np.random.default_rng(1)
    mixed = (draw.normal(size=(300, 5)) * [3, 2, 1, 0.5, 0.2]) @ np.linalg.qr(draw.normal(size=(5, 5)))[0] + 7
    vectors = [[float(x) for x in v] for v in mixed]
    vectors += [None, [], [1.0, None, 2.0, 3.0, 4.0], [math.nan] * 5, [math.inf] * 5, [1.0, 2.0]] + [vectors[0]] * 200
    folder = _folder(spark, tmp_path, embeddings=(list(enumerate(vectors)), "vec_id bigint, embedding array<double>"))
    found = {(r["vec_id"], r["component"]): r for r in queries.whitened_embeddings(spark, folder).collect()}

    points = _points(vectors)
    distinct = sorted({tuple(p) for p in points if p})
    n, sums = len(distinct), [sum(column) for column in zip(*distinct)]
    exact = [[float(Fraction(sum((n * p[i] - sums[i]) * (n * p[j] - sums[j]) for p in distinct), n**3)) for j in range(5)] for i in range(5)]
    values, axes = np.linalg.eigh(np.array(exact))
    values, axes = values[::-1], axes[:, ::-1]
    assert {key for key, _ in found} == {k for k, p in enumerate(points) if p} and len(found) == 5 * 500
    signs = {}
    for (key, component), row in found.items():
        away = np.array([float(Fraction(n * x - s, n)) for x, s in zip(points[key], sums)])
        white = away @ axes[:, component - 1] / math.sqrt(values[component - 1])
        sign = signs.setdefault(component, math.copysign(1, white * row["whitened"]))
        assert row["whitened"] == pytest.approx(sign * white, abs=1e-9)
        assert row["deviation"] == sum((n * x - s) ** 2 for x, s in zip(points[key], sums)) and row["n"] == n
        assert row["explained"] == pytest.approx(values[component - 1] / values.sum(), rel=1e-9)
        assert row["identity_error"] < 1e-9


def test_whitening_of_few_or_flat_vectors(spark):
    rows = lambda vectors: spark.createDataFrame([(v, "old") for v in vectors], "v array<float>, whitened string")
    sizes = lambda data: [len(r["whitened"]) for r in whitening.whiten(data, "v", whitening.fit(data, "v")).collect()]
    assert sizes(rows([])) == [] and sizes(rows([None, []])) == []
    assert sizes(rows([[1.0, 2.0]] * 3)) == [0, 0, 0]
    assert sizes(rows([[1.0, 2.0], [3.0, 4.0], [5.0, 6.0]])) == [1, 1, 1]


def test_rotations_of_the_factor_give_eigenvectors():
    draw = np.random.default_rng(2)
    for size, rank in ((1, 1), (7, 7), (20, 13), (64, 64)):
        base = draw.normal(size=(size, rank)) * np.geomspace(1, 1e-3, rank)
        matrix = base @ base.T
        factor = whitening.pivoted_cholesky(matrix)
        assert factor.shape[1] == rank and np.allclose(factor @ factor.T, matrix, atol=1e-13)
        values, vectors = whitening.jacobi(factor)
        assert np.allclose(vectors @ vectors.T, np.eye(rank), atol=1e-12)
        assert np.allclose(values, np.linalg.eigvalsh(matrix)[::-1][:rank], rtol=1e-7, atol=1e-14)
        assert np.allclose(matrix @ vectors.T, vectors.T * values, atol=1e-12)
