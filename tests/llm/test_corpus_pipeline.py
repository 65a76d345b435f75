"""Each stage of the corpus pipeline on odd documents, and on none."""

from __future__ import annotations

import os
import random

import corpus_pipeline
import pytest

SCHEMA = "doc_id bigint, text string, source string, n_chars int, node string"


def _prose(seed: int, n: int = 80) -> str:
    return " ".join(random.Random(seed).choices([f"word{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(400)], k=n))


# The address is made up for the test.
LEAKED = _prose(90, 30)
TEXTS = {
    1: None, 2: "", 3: _prose(3), 4: _prose(3), 5: _prose(5) + f" {LEAKED} " + _prose(6), 6: _prose(7) + " write to a.b@c.example now",
    7: _prose(8, 20_000), 8: _prose(9),
}  # fmt: off
KEPT = {
    "quality": {3, 4, 5, 6, 7, 8},
    "near copies": {1, 2, 3, 5, 6, 7, 8},
    "benchmark leaks": {1, 2, 3, 4, 6, 7, 8},
    "personal data": set(TEXTS),
    "tokens": set(TEXTS),
}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
@pytest.mark.parametrize("name", list(KEPT))
def test_stage_keeps_what_it_should(spark, tmp_path, name):
    spark.createDataFrame([(1, LEAKED)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(k, text, None, len(text or ""), "own") for k, text in TEXTS.items()] + [(8, TEXTS[8], None, 0, "own")]
    docs, stage = spark.createDataFrame(rows, SCHEMA), dict(corpus_pipeline.STAGES)[name]
    found = stage(spark, docs, str(tmp_path)).collect()
    assert {r["doc_id"] for r in found} == KEPT[name]
    if name == "tokens":
        assert all((r["n_tokens"] > 0) == bool(TEXTS[r["doc_id"]]) for r in found)
    else:
        assert all(r["node"] == "own" for r in found)
        texts = {r["doc_id"]: r["text"] for r in found}
        changed = {k for k, text in texts.items() if text != TEXTS[k]}
        assert changed == ({6} if name == "personal data" else set())
        assert name != "personal data" or "write to [EMAIL] now" in texts[6]
    assert stage(spark, docs.where("false"), str(tmp_path)).count() == 0
