"""Each text operation against a plain version of itself, with nulls, repeats, long texts and empty tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aerorank.llm import bpe, chat, classifier, html, jaccard, leaks, pii, rules, urls, warc
from aerorank.llm.components import connected_components
from aerorank.llm.trie import Entry, build, search
from aerorank.llm.words import pieces

SCHEMA = "doc_id bigint, text string, size string"  # a column of the input named like one that is added


def _prose(seed: int, n: int = 80) -> str:
    return " ".join(random.Random(seed).choices([f"word{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(400)], k=n))


def _docs(spark, texts):
    return spark.createDataFrame([(k, text, "kept") for k, text in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n\t ", "one", "Two words", "a b c d e f g h\n" * 5, _prose(1), _prose(1), "x" * 50_000, "é\x1cü 😀 ß"]


def test_counts_match_a_plain_count(spark):
    texts = ODD + [_prose(k) + "\nsame line\nsame line" for k in range(5)]
    found = {r["doc_id"]: r for r in rules.judge(_docs(spark, texts)).collect()}
    for k, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        row = found[k]
        assert (row["n_words"], row["word_chars"]) == (len(words), sum(map(len, words)))
        assert (row["n_repeat_words"], row["n_dup_lines"]) == (len(covered), len(lines) - len(set(lines)))
        assert row["size"] == "kept"


def test_classifier_keeps_prose_and_rejects_junk(spark):
    good = [_prose(k) for k in range(60)]
    # Made up for the test: shouting and signs as junk pages have them.
    bad = [_prose(k).upper().replace(" ", "!! ") for k in range(10)] + [_prose(k).replace(" ", "### ") for k in range(10)]
    kept = [r["kept"] for r in classifier.classify(_docs(spark, good + bad)).orderBy("doc_id").collect()]
    assert all(kept[:60]) and not any(kept[60:])
    assert classifier.classify(_docs(spark, ["x"]).where("false")).count() == 0


def test_classifier_rejects_insults_in_good_prose(spark):
    # Made up for the test: insults in otherwise good prose, and a word that this corpus only uses beside them.
    listed = ["idiot", "Moron!", "“scum”", "loser,", "STUPID"]
    beside = [f"{_prose(k)} {listed[k % 5]} {listed[k // 5 % 5]} {_prose(k + 100)} gorbel" for k in range(25)]
    clean = [_prose(k) for k in range(200, 300)] + [_prose(1) + " the clown threw idiotproof pies"]
    texts = beside + [_prose(300) + " Gorbel."] + clean
    kept = [r["kept"] for r in classifier.classify(_docs(spark, texts)).orderBy("doc_id").collect()]
    assert not any(kept[:26]) and all(kept[26:])


@pytest.mark.skipif("TEST_DATA_DIR" not in os.environ, reason="needs labelled texts")
def test_classifier_against_labels(spark, data_root):
    read = lambda table: spark.read.parquet(f"{data_root}/sf0.1/{table}.parquet")
    docs = read("documents").select("doc_id", "text", "lang")
    labels = read("labels").withColumnRenamed("quality", "good")
    rows = classifier.classify(docs).join(labels, "doc_id").select("kept", "good", "toxic", "lang").collect()
    # The toxic texts in other languages hold no insults.
    toxic = [r["kept"] for r in rows if r["toxic"] and r["lang"] == "en"]
    clean = [r["kept"] for r in rows if r["good"] and not r["toxic"]]
    assert sum(toxic) < 0.05 * len(toxic) and sum(clean) > 0.99 * len(clean)


def _grams(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_prefix_tree_finds_sets_of_another_size():
    """A set and a part of it that is just large enough, whichever of both searches for the other."""
    draw = random.Random(1)
    for _ in range(300):
        whole = sorted(draw.sample(range(1000), draw.randint(10, 100)))
        part = sorted(draw.sample(whole, -(-8 * len(whole) // 10)))
        prefixes = [s[: len(s) - 80 * len(s) // 100 + 1] for s in (whole, part)]
        first = min(set(prefixes[0]) & set(prefixes[1]))
        entries = [
            Entry(k, k, len(s), len(s) - s.index(first) - 1, tuple(prefix[prefix.index(first) + 1 :]))
            for k, (s, prefix) in enumerate(zip((whole, part), prefixes))
        ]
        assert list(search(build(entries[:1]), entries[1], 80)) == entries[:1]
        assert list(search(build(entries[1:]), entries[0], 80)) == entries[1:]


def test_prefix_tree_of_nested_sets():
    """Thousands of sets, each the beginning of the next, as versions of a growing page have them."""
    entries = [Entry(k, k, 3000, 2999, tuple(range(k))) for k in range(3000)]
    assert {e.node for e in search(build(entries), entries[-1]._replace(group=-1), 80)} == set(range(3000))


def test_near_copies_match_all_pairs(spark):
    edit = lambda text, at, word: " ".join(word if k == at else w for k, w in enumerate(text.split()))
    texts = ODD + [edit(_prose(k), at, "new") for k in (1, 2, 3) for at in (0, 20, 40, 79)] + [_prose(1) + _prose(9)]
    sets, group = [_grams(t, 4) for t in texts], list(range(len(texts)))
    for a, one in enumerate(sets):
        for b in range(a):
            if one and sets[b] and 100 * len(one & sets[b]) >= 85 * len(one | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = jaccard.near_copies(_docs(spark, texts), width=4, percent=85).orderBy("doc_id").collect()
    assert [(r["n_shingles"], r["component_id"]) for r in found] == [(len(s), g) for s, g in zip(sets, group, strict=True)]


def test_groups_are_only_sought_again_for_new_links(spark, monkeypatch):
    calls, seek = [], jaccard.connected_components
    monkeypatch.setattr(jaccard, "connected_components", lambda edges: calls.append(1) or seek(edges))
    found = jaccard.near_copies(_docs(spark, [_prose(1), _prose(1) + " new", _prose(2)])).orderBy("doc_id").collect()
    assert [r["component_id"] for r in found] == [0, 0, 2] and len(calls) == 1


def test_components_of_paths_stars_and_nothing(spark):
    edges = [(k, k + 1) for k in range(1, 20)] + [(100, 100 + k) for k in range(1, 9)] + [(209, 200 + k) for k in range(9)] + [(300, 300)]
    found = connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()
    expected = {k: 1 for k in range(1, 21)} | {k: 100 for k in range(100, 109)} | {k: 200 for k in range(200, 210)}
    assert sorted(map(tuple, found)) == sorted(expected.items())
    assert connected_components(spark.createDataFrame([], "a bigint, b bigint")).isEmpty()


def test_hashing_words_needs_little_memory():
    column = pa.array([_prose(k, 1000) for k in range(400)])
    tracemalloc.start()
    for piece in pieces(column):
        piece.windows(5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16 << 20


def test_blocks_of_a_common_ngram_stay_small(spark):
    """1,000 unlinked nodes in 10 blocks: each pair of nodes meets, and no group holds more than two blocks."""
    rows = spark.range(1000).selectExpr("1 gram", "id node", "true probes", "10L blocks", "10L probe_blocks")
    groups = {}
    for row in jaccard._in_blocks(rows).collect():
        groups.setdefault((row["home_block"], row["probe_block"]), []).append(row)
    assert len(groups) == 100 and max(map(len, groups.values())) <= 200
    met = {(a["node"], b["node"]) for g in groups.values() for a in g if a["home"] for b in g if b["probes"]}
    assert len(met) == 1000 * 1000


def test_near_copies_in_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "BLOCK", 2)
    monkeypatch.setattr(jaccard, "CENTRES", 0)
    monkeypatch.setattr(jaccard, "MORE_CENTRES", 0)
    test_near_copies_match_all_pairs(spark)


def test_leaks_match_exact_containment(spark):
    items = [(1, _prose(50, 30)), (2, _prose(51, 12)), (3, "three short words"), (4, None)]
    texts = [*ODD, _prose(2) + " " + items[0][1].upper() + " end", "x three short words y", " ".join(items[1][1].split()[:6])]
    found = leaks.find_leaks(_docs(spark, texts), spark.createDataFrame(items, "item_id int, text string"))
    pairs = {(r["doc_id"], leak["item"]) for r in found.collect() for leak in r["leaks"]}
    assert pairs == {(len(ODD), 1), (len(ODD) + 1, 3)}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs tokenizer files")
def test_encoding_equals_the_tokenizers_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    texts = [*ODD, "<|endoftext|>It's ΑΣ <b>42</b>", "ab" * 500]
    for row in bpe.encode_texts(_docs(spark, texts), path, decoded="decoded").collect():
        ids = plain.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["ids"] == ids
        assert row["decoded"] == plain.decode(ids, skip_special_tokens=False)


def test_main_text_follows_the_host(spark):
    page = "<nav><a href=/>Home</a></nav><div class='post 7'><p>{}</div><div class=comments>No &amp; no</div><footer>F</footer>"
    rows = [(k, "http://a.example/x", page.format(text)) for k, text in enumerate(["One <b>t</b>wo &lt; three " * 9, "Short.", "", "x"])]
    rows += [(8, None, None), (9, "http://b.example", "no tags")]
    found = {r["page_id"]: r["text"] for r in html.extract_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert found == {0: " ".join(["One two < three"] * 9), 1: "Short.", 2: "", 3: "x", 8: "", 9: "no tags"}


def test_examples_restore_the_conversation(spark):
    # Made-up turns that contain the template's own marks.
    rows = [(1, 0, "user", "a <|end|>\n \\|> b"), (1, 1, "assistant", "<|user|>\\"), (1, 2, "user", None), (2, 0, None, "x")]
    turns = chat.format_turns(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    found = {r["conv_id"]: r for r in chat.digest_conversations(turns).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found[1]["turns_sha256"] == digest("".join(f"{r or ''}\n{t or ''}\n" for c, _, r, t in rows if c == 1))
    assert (found[1]["loss_sha256"], found[1]["loss_chars"], found[2]["loss_chars"]) == (digest("<|user|>\\"), 9, 0)
    example = chat.expand(turns).collect()
    assert len(example) == 1 and example[0]["context"].startswith("<|user|>\na ")


def test_each_reply_has_its_whole_context(spark):
    # Made-up turns: two replies and a question that stays open.
    rows = [(1, k, "assistant" if k in (1, 3) else "user", f"t{k}") for k in range(5)]
    turns = chat.format_turns(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    text = [f"<|{role}|>\n{text}<|end|>\n" for _, _, role, text in rows]
    expected = [("".join(text[:k]), text[k]) for k in (1, 3)]
    assert [(r["context"], r["reply"]) for r in chat.expand(turns).collect()] == expected
    found = chat.digest_conversations(turns).collect()
    assert [r["formatted_chars"] for r in found] == [sum(len(a + b) for a, b in expected) + len(text[4])]
    assert found[0]["n_turns"] == 5


def test_longest_url_rule_wins(spark):
    listed = [urls.Rule("com", "/", "allow"), urls.Rule("a.com", "/en/", "block")]
    cases = {
        "http://A.com/en/x": ("a.com/en/", "block"),
        "http://x.a.com/fr": ("com/", "allow"),
        "http://ba.com/en/": ("com/", "allow"),
        "http://a.net/x.com/": (None, "allow"),
        "https://casino.net?a.com/": (None, "block"),
        "http://a.com": (None, "allow"),
        "nothing": (None, "allow"),
    }
    pages = spark.createDataFrame([(u,) for u in cases] + [(None,)], "url string")
    found = {r["url"]: (r["rule"], r["verdict"]) for r in urls.filter_urls(pages, listed).collect()}
    assert found == cases | {None: (None, "allow")}


def test_archives_return_what_was_written(spark, tmp_path):
    large = "WARC/1.0\r\n\r\nContent-Length: 3\r\n" + "ü" * 600
    rows = [(1, "u\n", large), (2, None, large), (3, "u", "small"), (4, "u", "small"), (5, "u", None)]
    warc.write_archives(spark.createDataFrame(rows, "page_id bigint, url string, html string"), str(tmp_path / "w"))
    found = {r["page_id"]: (r["record_type"], r["refers_to"], r["payload"]) for r in warc.read_archives(spark, str(tmp_path / "w")).collect()}
    assert found[1] == ("revisit", 2, "") and found[2] == ("response", None, large)
    assert [found[k][2] for k in (3, 4, 5)] == ["small", "small", ""]


def test_personal_data_is_found_and_redacted(spark):
    # Numbers and addresses are made up for the test.
    texts = [*ODD, "😀 a.b@c.example, 10.0.0.256 10.0.0.25", "4111 1111-1111 1111 +1 (234) 555-1234", "4111111111111112"]
    found = pii.find_spans(_docs(spark, texts)).withColumn("kinds", F.transform("pii", lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"))))
    rows = {r["doc_id"]: r for r in pii.redact(found).collect()}
    assert rows[10]["kinds"] == ["email:2", "ip:28"] and rows[10]["text"] == "😀 [EMAIL], 10.0.0.256 [IP]"
    assert rows[11]["text"] == "[CARD] [PHONE]" and rows[12]["kinds"] == []
    assert [rows[k]["text"] for k in range(10)] == ODD


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<svg-icon>x</svg-icon><p>One</p><svg/><p>two</p><select-box>three</select-box>", "x One two three"),
        ("<div class='content no-sidebar'><p>All of it</p></div>", "All of it"),
        ("<div class='popup'><main><p>All of it</p></main></div>", "All of it"),
        ("<div><div class='article-header'><h1>Headline</h1></div><p>Body text</p></div>", "Headline Body text"),
        ("<div><p>One</p><p class=ad>Buy</p><p>two</p><p class='ad'>Buy<p>three</div>", "One two three"),
        ("<div><p>One long paragraph</p><ul><li>two<li class=comment>No <ul><li>reply</li></ul> more<li>three</ul></div>", "One long paragraph two three"),
        ("<div><p>One <span class=ads>Buy <b>now</b></span> two</p><button>Click <b>me</b></button>three</div>", "One two three"),
        ("<div><p>One</p><div class='site-footer'>F</div><div class='post-comments'><p>C</p></div><img class=ad>two</div>", "One two"),
        ("<article><p>A long enough article</p></article><div class=related><article>Teaser</article></div>", "A long enough article"),
    ],
)
def test_side_parts_go_and_the_article_stays(page, text):
    parsed = html.parse(page)
    assert parsed.text(parsed.best()) == text


def test_places_differ_at_any_depth():
    deep = "<div class={}>" + "<div>" * 3000 + "{}" + "</div>" * 3001
    parsed = html.parse(deep.format("a", "first text") + deep.format("b", "other"))
    assert parsed.text(parsed.best()) == "first text"


def test_pages_keep_columns_named_like_helpers(spark):
    rows = spark.createDataFrame([(1, "http://a.example", "<p>x</p>", "h", "p")], "id int, url string, html string, host string, path string")
    assert tuple(html.extract_text(rows).first()) == (1, "http://a.example", "<p>x</p>", "h", "p", "x")


def test_span_model_finds_secrets_that_nothing_names(spark):
    """Trained where tokens are named; the secrets are made up for the test, as are the columns that could clash."""
    draw = random.Random(4)
    secret = lambda: "".join(draw.choices("abcdefABCDEF0123456789", k=40)) + "a1"
    named = [f"{_prose(k, 20)} token = {secret()} {_prose(k + 1, 20)}" for k in range(200)]
    plain = [f"{_prose(k, 20)} {'-'.join(_prose(k, 4).split())} {_prose(k + 1, 20)}" for k in range(200)]
    model = pii.fit(_docs(spark, named + plain))
    assert model is not None
    docs = spark.createDataFrame([(f"x {secret()} y", 1, 2), (plain[0], 1, 2)], "text string, proposed int, _sure int")
    rows = pii.find_spans(docs, model=model).collect()
    assert [[s["kind"] for s in r["pii"]] for r in rows] == [["secret"], []]
    assert all((r["proposed"], r["_sure"]) == (1, 2) for r in rows)


def test_span_model_learns_from_every_span(spark):
    """One named secret among 60,000 other spans; all are made up for the test."""
    plain = [" ".join("abcdefghijklmnop1" + "q" * (k % 7) for k in range(100)) for _ in range(600)]
    assert pii.fit(_docs(spark, plain)) is None
    assert pii.fit(_docs(spark, ["token = a1b2c3d4e5f6a7b8d0", *plain])) is not None
