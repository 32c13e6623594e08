"""Corpus operators on small made-up rows: round trips, brute force, held-out accuracy and odd input."""

from __future__ import annotations

import os
import random
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from tidemark.llm import byte_bpe, html_text, licences, ngram_join, packing, quality, toxicity
from tidemark.llm.licence_texts import APACHE_NOTICE, BSD_HEAD, BSD_NAMES, BSD_TAIL, MIT
from tidemark.llm.sample_pages import sample_pages

DOCS = "doc_id bigint, text string, id string, row int, n int"  # the last three clash with names used inside
ODD = [(None, "a b c", "x", 1, 1), (7, None, "x", 1, 1), (8, "", None, None, None), (9, " \n\t", "x", 1, 1), (9, " \n\t", "x", 1, 1)]


def docs(spark, texts, extra=()):
    return spark.createDataFrame([(k, t, "x", 1, 1) for k, t in enumerate(texts)] + list(extra), DOCS)


@pytest.fixture(scope="module")
def ranks():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_encoding_equals_the_public_library_and_decodes_back(ranks):
    own = byte_bpe.codec(ranks)
    public = tiktoken.Encoding("t", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    draw = random.Random(3)
    texts = ["", "a" * 5000, "<|endoftext|>", "don't  stop\n\n 12th"] + [
        "".join(draw.choice("aabbethn é中🎉\n'!1") for _ in range(draw.randint(1, 300))) for _ in range(300)]
    for text in texts:
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == public.encode_ordinary(text)
        assert own.decode(ids) == text.encode()


def test_encoding_keeps_odd_rows(spark, ranks):
    assert byte_bpe.encode_texts(docs(spark, ["hello"], ODD), ranks).count() == 6
    assert byte_bpe.encode_texts(docs(spark, []), ranks).count() == 0


@pytest.mark.parametrize("capacity", [8, 64])
def test_packing_is_gapless_complete_and_tight(spark, ranks, capacity):
    draw = random.Random(5)
    texts = ["one two three " * draw.randint(0, 12) for _ in range(300)]
    rows = packing.pack(docs(spark, texts, ODD), ranks, capacity).collect()
    sequences, tokens = {}, 0
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        tokens += r["length"]
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    assert len(sequences) <= 1.1 * tokens / capacity + 1
    assert len({(r["row"], r["piece"]) for r in rows}) == len(rows)
    assert packing.pack(docs(spark, []), ranks, capacity).count() == 0


def test_linked_texts_equal_brute_force(spark):
    draw = random.Random(8)
    base = [[f"w{draw.randint(0, 400)}" for _ in range(draw.choice([3, 8, 30, 120]))] for _ in range(25)]
    texts = []
    for words in base:
        for _ in range(6):
            changed = list(words)
            for _ in range(draw.randint(0, 3)):
                changed[draw.randrange(len(changed))] = f"w{draw.randint(0, 400)}"
            texts.append(" ".join(changed))
    got = {r["doc_id"]: r for r in ngram_join.similar_texts(docs(spark, texts), 2, 70).collect()}
    sets = [{tuple(t.split()[i:i + 2]) for i in range(max(1, len(t.split()) - 1))} for t in texts]
    root = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        same = len(sets[a] & sets[b])
        if 100 * same >= 70 * len(sets[a] | sets[b]) and root[a] != root[b]:
            low, high = sorted((root[a], root[b]))
            root = [low if x == high else x for x in root]
    assert [got[k]["component_id"] for k in range(len(texts))] == root
    assert [got[k]["n_shingles"] for k in range(len(texts))] == [len(s) for s in sets]


def test_one_text_of_each_group_stays_and_wordless_rows_too(spark):
    text = " ".join(f"w{k}" for k in range(60))
    kept = ngram_join.one_of_each(docs(spark, [text, text, text + " more", "other words here"], ODD)).collect()
    assert sorted(str(r["doc_id"]) for r in kept) == ["0", "3", "7", "8", "9", "9", "None"]
    assert ngram_join.one_of_each(docs(spark, [])).count() == 0


def test_licences_are_found_in_any_spelling(spark):
    mit = "MIT LICENCE\n\nCopyright (c) 2020 Some One\n" + MIT.upper().replace(",", " ;")
    texts = [mit, "text\nReleased under the MIT License.\nmore", "licensed under nothing", "..."]
    got = {(r["doc_id"], r["licence"], r["scope"], r["line"]) for r in licences.scan_licences(docs(spark, texts, ODD)).collect()}
    assert got == {(0, "MIT", "text", None), (1, "MIT", "line", 1)}


def test_licences_are_found_inside_longer_texts(spark):
    header = "/*\n * Copyright 2020 Some One\n" + "".join(f" * {line}\n" for line in APACHE_NOTICE.strip().splitlines()) + " */\nint main() {}\n"
    readme = f"# Fox\n\nA tool. Permission is hereby granted to laugh.\n\n## Licence\n{MIT}\nThanks!\n{MIT}"
    clauses = "".join(f"# {line}\n" for line in (BSD_HEAD + BSD_NAMES + BSD_TAIL).splitlines() if line) + "import fox\n"
    texts = [header, readme, clauses, "x = 1\n# This file is licensed under the MIT License.\n", MIT, MIT.replace("free of charge", "for a fee") + "more",
             "permission is hereby granted " * 3000]
    got = sorted((r["doc_id"], r["licence"], r["scope"], r["line"]) for r in licences.scan_licences(docs(spark, texts, ODD)).collect())
    assert got == [(0, "Apache-2.0", "part", None), (1, "MIT", "part", None), (2, "BSD-3-Clause", "part", None), (3, "MIT", "line", 1), (4, "MIT", "text", None)]
    assert licences.scan_licences(docs(spark, [])).count() == 0


def test_long_licences_are_found_as_whole_documents(spark):
    whole = {f.name.removesuffix(".txt").partition("_")[0]: f.read_text() for f in Path(licences.__file__).with_name("full_licences").iterdir()}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0", "CC-BY-SA-4.0"} == set(whole)
    names = [*sorted(whole), "Apache-2.0", "GPL-2.0", "LGPL-2.1"]
    texts = [whole[k].upper() for k in sorted(whole)] + [
        whole["Apache-2.0"].replace("[yyyy] [name of copyright owner]", "2020 Some One"),
        whole["GPL-2.0"].split("END OF TERMS")[0], "Licensed under the LGPL-2.1"]
    got = {(r["doc_id"], r["licence"]) for r in licences.scan_licences(docs(spark, texts)).where("scope = 'text'").collect()}
    assert got == set(enumerate(names))


def made_up_text(draw, insult=False, junk=False):
    words = ["".join(draw.choices(["ka", "lo", "mi", "ren", "the", "of"], k=draw.randint(1, 3))) for _ in range(draw.randint(15, 60))]
    if insult:
        words[draw.randrange(len(words))] = draw.choice(["blockhead", "nitwit", "dimwit"])
    return " ".join(w.upper() + "!!" if junk else w for w in words)


def test_toxicity_network_learns_words_wherever_they_stand():
    draw = random.Random(1)
    label = [k % 4 == 0 for k in range(1600)]
    texts = [made_up_text(draw, insult=x) for x in label]
    table = lambda a, b: pa.table({"text": pa.array(texts[a:b], pa.large_string()), "label": np.array(label[a:b], int)})
    net = toxicity.train(table(0, 1200))
    scores = np.concatenate([net.scores(*x) for x in toxicity.scan(table(1200, 1600)["text"].chunk(0))])
    assert ((scores >= toxicity.THRESHOLD) == np.array(label[1200:])).mean() > 0.97
    few = toxicity.train(table(0, 200))
    scores = np.concatenate([few.scores(*x) for x in toxicity.scan(table(1200, 1600)["text"].chunk(0))])
    assert ((scores >= toxicity.THRESHOLD) == np.array(label[1200:])).mean() > 0.95


def test_quality_tables_tell_junk_from_text():
    draw = random.Random(2)
    good = np.array([k % 5 > 0 for k in range(1000)])
    x = quality.features(pa.array([made_up_text(draw, junk=not g) for g in good], pa.large_string()))
    scores = quality.train(x[:700], good[:700].astype(int)).scores(x[700:])
    assert ((scores >= quality.THRESHOLD) == good[700:]).mean() > 0.98


def test_classifiers_score_odd_rows_and_one_sided_labels(spark):
    one_class = pa.table({"text": pa.array(["a", ""], pa.large_string()), "label": np.array([1, 1])})
    rows = docs(spark, ["word " * 30000], ODD)
    for scored in (toxicity.score_toxicity(rows, toxicity.train(one_class), score="n"),
                   quality.score_quality(rows, quality.train_on_texts(one_class), score="n")):
        assert scored.where(F.col("n").between(0, 1)).count() == 6


def test_main_text_without_the_parts_around_it():
    trees = html_text.train(sample_pages(400))
    page = """<body><header>Site</header><nav><ul><li><a href=x>Home</a></li></ul></nav><div class="cookie-notice">We use cookies.</div>
      <article><h1>Title &amp; more</h1><p>First  <b>bold</b>ly\nput, with words.<br><p>Second one.<script>if (a<b) {}</script>
      <div class="ad">Buy now</div></article><section id="comments"><p>Nice post!</p></section><footer>&copy; us</footer>"""
    assert html_text.main_texts([page, None, "", "plain words"], trees) == [
        "Title & more First boldly put, with words. Second one.", "", "", "plain words"]


def test_paragraphs_go_on_after_embedded_elements(spark):
    embedded = {"svg": ('<svg class="icon"><title>t</title><path d=""/></svg>', ""), "picture": ("<picture><source srcset=a><img src=a></picture>", ""),
                "button": ("<button>copy</button>", ""), "ruby": ("<ruby>ka<rt>lo</rt></ruby>", "kalo"), "math": ("<math><mi>x</mi><mo>=</mo></math>", "x="),
                "custom": ("<x-term>term</x-term>", "term")}
    page = "<body><nav><a href=x>Home</a></nav><article><h1>A title</h1><p>The energy is {} as everyone knows, so it stays.</p><p>More words follow here.</p></article>"
    rows = [(k, "u", page.format(html), "x", 1) for k, (html, _) in embedded.items()] + [("none", None, None, None, None), ("blank", "u", "", "x", 1)]
    pages = spark.createDataFrame(rows, "page_id string, url string, html string, text string, n_chars int")
    trees = html_text.train()
    got = {r["page_id"]: r["text"] for r in html_text.extract_main_text(pages.drop("text"), trees).collect()}
    want = {k: " ".join(f"A title The energy is {text} as everyone knows, so it stays. More words follow here.".split()) for k, (_, text) in embedded.items()}
    assert got == want | {"none": "", "blank": ""}
    assert html_text.extract_main_text(pages.drop("text").limit(0), trees).count() == 0
