"""Quality and toxicity scores on held-out rows, licence recognition and web archives."""

import hashlib
import os
import random
import textwrap

import pytest
from pyspark.sql import functions as F

from sensorflow.llm import jobs
from sensorflow.llm.licence_table import RULES, SENTENCES
from sensorflow.llm.licences import scan_licences
from sensorflow.llm.loser_tree import LoserTree
from sensorflow.llm.quality import fit_quality, score_quality
from sensorflow.llm.tables import read_table
from sensorflow.llm.toxicity import Grammar, ToxicityModel, fit_toxicity
from sensorflow.llm.web_archives import read_captures, write_archives


def test_held_out_quality(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scored = jobs.quality_scores(spark, folder).join(read_table(spark, folder, "labels"), "doc_id").filter("held_out")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.97


def test_toxic_texts_are_found_and_clean_ones_left_alone(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scored = jobs.toxicity_scores(spark, folder).join(read_table(spark, folder, "labels"), "doc_id").filter("held_out")
    found, toxic, both, right = scored.agg(
        F.sum("predicted"), F.sum("toxic"), F.sum(F.col("predicted") * F.col("toxic")),
        F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()
    assert both / toxic > 0.9 and both / found > 0.95 and right > 0.95


def test_scores_without_labels(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "You are an idiot."), (None, "x")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, None, None)], "doc_id long, quality int, toxic int")
    assert {r.score for r in score_quality(docs, fit_quality(docs, labels)).collect()} == {0.5}
    score = fit_toxicity(docs, labels).score(F.col("text"))
    assert [r[0] > 0.5 for r in docs.orderBy("doc_id").select(score).collect()] == [False, False, False, True]
    assert docs.limit(0).select(ToxicityModel().score(F.col("text"))).collect() == []


def test_clause_kinds():
    # Made-up sentences, one for each kind of clause.
    text = "What trash. You idiot! They kill; kill him. He is not stupid\nShe said you are a moron. Stupidity"
    assert Grammar([]).count(text) == [1, 1, 0, 2, 1, 1]


@pytest.mark.parametrize("clause, kind", [
    # Made-up clauses: what stands before and after the abusive word decides.
    ("you idiot never listen", "insult at someone"), ("you aren't an idiot", "denied"), ("l'idiot", "insult"),
    ("you are a moron, he said", "reported"), ("i never said you are a moron", "reported"),
    ("stupid, i will hurt you", "threat at someone"), ("they never said that", "speech")])
def test_order_of_words_in_clauses(clause, kind):
    assert Grammar([]).kind(clause) == kind


def fitted_on(spark, texts):
    """A model fitted on ``(text, toxic)`` pairs."""
    rows = [(i, text, toxic) for i, (text, toxic) in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return fit_toxicity(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))


def prose(rng, words):
    return " ".join("".join(rng.choices("abcdefghij", k=8)) for _ in range(words))


def test_words_are_learned_from_texts_that_begin_alike(spark):
    # Made-up pages of one site, and near copies of one page; "zorbling" and "quuxish" are invented words.
    rng = random.Random(1)
    opening = "Welcome to the message board of our little town. "
    page = prose(rng, 400)
    texts = [(f"{opening}{prose(rng, 60)}. You zorbling!", 1) for _ in range(12)]
    texts += [(f"{page} quuxish {i}", 1) for i in range(12)] + [(opening + prose(rng, 60), 0) for _ in range(40)]
    stems = [s.rstrip("$") for s in fitted_on(spark, texts).stems]
    assert any("zorbling".startswith(s) for s in stems)
    assert not any("quuxish".startswith(s) for s in stems)


def test_word_families_are_abusive_only_together(spark):
    # Invented words: "zorb" begins one word of many clean texts, and three different words of toxic ones.
    rng = random.Random(2)

    def text(related):
        return f"{prose(rng, 60)} " + ", ".join("zorb" + "".join(rng.choices("klmnopqr", k=6)) for _ in range(related))

    model = fitted_on(spark, [(text(3), 1) for _ in range(40)] + [(text(1), 0) for _ in range(80)])
    assert model.families == ["zorb"] and "zorb" not in model.stems
    asked = spark.createDataFrame([(1, "zorbka zorbla zorbma"), (2, "zorbka zorbka zorbka"), (3, "zorbka, xzorbla, zorbma")],
                                  "n int, text string")
    assert [r[0] > 0.5 for r in asked.orderBy("n").select(model.score(F.col("text"))).collect()] == [True, False, False]


def test_threats_count_after_fitting_on_insults(spark):
    # Made-up sentences without a single threat.
    texts = [(f"You are an idiot, number {i}.", 1) for i in range(20)] + [(f"Garden number {i}.", 0) for i in range(200)]
    model = fitted_on(spark, texts)
    asked = spark.createDataFrame([(1, "I will kill you"), (2, "I will water the garden"), (3, "He is not stupid. She said you are a moron.")],
                                  "n int, text string")
    assert [r[0] > 0.5 for r in asked.orderBy("n").select(model.score(F.col("text"))).collect()] == [True, False, False]


def test_licences(spark):
    mit = " ".join(SENTENCES[s] for s in ("mit-grant", "mit-notice", "mit-as-is", "mit-liability"))
    rows = [(1, f"// x\n\n{mit.upper()}".replace(" OF ", "\nof ")), (2, "no end\nReleased under the MIT License.\nmore"),
            (3, "All rights reserved. " + SENTENCES["bsd-source"]), (4, None), (5, ""), (6, "The license is not stated.")]
    got = {r.doc_id: (r.licences, r.unmatched) for r in scan_licences(
        spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (["MIT"], []), 2: (["MIT"], []), 3: (["All-Rights-Reserved"], ["bsd-source"])}


def test_notices_on_lines_of_their_own_join_wrapped_ones(spark):
    bsd = "\n\n".join(textwrap.fill(SENTENCES[s], 70) for s in ("bsd-grant", "bsd-source", "bsd-binary"))
    text = f"my project\nReleased under the MIT License.\n{bsd}"
    docs = spark.createDataFrame([(1, text), (1, text)], "doc_id long, text string")
    assert [(r.licences, r.sentences) for r in scan_licences(docs).collect()] == [
        (["BSD-2-Clause", "MIT"], ["mit-released", "bsd-grant", "bsd-source", "bsd-binary"])]


def test_every_known_sentence_is_found_as_published(spark):
    # Wrapped lines, with addresses set apart by empty lines.
    rows = [(s, "Copyright 2020 A. Writer\n\n" + textwrap.fill(wording, 70).replace("at http", "at\n\n    http")
             .replace("at\nhttp", "at\n\n    http") + "\n\nThe text goes on\n") for s, wording in SENTENCES.items()]
    found = scan_licences(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert {r.doc_id: r.sentences for r in found} == {s: [s] for s in SENTENCES}
    mozilla = ("This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL "
               "was not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.")
    assert scan_licences(spark.createDataFrame([(1, mozilla)], "doc_id long, text string")).first().licences == ["MPL-2.0"]


@pytest.mark.parametrize("first, mark, last", [("", "", ""), ("/*", " * ", " */"), ("", "// ", ""), ("", "# ", "")])
def test_licences_in_file_headers(spark, first, mark, last):
    # Made-up headers, one for each rule: a copyright line, then the wrapped sentences.
    def header(sentences):
        words = " ".join(SENTENCES[s] for s in sentences).replace("the copyright holder nor", "the University of X nor")
        lines = ["Copyright (c) 2020 A. Writer", "", *textwrap.wrap(words, 70)]
        return "\n".join([first, *[(mark + line).rstrip() for line in lines], last, "", "int main"])

    rows = [(i, name, header(sentences)) for i, (name, sentences) in enumerate(RULES)]
    found = scan_licences(spark.createDataFrame(rows, "doc_id long, name string, text string")).collect()
    assert {r.doc_id: r.licences for r in found} == {i: [name] for i, name, _ in rows}


def test_loser_tree_merges_like_sorting():
    rng = random.Random(1)
    for _ in range(100):
        runs = [sorted(rng.choices(range(9), k=rng.randint(0, 5))) for _ in range(rng.randint(0, 6))]
        assert [runs[run][place] for run, place in LoserTree(runs)] == sorted(sum(runs, []))


def test_archives_round_trip(spark, scratch):
    # Made-up pages: copies above and below the size for revisits, header-like text, missing values.
    page = "<p>WARC/1.1\r\n\r\né" + "x" * 1000
    rows = [(1, "http://b.example/2", page), (2, "http://a.b.example/1?q=1", page), (3, "http://[bad", "short"),
            (4, None, "short"), (5, "http://b.example/2", None), (6, "http://b.example/a b", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    write_archives(pages, f"{scratch}/w", F.timestamp_seconds("page_id"), archive_bytes=2000)
    got = read_captures(spark, f"{scratch}/w").collect()
    assert [(r.url_key, r.captured_at, r.id) for r in got] == sorted((r.url_key, r.captured_at, r.id) for r in got)
    for i, url, html in rows:
        r, payload = next(r for r in got if r.id == i), (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", 6) if i in (1, 2) else ("response", None))


def test_long_pages_do_not_swell_archives(spark, scratch):
    pages = spark.range(400).selectExpr("id AS page_id", "'http://a.example/' || id AS url",
                                        "repeat('x', IF(id >= 380, 100000, 10) + int(id)) AS html")
    write_archives(pages.coalesce(1), f"{scratch}/w", F.timestamp_seconds("page_id"), archive_bytes=100_000)
    sizes = read_captures(spark, f"{scratch}/w").groupBy("archive").agg(F.sum("length").alias("bytes"), F.count("*").alias("n"))
    assert sizes.agg(F.sum("n")).first()[0] == 400
    assert sizes.filter("bytes > 800000 and n > 1").isEmpty()


def test_empty_tables(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert score_quality(docs, fit_quality(docs, labels)).collect() == []
    assert scan_licences(docs).collect() == []
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    write_archives(pages, f"{scratch}/w", F.timestamp_seconds("page_id"))
    assert read_captures(spark, f"{scratch}/w").collect() == []
