"""Vector search, language identification, licence scan, mixing and web archives."""

import base64
import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from airstrata.llm import jobs, language_id, license_scan, source_mixing, vector_search, warc


def test_largest_products_match_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.normal(size=6).astype("f4")]) for i in range(700)]
    rows += [(700, None), (701, [1.0, None] * 3), (702, [float("nan")] * 6), (703, rows[0][1])]
    vector = vector_search.whole_components(F.col("v"), 1024)
    table = spark.createDataFrame(rows, "id long, v array<float>").select("id", vector.alias("vector"))
    found = vector_search.top_inner_products(table, table.where("id % 100 = 0"), 10).collect()
    good = [(i, np.floor(np.array(v) * 1024)) for i, v in rows if i < 700 or i == 703]
    for query, own in good[:700:100]:
        scores = sorted((-int(own @ v), i) for i, v in good if i != query)[:10]
        mine = sorted((r["rank"], r.vec_id, r.score) for r in found if r.query_id == query)
        assert mine == [(n + 1, i, -s) for n, (s, i) in enumerate(scores)]
    assert vector_search.top_inner_products(table.limit(0), table.limit(0)).count() == 0


def test_held_out_languages_are_recognised(spark):
    # Made-up words from different syllables stand for two languages.
    rng, parts = random.Random(2), {"aa": ["the", "ing", "ou", "wh"], "bb": ["zu", "ich", "ö", "ver"]}

    def text(language, words=30):
        return " ".join("".join(rng.choices(parts[language], k=3)) for _ in range(words))

    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 150)]
    models = language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    tests = [("aa", text("aa")), ("bb", text("bb", 400)), ("und", None), ("und", "12 !?"), ("und", "")]
    docs = spark.createDataFrame([(*row, "x") for row in tests], "want string, text string, score string")
    found = language_id.identify_languages(docs, models).collect()
    assert [r.lang_pred for r in found] == [r.want for r in found]
    assert [r.rejected for r in found] == [r.want == "und" for r in found]
    strange = spark.createDataFrame([("qxj kpf " * 100,)], "text string")
    assert language_id.identify_languages(strange, models).first().rejected
    assert language_id.learn_languages(docs.limit(0).withColumnsRenamed({"want": "lang", "score": "doc_id"})) is None


def test_licence_notices_are_found_and_ordinary_text_is_not(spark):
    texts = ["Words.\nReleased under the MIT License.\nMore words of the text.", None, "",
             "Licensed under the Apache License, Version 2.0.", "He renewed the old driving license",
             "Released under the Quorvel License."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.paragraph): (r.family, r.confirmed) for r in license_scan.scan_licences(docs).collect()}
    assert found == {(0, 1): ("MIT", True), (3, 0): ("Apache", True), (5, 0): ("unknown", False)}


def test_licence_notices_are_found_inside_long_lines(spark):
    around = " ".join(f"word{i} of the story" for i in range(100))  # made up, 400 words
    names = {"MIT": "Released under the MIT License.", "GPL": "Licensed under the GNU GPL version 3 or later."}
    texts = [f"{around} {text} {around}" for text in names.values()] + [f"{around} {around}"]
    texts.append(f"{names['MIT']} {around} {names['GPL']}")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = license_scan.scan_licences(docs).collect()
    assert sorted((r.doc_id, r.family) for r in found) == [(0, "MIT"), (1, "GPL"), (3, "GPL"), (3, "MIT")]
    assert all(names[r.family].rstrip(".") in r.notice for r in found)


def test_licence_identifiers_of_source_files_are_found(spark):
    texts = ["SPDX-License-Identifier: MIT", "License: MIT", "SPDX-License-Identifier: GPL-3.0-only",
             "Sie kam mit.", "mit der Bahn"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: (r.family, r.confirmed) for r in license_scan.scan_licences(docs).collect()}
    assert found == {0: ("MIT", True), 1: ("MIT", True), 2: ("GPL", True)}


def test_mix_meets_targets_within_the_smallest_documents(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.randint(0, 60), rng.choice(["a", "a", "a", "b", None, "é"])) for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = source_mixing.mix_sources(docs).collect()
    sizes, targets, taken = {}, {}, {}
    for r in found:
        assert r.copies in (0, 1, 2) and r.taken == r.copies * r.size
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        targets[r.source] = r.target
    total = sum(sizes.values())
    assert abs(sum(targets.values()) - 1.5 * total) < 1e-3
    level = max(targets[s] / w for s, w in {"a": 5, "b": 2, "é": 1, None: 5}.items())
    for source, weight in {"a": 5, "b": 2, "é": 1, None: 5}.items():
        assert abs(targets[source] - min(2 * sizes[source], weight * level)) < 1e-3
        assert abs(taken[source] - targets[source]) <= 3
    assert source_mixing.mix_sources(docs.limit(0)).count() == 0


def test_archives_give_back_payloads_that_hold_version_lines(spark, scratch):
    tricky = "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\nWARC/1.1\r\n"
    html = [None, "", "<p>é</p>", "<p>é</p>", tricky, "end\r\n"]
    pages = spark.createDataFrame([(i, "http://a b", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    warc.write_pages(pages.coalesce(1), f"{scratch}/w")
    found = {r.record_id: r for r in warc.read_records(spark, f"{scratch}/w").collect()}
    assert len(found) == len(html)
    for number, text in enumerate(html):
        data, record = (text or "").encode(), found[f"urn:page:{number}"]
        assert record.digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert record.http_length == len(data)
        revisit = number in (0, 2)
        assert record.record_type == ("revisit" if revisit else "response")
        assert bytes(record.payload) == (b"" if revisit else data)
        assert record.refers_to == (f"urn:page:{number + 1}" if revisit else None)
    warc.write_pages(pages.limit(0), f"{scratch}/none")
    assert warc.read_records(spark, f"{scratch}/none").count() == 0


def test_pages_without_an_id_keep_their_records_and_those_behind_them(spark, scratch):
    rows = [(None, "u", "first"), (1, "u", "a"), (None, "u", "a"), (2, "u", "b"), (None, "u", "first")]
    spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1).write.parquet(
        f"{scratch}/pages.parquet")
    found = jobs.archive_pages(spark, scratch, f"{scratch}/w").collect()
    assert sorted((r.page_id or 0, r.payload_bytes, r.record_type, r.refers_to) for r in found) == [
        (0, 1, "revisit", 1), (0, 5, "response", None), (0, 5, "response", None),
        (1, 1, "response", None), (2, 1, "response", None)]
