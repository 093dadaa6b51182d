"""Corpus operators against brute-force versions on small built tables, odd rows included."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import (
    byte_bpe, license_scan, minhash_dedup, mixing, quality_classifier, quality_rules, sharding, surrogates,
    vector_search,
)
from shelfwise.plans.storage import stager

SCHEMA = "doc_id long, text string, source string, size string"  # size clashes with an added column
LONG = " ".join(f"w{i * i % 9973}" for i in range(20_000))
RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")


def table(spark, texts, sources=("a", "b", None, "")):
    return spark.createDataFrame([(i, t, sources[i % len(sources)], "x") for i, t in enumerate(texts)], SCHEMA)


@pytest.fixture(scope="module")
def texts():
    plain = [" ".join(f"t{(i * 7 + j * j) % 900}" for j in range(20 + i % 40)) for i in range(60)]
    return [None, "", " \n\t", "one two", LONG, *plain, *plain[:5], "a b c d e a b c d e", "x\nlong line here\nlong line here"]


def test_shards_are_even_and_gapless(spark, texts):
    docs = table(spark, [*texts[5:], None, "", *["same copy of a text"] * 60])
    rows = sharding.shard_documents(docs, stager(spark, "test"), shards=4, piece_bytes=1500).collect()
    sizes = Counter()
    for r in rows:
        assert r["size"] == len((r.text or "").encode()) + 8
        sizes[r.shard] += r["size"]
    assert sorted(r.doc_id for r in rows) == list(range(docs.count()))
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in rows)
    for shard in range(4):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.shard_documents(docs.limit(0), stager(spark, "test")).count() == 0


def test_shard_cuts_do_not_grow_with_the_corpus(spark, monkeypatch):
    # A very long text, repeated rows, null ids and a name that clashes with a column made on the way.
    rows = [(i % 700 or None, LONG if i == 5 else "copy" if i % 3 else f"text {i}", "x") for i in range(1400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _before string")
    most, with_interval = [], sharding.with_interval
    monkeypatch.setattr(sharding, "with_interval", lambda df, keys, name: most.append(len(keys)) or with_interval(df, keys, name))
    for piece_bytes in (10**9, 200):
        found = sharding.shard_documents(docs, stager(spark, "test"), shards=3, piece_bytes=piece_bytes).collect()
        places = Counter((r.shard, r.slot) for r in found)
        assert len(places) == len(found) == 1400
        assert all((shard, slot - 1) in places for shard, slot in places if slot)
    assert max(most) <= 2 * (sharding.PROBES + 2)


def test_mix_meets_targets_under_the_cap(spark, texts):
    docs = table(spark, texts)
    rows = mixing.mix_sources(docs, stager(spark, "test")).collect()
    assert len(rows) == len(texts)
    sources = {r.source: r for r in rows}
    assert sum(r.target for r in sources.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    for name, s in sources.items():
        own = [r for r in rows if r.source == name]
        assert s.target <= 2 * s.source_size + 1e-6 and all(0 <= r.copies <= 2 for r in own)
        assert abs(sum(r.copies * r["size"] for r in own) - s.target) <= max(r["size"] for r in own)
    assert mixing.mix_sources(docs.limit(0), stager(spark, "test")).count() == 0


def test_rule_measures_match_brute_force(spark, texts):
    def brute(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        n, covered = Counter(windows), set()
        for i, w in enumerate(windows):
            if n[w] > 1:
                covered.update(range(i, i + 5))
        lines = [line for line in (text or "").split("\n") if line.strip(" \t\n\v\f\r")]
        return len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)

    ledger = quality_rules.rule_ledger(table(spark, texts)).cache()
    for r in ledger.collect():
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == brute(r.text)
    rejected = ledger.where(quality_rules.fails(2)).count()
    report = {r.rule: r for r in quality_rules.ablation(ledger, 2).collect()}
    assert report["few_words"].rejected == ledger.where("n_words < 10").count()
    assert sum(r.only for r in report.values()) <= rejected


def test_scripts_without_blanks_are_no_long_words(spark):
    chinese, thai = "这是一个关于天气和城市的普通句子。" * 3, "นี่คือประโยคธรรมดาเกี่ยวกับสภาพอากาศ"
    texts = [" ".join(f"{chinese}{i}" for i in range(12)), " ".join(f"{thai}{i}" for i in range(12)), " ".join("x" * 30 + str(i) for i in range(12))]
    rows = quality_rules.rule_ledger(table(spark, texts)).withColumn("fails", quality_rules.fails(2)).orderBy("doc_id").collect()
    assert [r.fails for r in rows] == [False, False, True]


def test_discriminant_separates_and_handles_missing_labels(spark, texts):
    junk = [f"SYMBOLS ### $$$ {'%' * i} !!! A| B| C|" for i in range(30)]
    labelled = spark.createDataFrame([(i, t, int(i < len(texts))) for i, t in enumerate([*texts, *junk])], "doc_id long, text string, quality int")
    features = quality_classifier.with_statistics(labelled)
    scored = features.withColumn("score", quality_classifier.fit(features).score()).collect()
    right = sum((r.score >= 0.5) == (r.quality == 1) for r in scored)
    assert all(0 <= r.score <= 1 for r in scored) and right >= 0.9 * len(scored)
    assert quality_classifier.fit(features.limit(0)).share == 0.5


def test_encoding_equals_the_library_and_round_trips(spark, texts):
    import tiktoken

    with open(RANKS, "rb") as f:
        ranks = byte_bpe.read_ranks(f.read().splitlines())
    library = tiktoken.Encoding("test", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    odd = ["a   b", " a \n b  \n\n c ", "\0 x\0", "日本語" * 30, "é²½Ⅷ x's", "a" * 3000, "😀 😀  😀", "<|endoftext|>"]
    rows = byte_bpe.encode_documents(table(spark, [*texts, *odd]).withColumn("copy", mixing.F.col("text")), RANKS).collect()
    assert len(rows) == len(texts) + len(odd)
    for r in rows:
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(r["copy"] or "")
        assert bytes(r.decoded).decode() == (r["copy"] or "")


def test_license_templates():
    scan = lambda text: license_scan.scan(text.encode())
    assert scan("Released under the MIT License.")[4:] == ("", "mit", 1.0)
    assert scan("x ALL rights-reserved, all rights reserved")[:6] == (7, 2, 1, 4, "reserved", "reserved")
    assert scan("Copyright (c) 2020 Some Body. All rights reserved")[5] == "copyright,reserved"
    assert scan("Licensed under the Apache License, Version 2.0")[5] == "apache-2.0"
    assert scan("licensed under the apache licence version 2 0")[5] == ""
    assert scan("A license for rates under 4.0 percent")[5:] == ("", 0.0)
    assert scan("available under Creative Commons Attribution 4.0")[5:] == ("cc-by-4.0", 1.0)
    assert scan("(CC-BY 4.0)")[5:] == ("cc-by,cc-by-4.0", 1.0)
    assert scan("überall rights reserved")[1] == 0 and scan("") == (0, 0, None, None, "", "", 0.0)


def test_changed_licenses_score_less_than_whole_ones():
    for label in ("mit", "bsd"):
        whole = re.sub(r"\{\d+\}", "the holder", license_scan.TEMPLATES[label][-1]).replace("[", "").replace("]", "")
        changed = whole.replace("conditions", "conditions and never for profit", 1)
        opening = license_scan.OPENINGS[label]
        found = [license_scan.scan(t.encode())[5:] for t in (whole, changed, opening, whole.rsplit(" ", 1)[0])]
        modified = (f"{label}-modified", 0.75)
        assert found == [(label, 1.0), modified if label == "mit" else ("", 0.0), modified, modified]


def test_common_licenses_are_named_with_their_version():
    for text, label in {
        "Apache License Version 2.0, January 2004": "apache-2.0",
        "subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2.0",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.": "cc-by-nc-4.0",
        "CC BY-NC-SA 3.0": "cc-by-nc-sa-3.0",
        "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007": "gpl-3.0",
        "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License": "gpl-2.0",
        "GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1": "lgpl-2.1",
        "GPLv3": "gpl-3.0", "CC0 1.0 Universal": "cc0-1.0",
    }.items():
        labels, score = license_scan.scan(text.encode())[5:]
        assert set(labels.split(",")) - {"gpl", "cc-by"} == {label} and score == 1.0, text
    assert license_scan.scan(b"apache 2 0, general license version 3, attribution 4.0")[5:] == ("", 0.0)


def test_many_notices_in_a_long_text(spark):
    notice = "All rights reserved. CC BY-NC 4.0, general public license, copyright by all; "
    text = "x " + notice * 15_000
    rows = license_scan.scan_licenses(table(spark, [text, text, None])).withColumnRenamed("size", "other").orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word) for r in rows] == [(1 + 14 * 15_000, 45_000, 1, 1 + 14 * 14_999 + 8)] * 2 + [(0, 0, None, None)]
    assert rows[0].labels == "cc-by,cc-by-nc-4.0,copyright,gpl,reserved"
    assert license_scan.scan_licenses(table(spark, [text]).limit(0)).count() == 0


def test_near_duplicates_by_brute_force(spark):
    base = [[f"v{(s * 31 + i * i) % 5000}" for i in range(80)] for s in range(12)]
    texts = [None, "", "one two", "One TWO", "x"]
    for s, words in enumerate(base):
        for edit in range(12):
            copy = list(words)
            for k in range(edit // 3):
                copy[(edit * 13 + k * 29) % 80] = f"edit{s}x{edit}x{k}"
            texts.append(" ".join(copy))
    sets = []
    for t in texts:
        w = (t or "").lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = minhash_dedup.near_duplicates(table(spark, texts), stager(spark, "test"), similarity=0.85).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in enumerate(sets)}


def test_sketches_are_removed_before_links_are_searched(spark, monkeypatch):
    stage, seen, search = stager(spark, "test"), [], minhash_dedup.link_groups
    done = stage.done

    def record(table):
        seen.append(table.columns)
        done(table)
        with pytest.raises(Exception):
            table.count()

    monkeypatch.setattr(stage, "done", record)
    monkeypatch.setattr(minhash_dedup, "link_groups", lambda *args: (seen.append("search"), search(*args))[1])
    words = " ".join(f"w{i}" for i in range(60))
    found = minhash_dedup.near_duplicates(table(spark, [words, "other", words + " more"]), stage).collect()
    assert {r.doc_id: r.component_id for r in found} == {0: 0, 1: 1, 2: 0}
    assert seen[-1] == "search" and sum("sketch" in columns for columns in seen[:-1]) == 2


def test_marked_rows_hold_all_that_are_listed(spark):
    docs = spark.range(-5000, 5000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    listed = spark.range(-5000, 5000, 7)
    found = {r.doc_id for r in minhash_dedup.marked(docs, "doc_id", listed).collect()}
    assert found >= set(range(-5000, 5000, 7)) and len(found) < 1500


def test_surrogates_keep_format_and_identity(spark):
    # The people, addresses and numbers here are made up for this test.
    texts = [None, "", "no data in version 1.2.3 of 2020", "Mail ann.b7@mail.test.org or +1 (202) 555-0143", "ann.b7@mail.test.org and Frau Maria Muster, card 4111 1111 1111 1111, 10.1.2.3"]
    rows = {r.doc_id: r for r in surrogates.replace_personal_data(table(spark, texts), b"key", stager(spark, "test")).collect()}
    assert [rows[i].text for i in range(3)] == texts[:3] and rows[3].replaced == 2 and rows[4].replaced == 4
    for secret in ("ann.b7", "555-0143", "Muster", "4111 1111", "10.1.2.3"):
        assert all(secret not in (r.text or "") for r in rows.values())
    mail = re.search(r"\S+@\S+", rows[3].text)[0]
    assert mail in rows[4].text and re.fullmatch(r"[a-z]{3}\.[a-z]\d@[a-z]{4}\.[a-z]{4}\.example", mail)
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}", rows[3].text)
    assert re.search(r"Frau (\w+) [A-Z][a-z]{5},", rows[4].text)[1] in surrogates.GIVEN["latin", "f"]


def test_names_are_replaced_whole_and_agree(spark):
    # The people are made up for this test.
    texts = ["Mr Smith said no. Mr Smith went to Mr John Ronald Smith and Frau Anna Weber-Klein.", "Mr J. Smith's hat, Frau von der Klein here"]
    rows = {r.doc_id: r for r in surrogates.replace_personal_data(table(spark, texts), b"key", stager(spark, "test")).collect()}
    m = re.fullmatch(r"Mr (\w+) said no\. Mr (\w+) went to Mr [\w-]+ [\w-]+ (\w+) and Frau [\w-]+ (\w+)-(\w+)\.", rows[0].text)
    n = re.fullmatch(r"Mr [A-Z]\. (\w+)'s hat, Frau von der (\w+) here", rows[1].text)
    assert m[1] == m[2] == m[3] == n[1] and m[5] == n[2] and (rows[0].replaced, rows[1].replaced) == (4, 2)
    assert not re.search("Smith|John|Ronald|Anna|Weber|Klein", rows[0].text + rows[1].text)


def test_names_are_found_by_any_title_or_none_and_in_later_mentions(spark):
    # The people are made up for this test.
    texts = [
        "Dr John Smith met Miss Jane Roe and Prof. Ada Muster.", "Smith waited. Mr Smith came. SMITH left, said Roe.",
        "Anna Weber wrote to Herr Prof. Dr. Lee. Later Anna saw Weber and Lee.", "The Dr. said: plain words, Paris and Rome",
    ]
    repeated = table(spark, texts).union(table(spark, texts[:1]))
    found = {(r.doc_id, r.text) for r in surrogates.replace_personal_data(repeated, b"key", stager(spark, "test")).collect()}
    rows = dict(found)
    assert len(found) == 4 and rows[3] == texts[3]
    m = re.fullmatch(r"Dr (\w+) (\w+) met Miss (\w+) (\w+) and Prof\. (\w+) (\w+)\.", rows[0])
    assert m[1] in surrogates.GIVEN["latin", "m"] and {m[3], m[5]} <= set(surrogates.GIVEN["latin", "f"])
    assert rows[1] == f"{m[2]} waited. Mr {m[2]} came. {m[2].upper()} left, said Roe."  # Roe has no title or given name here
    n = re.fullmatch(r"(\w+) (\w+) wrote to Herr Prof\. Dr\. (\w+)\. Later (\w+) saw (\w+) and (\w+)\.", rows[2])
    assert n.group(1, 2, 3) == n.group(4, 5, 6) and not re.search("Anna|Weber|Lee", rows[2])
    assert surrogates.replace_personal_data(repeated.limit(0), b"key", stager(spark, "test")).count() == 0


def test_entities_of_a_very_long_text():
    # The people and addresses are made up for this test.
    text = " ".join(f"Mr Smith{'abcdefgh'[i % 8]} mail a{i}@mail.test" for i in range(20_000))
    assert len(surrogates.entities(text)) == 40_000


def test_many_single_names_get_distinct_surrogates(spark):
    # The people are made up for this test.
    names = [*"ABCDEFGHIJKLMNOPQRSTUVWXYZ", *(f"{a}{b}son" for a in "BDFGHKLMNP" for b in "aeiouyäö")]
    texts = [f"Mr {name}, Mr {name}a Muster" for name in names]
    rows = surrogates.replace_personal_data(table(spark, texts), b"key", stager(spark, "test")).collect()
    found = [re.fullmatch(r"Mr (\w+), Mr ([\w-]+) \w+", r.text) for r in rows]
    assert len({m[1] for m in found}) == len({m[2] for m in found}) == len(names) and not {m[1] for m in found} & set(names)


def test_secrets_are_found_in_every_form():
    # The secrets are made up for this test.
    long = "Zx81kQw9Lm27Rt5Vb3"
    for before in ("access_token=", "client_secret=", "secret_key = ", '{"token": "', "api_key: '", "API key: "):
        assert [(before + long)[s:e] for s, e, _ in surrogates.entities(before + long)] == [long]
    for text, secret in (("password: tulip", "tulip"), ('"db_password": "a b!c"', "a b!c"), ("PASSWORD=x7&y=1", "x7"), ("token=aaaa.bbbb.cccc.dddd.", "aaaa.bbbb.cccc.dddd")):
        assert [text[s:e] for s, e, _ in surrogates.entities(text)] == [secret]


def test_vector_search_by_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [rng.normal(size=8).tolist() for _ in range(300)]
    vectors[10] = vectors[11] = vectors[12]
    vectors[20], vectors[21], vectors[22] = None, [1.0, None] * 4, [math.inf] * 8
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    table_ = stager(spark, "test")(vector_search.integer_vectors(rows))
    whole = {r.vec_id: np.array(r.v) for r in table_.collect()}
    assert len(whole) == 297
    expected = set()
    for q in range(0, 300, 10):
        if q in whole:
            best = sorted((-int(v @ whole[q]), i) for i, v in whole.items() if i != q)[:5]
            expected |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert {tuple(r) for r in vector_search.top_k(table_, table_.where("vec_id % 10 = 0")).collect()} == expected
    assert vector_search.top_k(table_.limit(0), table_.limit(0)).count() == 0
    unnamed = spark.createDataFrame([(None, [9] * 8)], "vec_id long, v array<long>")
    repeated = table_.union(table_).union(unnamed)
    assert {tuple(r) for r in vector_search.top_k(repeated, repeated.where("vec_id % 10 = 0 or vec_id is null")).collect()} == expected
