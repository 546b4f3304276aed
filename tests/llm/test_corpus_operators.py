"""Corpus operators against brute force, exact round trips and held-out accuracy.

All texts are made up for these tests.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from feedwright.llm import (exact_dedup, jaccard_join, language_id, license_scan, outliers, packing, piece_lattice,
                            revisits, token_files, toxicity)
from feedwright.llm.tokens import default_tokenizer, encode
from feedwright.session import new_work_dir

ROWS = "doc_id long, text string, lang string, source string, kept string"


@pytest.fixture(scope="module")
def texts():
    """Random texts with exact and near copies, and odd rows."""
    rnd = random.Random(5)
    words = ["".join(rnd.choices("abcdefgh", k=rnd.randint(2, 6))) for _ in range(400)]
    found = []
    for _ in range(40):
        base = rnd.choices(words, k=rnd.randint(15, 120))
        found.append(" ".join(base))
        for _ in range(rnd.randint(0, 4)):
            copy = list(base)
            for _ in range(rnd.randint(0, 2)):
                copy[rnd.randrange(len(copy))] = rnd.choice(words)
            found.append(rnd.choice(["  ", " ", "\n"]).join(copy))
    found += [None, "", " \n ", "one", "ONE", "two words", "é 漢字 😀", "word " * 300, "x" * 3000]
    rows = [(i, t, "en" if i % 2 else None, None if i % 7 == 0 else f"s{i % 3}", "yes") for i, t in enumerate(found)]
    return rows + [(None, "no id here", None, None, None), (3, found[3], "en", "s0", "yes")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, ROWS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], ROWS)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_exact_groups(docs, texts):
    groups = defaultdict(list)
    for doc_id, text, *_ in texts:
        plain = re.sub(r"[\x20\x09-\x0D]+", " ", text or "")
        groups[hashlib.sha256(plain.encode()).hexdigest()].append(doc_id)
    found = exact_dedup.label_duplicates(docs).collect()
    assert len(found) == len(texts)
    for row in found:
        ids = groups[row.text_sha256]
        assert row.doc_id in ids and row.group_size == len(ids)
        assert row.keep_id == min((i for i in ids if i is not None), default=None)
    assert sum(row.kept for row in found) == len(groups)
    assert exact_dedup.drop_duplicates(docs).count() == len(groups)


def _near_groups(texts, width, percent):
    """Id, number of shingles and smallest linked id of each text, from all pairs."""
    sets, parent = [], list(range(len(texts)))
    for _, text, *_ in texts:
        words = _words(text)
        size = min(width, len(words))
        sets.append({tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set())

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                parent[find(i)] = find(j)
    groups = defaultdict(list)
    for i, row in enumerate(texts):
        groups[find(i)].append(row[0])
    return {(texts[i][0], len(sets[i]), min((x for x in groups[find(i)] if x is not None), default=None))
            for i in range(len(texts))}


@pytest.mark.parametrize("width,percent", [(4, 85), (5, 80), (2, 50)])
def test_near_groups(docs, texts, width, percent):
    found = jaccard_join.near_duplicate_groups(docs, width, percent).collect()
    assert len(found) == len(texts)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == _near_groups(texts, width, percent)


def test_near_groups_around_a_shared_passage(spark):
    """Texts of one passage and endings of many lengths, some shared, so that pairs lie on both sides of the limit."""
    rnd = random.Random(9)
    passage = [f"p{i}" for i in range(80)]
    endings = [[f"e{k}x{i}" for i in range(30)] for k in range(6)]
    rows = [(i, " ".join(passage[rnd.randint(0, 4):] + rnd.choice(endings)[:rnd.randint(0, 12)]
                         + [f"own{i}x{k}" for k in range(rnd.randint(0, 22))])) for i in range(150)]
    found = jaccard_join.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = _near_groups(rows, 5, 80)
    assert 10 < len({group for *_, group in expected}) < 140
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == expected


def test_texts_that_only_share_a_passage_never_meet(spark):
    """Sets of 100 shingles with 86 in common: less than 80 % similar, so no bucket holds any of them."""
    prefixes = spark.range(500).selectExpr("id as node", "100 as size", "5 as matches", "7 as shortest", "86 as common") \
        .withColumn("prefix", F.array(*[F.lit(i) for i in range(11)]))
    assert jaccard_join._reachable(jaccard_join._first_entries(prefixes, 80)).isEmpty()
    closer = prefixes.withColumn("common", F.lit(89))
    assert jaccard_join._reachable(jaccard_join._first_entries(closer, 80)).count() == 500


def test_text_statistics(docs, texts):
    def counts(text):
        words, lines, windows = re.findall(r"[^\x20\x09-\x0D]+", text or ""), set(), defaultdict(list)
        repeated = 0
        for line in (text or "").split("\n"):
            if re.search(r"[^\x20\x09-\x0D]", line):
                repeated += line in lines
                lines.add(line)
        for i in range(len(words) - 7):
            windows[tuple(words[i:i + 8])].append(i)
        inside = {k for places in windows.values() if len(places) > 1 for i in places for k in range(i, i + 8)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(inside)
    found = outliers.judge_texts(docs).collect()
    key = lambda row: tuple(-1 if x is None else x for x in row)
    assert sorted((tuple(r)[:6] for r in found), key=key) == sorted(((t[0], *counts(t[1])) for t in texts), key=key)
    assert all(not (r.base_failed and r.kept) for r in found)


def test_far_vectors_are_rejected(spark):
    rnd = random.Random(2)
    rows = [(i, " ".join(rnd.choices(["tree", "house", "river", "bread", "stone", "cloud", "apple"], k=60)), "en", "s", "")
            for i in range(300)]
    rows += [(1000 + i, " ".join(w + "%%%" for w in rows[i][1].split()), "en", "s", "") for i in range(30)]
    found = {r.doc_id: r.kept for r in outliers.judge_texts(spark.createDataFrame(rows, ROWS)).collect()}
    assert all(found[i] for i in range(300)) and not any(found[1000 + i] for i in range(30))


def test_copies_and_other_languages_do_not_move_the_estimate(spark):
    rnd = random.Random(4)
    words = ["tree", "house", "river", "bread", "stone", "cloud", "apple"]
    clean = lambda n, ending="": [" ".join(w + ending for w in rnd.choices(words, k=60)) for _ in range(n)]
    groups = [("en", "shop", clean(300), True), ("en", "shop", clean(1, "%%%") * 700, False),
              ("de", "news", clean(300), True), ("de", "blog", clean(5), True), ("fi", "news", clean(190, "issansakaan"), True)]
    rows = [(lang, source, text, good) for lang, source, texts, good in groups for text in texts]
    docs = spark.createDataFrame([(i, text, lang, source, "") for i, (lang, source, text, _) in enumerate(rows)], ROWS)
    found = {r.doc_id: r.kept for r in outliers.judge_texts(docs).collect()}
    assert found == {i: good for i, (*_, good) in enumerate(rows)}


def test_token_files_round_trip(spark, docs, texts):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(default_tokenizer())
    path = new_work_dir(spark, "token_files")
    token_files.write_token_files(docs, path, default_tokenizer())
    expected, start = [], 0
    for doc_id, text in sorted(((-1 if t[0] is None else t[0], t[1] or "") for t in texts), key=lambda r: r[0]):
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [token_files.END_ID], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    found = sorted((-1 if r.doc_id is None else r.doc_id, *tuple(r)[1:]) for r in token_files.token_index(spark, path).collect())
    assert found == expected
    assert {r.doc_id for r in token_files.read_tokens(spark, path, 5, 9).collect()} == set(range(5, 10))


def test_ids_equal_those_of_the_library():
    from tokenizers import Tokenizer
    tokenizer, rnd = Tokenizer.from_file(default_tokenizer()), random.Random(1)
    parts = [" ", " ", "\n", "a", "b'", "'s", "é", "1", ".", "\t", " ", "　", "\x00", "\x1c", "\x85", "don't",
             "l'été", "'ll", "ß×", "Łód9ź", "!?", "<|endoftext|>", "Ā", "Ġ", "日本", "ʼn", "²"]
    texts = ["".join(rnd.choices(parts, k=rnd.randint(0, 9))) for _ in range(3000)]
    texts += [f"ab{chr(c)}{chr(c)}b1{chr(c)}1  {chr(c)} {chr(c)}" for c in range(0, 0x3000)]
    texts += ["x" * 50_000, " " * 50_000 + "b", "漢字" * 20_000, "ab1-" * 500_000]
    for text, ids in zip(texts, encode(default_tokenizer(), texts)):
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids, repr(text[:50])


def test_sentencepiece_ids_and_decoding(docs, texts):
    from sentencepiece import SentencePieceProcessor
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    found = piece_lattice.decode(piece_lattice.encode(docs, path), path).collect()
    key = lambda row: (-1 if row[0] is None else row[0], row[1])
    assert sorted(((r.doc_id, r.text, list(r.ids)) for r in found), key=key) \
        == sorted(((t[0], t[1] or "", model.encode(t[1] or "")) for t in texts), key=key)


def test_packing_keeps_every_token_and_parts_copies(docs):
    counts = packing.token_counts(docs, default_tokenizer())
    total = counts.agg(F.sum("n_tokens")).first()[0]
    found = packing.pack(counts, capacity=256).toPandas()
    assert found["length"].sum() == total
    assert found.groupby("bin_id")["length"].sum().max() <= 256


@pytest.mark.parametrize("sources", [1, 3, 2000])
def test_bins_are_full_apart_and_mixed(sources):
    """Every item goes to the tightest bin that was open to it, found here by trying all."""
    rnd = random.Random(sources)
    lengths = [min(100, int(rnd.expovariate(1 / 12)) + 1) for _ in range(1500)]
    clusters = [rnd.randrange(5) if rnd.random() < 0.05 else 100 + i for i in range(1500)]
    names = [str(rnd.randrange(sources)) for _ in lengths]
    total, quotas = sum(lengths), {}
    for name in names:
        quotas[name] = -(-200 * sum(n for n, s in zip(lengths, names) if s == name) // total)
    bins = packing.best_fit(lengths, names, clusters, quotas, 100)
    held = defaultdict(list)
    for item in sorted(range(1500), key=lambda i: (-lengths[i], clusters[i], names[i])):
        room = {b: 100 - sum(lengths[i] for i in items) for b, items in held.items()}
        fits = [r for b, r in room.items() if r >= lengths[item] and all(clusters[i] != clusters[item] for i in held[b])
                and sum(lengths[i] for i in held[b] if names[i] == names[item]) < quotas[names[item]]]
        assert room.get(bins[item], 100) == min(fits, default=100)
        held[bins[item]].append(item)
    assert total >= 95 * (len(held) - 1)


def test_best_fit_takes_the_tightest_bin_without_conflict():
    bins = packing.best_fit([60, 50, 40, 39], ["a", "b", "b", "c"], [1, 2, 3, 1], {}, 100)
    assert bins[2] == bins[0]  # 40 fits exactly beside 60
    assert bins[3] == bins[1]
    assert len(set(packing.best_fit([10, 10, 10], ["a", "b", "c"], [7, 7, 7], {}, 100))) == 3


def test_license_blocks(spark):
    rows = [(1, "x\nReleased under the MIT License.\ny"), (2, "released under license"), (3, None),
            (4, "Licensed under CC BY-NC 4.0."), (5, "the Apache-License and mit"), (6, "license mit license")]
    found = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r.labels for i, r in found.items()} == {1: "mit", 2: "", 3: "", 4: "cc-by-nc", 5: "apache", 6: "mit"}
    assert (found[1].first_word, found[5].n_base, found[6].first_word, found[3].first_word) == (4, 1, 1, None)


def test_wrapped_license_sentences(spark):
    texts = {
        "bsd": "# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided",
        "mpl": "/* This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0. If a copy",
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated"
               " documentation files (the",
        "gpl": "This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General"
               " Public License as published by\nthe Free Software Foundation, either"}
    rows = [(i, f"x\n{text}\ny") for i, text in enumerate(texts.values())]
    # Half a sentence in each of two texts, or far apart in one, is no notice.
    half, rest = texts["bsd"].split("\n")
    rows += [(10, half), (11, rest), (12, half + "\nother" * 40 + "\n" + rest), (13, f"{texts['bsd']}\n{texts['bsd']}")]
    rows += [(14, "The report was released by researchers at MIT on Monday. Fishing under the bridge needs a license. It costs five.")]
    found = {r.doc_id: r for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: found[i].labels for i in found} == {**dict(enumerate(texts)), 10: "", 11: "", 12: "", 13: "bsd", 14: ""}
    assert [(b.start_word, b.containment) for b in found[0].blocks] == [(1, 1.0)] and len(found[13].blocks) == 2


def test_license_runs_against_brute_force():
    rnd, template = random.Random(3), "a b c d e f g h i j"
    vocabulary = np.unique(license_scan._template_words(template))
    join = license_scan.TemplateJoin([("x", template)], vocabulary, np.arange(len(vocabulary)), 0.9)
    hits = 0
    for _ in range(2000):
        lines = [rnd.choices("abcdefghijklm", k=rnd.randint(0, 30)) for _ in range(3)]
        runs = [sum(lines, [])[i:i + 20] for i in range(max(1, len(sum(lines, []))))]
        best = max(len(set(run) & set(template.split())) for run in runs)
        words, first, _ = license_scan._lines(pa.array(["\n".join(map(" ".join, lines))]))
        shares = [share for _, _, share in join.matches(words, first)]
        assert max(shares, default=0) == (best / 10 if best >= 9 else 0)
        hits += bool(shares)
    assert 200 < hits < 1800


def test_revisits(spark):
    schema = ("record_id long, warc_type string, target_uri string, warc_date string, status int,"
              " headers map<string,string>, payload_digest string")
    rows = [(1, "response", "http://www.Example.org/a/#x", "2024-01-01 00:00:00", 200, {"ETag": '"1"', "Server": "s"}, "p1"),
            (2, "response", "https://example.org/a", "2024-01-03 00:00:00", 200, {"ETag": '"2"'}, "p2"),
            (3, "revisit", "https://example.org/a?utm_source=m", "2024-01-02 10:00:00", 304, {"etag": 'W/"1"', "Server": "t"}, None),
            (4, "revisit", "https://example.org/a", "2024-01-04 00:00:00", 304, {"ETag": '"1"'}, None),
            (5, "revisit", "https://example.org/a", "2024-01-01 00:00:00", 304, None, None),
            (6, "revisit", None, None, 304, {}, None)]
    captures = spark.createDataFrame(rows, schema).withColumn("warc_date", F.to_timestamp("warc_date"))
    found = {r.record_id: r for r in revisits.resolve_revisits(captures).collect()}
    assert {i: (r.outcome, r.refers_to) for i, r in found.items()} == {
        3: ("resolved", 1), 4: ("validator_mismatch", None), 5: ("no_earlier_response", None), 6: ("no_earlier_response", None)}
    assert found[3].headers == {"etag": 'W/"1"', "server": "s"} and found[3].payload_digest == "p1"


def test_revisits_against_a_search_through_all_responses(spark):
    """Few addresses and times, so that ties, repeated rows and long runs of revisits are frequent."""
    rnd = random.Random(4)
    start = dt.datetime(2024, 1, 1)
    rows = []
    for i in range(1500):
        full = rnd.random() < 0.2
        etag = rnd.choice([None, '"1"', '"2"'])
        rows.append((i, "response" if full else "revisit", rnd.choice(["http://a.org/x", "https://www.a.org/x/", "a.org/y", None]),
                     start + dt.timedelta(minutes=10 * rnd.randrange(300)) if i % 50 else None,
                     rnd.choice([200, 200, 404, None]) if full else 304, {"ETag": etag} if etag else None, f"p{i}" if full else None))
    rows += rows[:40]
    schema = ("record_id long, warc_type string, target_uri string, warc_date timestamp, status int,"
              " headers map<string,string>, payload_digest string")
    captures = spark.createDataFrame(rows, schema)
    page = lambda url: url and url[-1 if url[-1] != "/" else -2]
    want = []
    for i, kind, url, when, _, headers, _ in rows:
        if kind == "revisit":
            before = [r for r in rows if r[1] == "response" and r[4] == 200 and url and when and r[3] and r[2]
                      and page(r[2]) == page(url) and r[3] < when]
            last = max(before, key=lambda r: (r[3], r[0]), default=None)
            outcome = ("no_earlier_response" if not last else "no_validator" if not (headers and last[5])
                       else "resolved" if headers == last[5] else "validator_mismatch")
            fits = outcome in ("resolved", "no_validator")
            want.append((i, last[0] if fits else None, outcome, last[6] if fits else None))
    found = revisits.resolve_revisits(captures).select("record_id", "refers_to", "outcome", "payload_digest").collect()
    assert Counter(map(tuple, found)) == Counter(want) and len({w[2] for w in want}) == 4
    assert not revisits.resolve_revisits(captures.limit(0)).count()


def test_classifiers_on_held_out_rows(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet"))
    labels = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "labels.parquet"))
    apart = docs.where(language_id.held_out(F.col("doc_id"))).select("doc_id", "lang", "text")
    languages = language_id.identify(apart, language_id.fit_on_documents(docs)).join(apart, "doc_id")
    assert languages.where("lang = lang_pred").count() > 0.98 * languages.count()
    scored = toxicity.score_documents(apart, toxicity.fit_toxicity_model(docs, labels)).join(labels, "doc_id").toPandas()
    hit, real = scored["score"] >= toxicity.CUT, scored["toxic"] == 1
    assert (hit & real).sum() > 0.8 * real.sum() and (hit & real).sum() > 0.8 * hit.sum()


def test_language_stage_without_language_labels(spark, docs, texts):
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identify_language(spark, unlabelled, "")
    order = lambda row: (-1 if row[0] is None else row[0], row[1])
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=order) \
        == sorted(((t[0], t[1]) for t in texts if any(map(str.isalpha, t[1] or ""))), key=order)


def test_toxicity_cuts_come_from_all_labelled_documents(spark):
    # Texts and labels are made up for the test.
    rows = [(i, " ".join(f"{'ab'[i % 2]}{(i * k) % 17}" for k in range(1, 8 + 20 * (i % 2))) + (" vile" if i % 4 < 2 else ""),
             "ab"[i % 2], int(i % 4 < 2)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = toxicity.fit_toxicity_model(table.drop("toxic"), table.select("doc_id", "toxic"), per_label=15)
    # The sample has too few documents of each language for a cut of its own.
    assert model.cuts[1] != model.cuts[2]



def test_empty_tables(spark, empty, docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    languages, toxic = language_id.fit_on_documents(empty), toxicity.fit_toxicity_model(empty, labels)
    for result in (exact_dedup.label_duplicates(empty), exact_dedup.drop_duplicates(empty),
                   jaccard_join.keep_one_per_group(empty), outliers.judge_texts(empty), license_scan.scan_licenses(empty),
                   packing.pack(packing.token_counts(empty, default_tokenizer())), piece_lattice.encode(empty, model),
                   language_id.identify(empty, languages), toxicity.score_documents(empty, toxic)):
        assert result.count() == 0
    assert {r.lang_pred for r in language_id.identify(docs, languages).collect()} == {"und"}
    assert toxicity.drop_toxic(docs, toxic).count() == docs.count()


def test_shared_shingle_of_many_texts_leaves_two_rows_of_a_batch():
    from feedwright.llm.jaccard_join import _open_matches
    sets = [np.array(s, np.int64) for s in ([1, 5], [1, 6], [1, 7], [1, 6], [], [8], [8])]
    left, sure = _open_matches([10, 11, 12, 11, None, 13, 13], sets)
    assert [p.tolist() for p in left] == [[1, 5], [6], [1, 7], [], [], [8], []] and sure.tolist() == [0, 1, 0, 1, 0, 0, 0]


def test_stages_that_look_at_single_texts_get_small_batches(spark):
    docs = spark.createDataFrame([(1, "some text", "en", "web")], "doc_id long, text string, lang string, source string")
    long_texts = spark.range(0, 3000, 1, 1).select(F.repeat(F.lit("word "), 2000).alias("text"))

    def largest() -> int:
        sizes = long_texts.mapInArrow(lambda batches: (pa.RecordBatch.from_arrays([pa.array([b.nbytes])], ["n"]) for b in batches), "n long")
        return max(r["n"] for r in sizes.collect())
    corpus_pipeline.identify_language(spark, docs, "")
    assert largest() < 2 * corpus_pipeline.TEXT_BATCH
    corpus_pipeline.remove_near_copies(spark, docs, "")
    assert largest() > 4 * corpus_pipeline.TEXT_BATCH
