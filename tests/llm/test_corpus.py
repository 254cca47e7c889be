"""Corpus operators against brute-force versions, exact round trips and held-out accuracy."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from countml.llm import (decontamination, fingerprints, language, license_scan, near_duplicates, pseudonyms,
                         repeated_passages, source_mix, token_store, url_filter)

SCHEMA = "doc_id long, text string, lang string, source string, size int, taken int"


def sentence(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: random words, exact and near copies, shared passages and odd cases."""
    rng = random.Random(5)
    base = [sentence(rng, rng.randint(1, 300)) for _ in range(60)]
    near = []
    for t in base[:20]:
        words = t.split(" ")
        words[len(words) // 2] = "changed"
        near.append(" ".join(words))
    passage = sentence(rng, 60)
    return (base + near + base[:5] + [f"{sentence(rng, 9)} {passage} {sentence(rng, 30)}" for _ in range(6)]
            + [None, "", " \n ", "one", "one two three four", "ONE two", "é è ü " * 90, sentence(rng, 9000)])


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 4}", i, None)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def odd(docs):
    """Repeated rows, a repeated id with another text, and a row of nulls."""
    more = docs.limit(5).union(docs.limit(1).withColumn("text", F.lit("another text under the same id")))
    return docs.union(more).union(docs.limit(1).select(*[F.lit(None).cast(t).alias(c) for c, t in docs.dtypes]))


def shingle_set(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = [shingle_set(t) for t in texts]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_linking_pairs_connect_without_all_pairs():
    sets = [np.arange(i, i + 100, dtype=np.uint64) for i in range(0, 40, 2)] + [np.arange(900, 910, dtype=np.uint64)]
    links = near_duplicates.linking_pairs(sets)
    assert len(links) == 19 and {i for pair in links for i in pair} == set(range(20))


def test_repeats_match_every_window(docs, texts):
    data = [(t or "").encode() for t in texts]
    seen = {}
    for b in data:
        for i in range(len(b) - 199):
            seen[b[i:i + 200]] = seen.get(b[i:i + 200], 0) + 1
    got = {r.doc_id: r for r in repeated_passages.remove_repeats(docs).collect()}
    removed = 0
    for i, b in enumerate(data):
        gone = np.zeros(len(b), dtype=bool)
        for p in range(len(b) - 199):
            if seen[b[p:p + 200]] > 1:
                gone[p:p + 200] = True
        kept = bytes(x for x, g in zip(b, gone) if not g)
        assert (got[i].n_removed, bytes(got[i].kept)) == (gone.sum(), kept)
        removed += gone.sum()
    assert removed > 3000


def test_fingerprints_estimate_similarity(texts):
    rng = random.Random(1)
    words = [sentence(rng, 1) for _ in range(600)]
    for share in (0.0, 0.3, 0.8):
        a, b = " ".join(words), " ".join(words[:int(600 * share)] + [sentence(rng, 1) for _ in range(600)])
        left, right = fingerprints.fingerprints(pa.array([a, b]))
        sa, sb = shingle_set(a), shingle_set(b)
        assert abs(fingerprints.likeness([left], [right])[0] - len(sa & sb) / len(sa | sb)) < 0.1
    empty = fingerprints.fingerprints(pa.array([None, "", "x"]))
    assert list(fingerprints.likeness([empty[0], empty[0]], [empty[1], empty[2]])) == [1, 0]


def test_edited_text_takes_the_next_document(spark, docs, texts, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in fingerprints.edit_resilience(spark, str(tmp_path)).collect()}
    for i, t in enumerate(texts):
        t, after = t or "", texts[i - 1] or ""  # descending ids; the last one is followed by the first
        edited = t[:len(t) - len(t) // 2] + after[:len(t) // 2]
        assert (got[i].n_chars, got[i].edited_sha256) == (len(t), hashlib.sha256(edited.encode()).hexdigest())


def test_decontamination_matches_exact_containment(spark, docs, texts):
    words = [t.split() for t in texts[:20]]
    items = [(i, " ".join(w[5:60])) for i, w in enumerate(words)] + [(90, None), (91, "nowhere to be found at all")]
    got = {(r.doc_id, r.item_id) for r in decontamination.contained_items(
        docs, spark.createDataFrame(items, "item_id long, text string")).collect()}
    want = {(d, i) for i, x in items for d, t in enumerate(texts)
            if (s := shingle_set(x)) and len(s & shingle_set(t)) >= 0.75 * len(s)}
    assert got == want and len(got) > 20


def test_mix_meets_targets(odd):
    rows = source_mix.mix_sources(odd).select("source", "mix.*").collect()
    total = sum(r.size for r in rows)
    by_source = {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        by_source.setdefault(r.source, [r.source_size, r.target, 0])[2] += r.taken
    assert abs(sum(t for _, t, _ in by_source.values()) - 1.5 * total) < 1e-6 * total
    assert all(t <= 2 * s + 1e-6 and abs(n - t) <= 2 * source_mix.BLOCK_WORDS for s, t, n in by_source.values())


def test_every_shard_takes_its_quota(odd):
    rows = source_mix.mix_sources(odd).select("source", "mix.*").cache()
    found = {}
    for r in rows.collect():
        assert r.taken == sum(s.words for s in r.shards) and len({s.shard for s in r.shards}) == len(r.shards)
        for s in r.shards:
            found[r.source, s.shard] = found.get((r.source, s.shard), 0) + s.words
    wanted, upto, limits = {}, {}, {}
    targets = rows.select("source", "source_size", "target").distinct()
    for r in targets.collect():
        limits[r.source] = source_mix.MOST * r.source_size
    for r in source_mix.shard_quotas(targets).orderBy("shard").collect():
        start = upto.get(r.source, 0)
        upto[r.source] = start + r.blocks * source_mix.BLOCK_WORDS
        words = min(upto[r.source], limits[r.source]) - min(start, limits[r.source])
        wanted |= {(r.source, r.shard): words} if words else {}
    assert found == wanted and len(found) > source_mix.SHARDS


def test_highest_quotients(spark):
    targets = spark.createDataFrame([("a", 0, 530.0), ("b", 0, 240.0), ("c", 0, 230.0)],
                                    "source string, source_size long, target double")
    got = source_mix.shard_quotas(targets, shards=2, block_words=100).groupBy("source").agg(F.sum("blocks")).collect()
    assert {r[0]: r[1] for r in got} == {"a": 6, "b": 2, "c": 2}  # quotients 530/11 > 240/5 > 230/5


def test_tokens_round_trip(spark, docs, texts):
    from tokenizers import Tokenizer
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(path)
    got = {r.doc_id: r for r in token_store.token_digests(docs, path).collect()}
    start = 0
    for i, t in enumerate(texts):
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], dtype="<u4")
        assert tuple(got[i])[1:] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_rows_of_one_key_are_spread_over_shards(spark, tmp_path):
    from tokenizers import Tokenizer
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    rng = random.Random(4)
    rows = [(None if i % 3 else i, sentence(rng, 20)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    store = token_store.write_tokens(table, path, str(tmp_path))
    places = spark.read.parquet(f"{tmp_path}/places").filter(F.col("key") == token_store.NULL_KEY)
    assert places.groupBy("shard").count().agg(F.max("count")).first()[0] < 200  # of 400
    got = sorted(store.get(table.select(F.col("doc_id").alias("key"))).collect(), key=lambda r: r.start)
    ends = np.cumsum([r.n_tokens for r in got])
    assert [r.start for r in got] == [0, *ends[:-1]] and [r.key for r in got] == [None] * 400 + list(range(0, 600, 3))
    tokenizer = Tokenizer.from_file(path)
    want = [(key, np.array([*tokenizer.encode(t).ids, 0], dtype="<u4").tobytes()) for key, t in rows]
    assert sorted(map(str, want)) == sorted(str((r.key, bytes(r.ids))) for r in got)


def test_words_are_encoded_as_in_their_text():
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    odd = ["a  b", " a", "a ", "x \n y", "it's  'll 12 ab12!? é", "\u00a0 x", "", None, "a\n b c", "  ", "a b c a b"]
    ids, lengths = token_store.Encoder(tokenizer).encode(pa.array(odd))
    want = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in odd]
    assert list(lengths) == [len(w) for w in want] and list(ids) == [i for w in want for i in w]


def test_new_words_are_encoded_in_few_calls():
    from tokenizers import Tokenizer
    tokenizer, asked = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"), []

    class Counted:
        def __getattr__(self, name):
            return getattr(tokenizer, name)

        def encode_batch_fast(self, texts, **how):
            asked.extend(texts)
            return tokenizer.encode_batch_fast(texts, **how)

    text = " ".join(f"w{i}é's" for i in range(1000))  # made up for the test
    ids, _ = token_store.Encoder(Counted()).encode(pa.array([text]))
    assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(asked) < 100


def test_language_by_words_and_backoff(spark):
    rng = random.Random(2)
    # made-up languages with letters of their own
    alphabets = {"xa": "abcde", "xb": "defgh"}
    make = lambda letters, n: " ".join("".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(n))
    rows = [(make(a, 40), lang) for lang, a in alphabets.items() for _ in range(40)]
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"))
    tests = [(make(a, 12), lang) for lang, a in alphabets.items() for _ in range(50)]
    found, _ = model.predict(pa.array([t for t, _ in tests]))
    assert np.mean([f == lang for f, (_, lang) in zip(found.to_pylist(), tests)]) > 0.97
    assert model.predict(pa.array([None, "", "12 !"]))[0].to_pylist() == ["und"] * 3


def test_rare_languages_neither_win_nor_vanish(spark):
    rng = random.Random(3)
    # made-up languages: two common ones, one with a single short text, one with few texts
    vocabulary = {lang: [sentence(rng, 1) + end for _ in range(300)] for lang, end in
                  (("xa", "k"), ("xb", "m"), ("xc", "n"), ("xd", "p"))}
    make = lambda lang, n: " ".join(rng.choices(vocabulary[lang], k=n))
    rows = [(make(lang, n), lang) for lang, n, times in
            (("xa", 40, 900), ("xb", 40, 900), ("xc", 3, 1), ("xd", 40, 12)) for _ in range(times)]
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"), max_documents=200)
    tests = [(make(lang, 20), lang) for lang in ("xa", "xb", "xd") for _ in range(50)]
    found = model.predict(pa.array([t for t, _ in tests]))[0].to_pylist()
    assert model.languages == ["xa", "xb", "xc", "xd"]
    assert np.mean([f == lang for f, (_, lang) in zip(found, tests)]) > 0.97


def test_pipeline_fills_missing_languages(spark):
    # made-up texts in two languages, one of them without its label
    rows = [(1, "the cat and the dog", "en"), (2, "der Hund und die Katze", "de"), (3, "die Katze und der Hund", None),
            (4, "12 !", None), (5, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = corpus_pipeline.identify_language(spark, docs, "")
    assert got.columns == docs.columns and {(r.doc_id, r.lang) for r in got.collect()} == {(1, "en"), (2, "de"), (3, "de")}


def test_pseudonyms_keep_format_and_links(spark):
    # made-up personal data
    text = ("card 4111111111111111, bad 4111111111111112, ip 10.0.0.1 and 300.1.1.1, born 1999-12-31 or 31.12.1999, "
            "call +1 (212) 555-0100, mail jo.1@example.com, ssn 123-45-6789")
    rows = [(1, text), (2, "again 4111111111111111"), (3, "nothing"), (4, None)]
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got[1].n_replaced == 7 and got[3].text == "nothing" and got[4].text is None
    assert "4111111111111112" in got[1].text and "300.1.1.1" in got[1].text
    for value in ("4111111111111111", "10.0.0.1 ", "1999-12-31", "31.12.1999", "212) 555-0100", "jo.1@", "123-45-6789"):
        assert value not in got[1].text
    assert re.sub(r"\d+", "9", re.sub("mail [a-z]+", "mail x", got[1].text)) == re.sub(
        r"\d+", "9", re.sub("mail [a-z]+", "mail x", text))
    assert got[2].text.split()[1] in got[1].text


def test_numbers_side_by_side_and_international_phones(spark):
    # made-up personal data
    hidden = [("4111111111111111", " 123"), ("4111111111111111", " 05/27"), ("4111 1111 1111 1111", " 05/27"),
              ("4111111111111111", " 10.0.0.1"), ("+33 6 12 34 56 78", ""), ("+49 30 12345678", " 7"), ("+34.612.345.678", "")]
    rows = [(i, f"12 {value}{after} end") for i, (value, after) in enumerate(hidden)]
    rows += [(90, "4111111111111112 123"), (91, "10 20 30 40 50 60 70 80 90 11 21 31"), (92, "378282246310005 4111111111111111")]
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    for i, (value, after) in enumerate(hidden):
        assert value not in got[i].text and got[i].text[:3] == "12 " and got[i].n_replaced == 1 + (i == 3)
        if i not in (3, 5):
            assert got[i].text.endswith(f"{after} end") and len(got[i].text) == len(rows[i][1])
    assert "10.0.0.1" not in got[3].text and len({got[i].text.split()[1] for i in (0, 1, 3)}) == 1
    assert got[4].text.startswith("12 +33 ") and got[5].text.startswith("12 +49 ")
    assert [got[i].n_replaced for i in (90, 91, 92)] == [0, 0, 2]


def test_feistel_is_a_permutation(spark):
    rows = spark.range(898 * 9).select(F.expr("array(id DIV 9, id % 9)").alias("v"))
    new = rows.select(pseudonyms.feistel(F.col("v"), F.expr("array(898L, 9L)"), "k").alias("p"))
    assert new.distinct().count() == 898 * 9 and new.filter("p[0] >= 898 OR p[1] >= 9 OR p[0] < 0 OR p[1] < 0").count() == 0


def test_license_notices(spark):
    rows = [(1, "text\n# Licensed under the Apache License, Version 2.0\nmore"), (2, "no licence"), (3, None),
            (4, "Redistribution and use in source and binary forms, with or\nwithout modification, are permitted "
                "provided that the\nfollowing conditions are met:\n\nend")]
    got = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {(r.doc_id, r.license) for r in got} == {(1, "Apache-2.0"), (4, "BSD-2-Clause OR BSD-3-Clause")}


def test_license_notices_inside_longer_text(spark):
    apache = "Licensed under the Apache License, Version 2.0"
    mit = next(text for name, text in license_scan.TEMPLATES if name == "MIT" and len(text) > 100).split(" ")
    wrapped = "\n".join(" * " + " ".join(mit[i:i + 9]) for i in range(0, len(mit), 9))
    rows = [(1, f"This page has examples. {apache}. They were tried on two machines."),
            (2, f"All the examples on this site are l{apache[1:]}."), (3, f"/*\n * Some tool\n *\n{wrapped}\n */\nint x;"),
            (4, "It was licensed under the Apache License, Version 1.1 and later changed."),
            (5, f"{apache}. The fonts are released under the MIT License.\nunder the MIT License\nand more"), (6, "")]
    got = license_scan.find_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert sorted((r.doc_id, r.license, r.piece) for r in got) == [
        (1, "Apache-2.0", apache), (2, "Apache-2.0", f"l{apache[1:]}"), (3, "MIT", wrapped[3:-1]),
        (5, "Apache-2.0", apache), (5, "MIT", "released under the MIT License"), (5, "MIT", "under the MIT License")]


def test_related_licences_are_told_apart(spark):
    notice = ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU {} "
              "as published by the Free Software Foundation; either version {} of the License, or (at your option) any "
              "later version.")
    rows = [("GPL-2.0", notice.format("General Public License", "2")), ("GPL-3.0", notice.format("General Public License", "3")),
            ("LGPL-2.1", notice.format("Lesser General Public License", "2.1")),
            ("LGPL-3.0", notice.format("Lesser General Public License", "3")),
            ("AGPL-3.0", notice.format("Affero General Public License", "3")),
            ("LGPL-3.0", "It is under the GNU Lesser General Public License, version 3."),
            (None, notice.format("General Public License", "1")),
            ("BSD-3-Clause", "3. Neither the name of the copyright holder nor the names of its contributors may be used to "
                             "endorse or promote products derived from this software without specific prior written permission.")]
    got = {r.i: r.license for r in license_scan.find_licenses(
        spark.createDataFrame([(i, t) for i, (_, t) in enumerate(rows)], "i int, text string"), "i").collect()}
    assert [got.get(i) for i in range(len(rows))] == [name for name, _ in rows]


def test_short_benchmark_items(spark):
    items = [(1, "Mount Everest"), (2, "zebra"), (3, "one two three four"), (4, "never there")]
    docs = [(1, "which is the highest? it is mount everest, they say"), (2, "mount an everest"), (3, "a zebra"),
            (4, "count: one two three four five six"), (5, "zebra"), (6, None)]
    got = decontamination.contained_items(spark.createDataFrame(docs, "doc_id long, text string"),
                                          spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(1, 1), (3, 2), (4, 3), (5, 2)}


def test_dates_and_phones_of_other_countries(spark):
    # made-up personal data
    values = ["31/12/1999", "12/31/1999", "01 23 45 67 89", "01.23.45.67.89", "030 1234567", "0171/1234567"]
    rows = spark.createDataFrame([(i, f"see {v} now") for i, v in enumerate(values)], "doc_id int, text string")
    got = {r.doc_id: r for r in pseudonyms.pseudonymise(rows, key="for this test").collect()}
    for i, v in enumerate(values):
        new = got[i].text[4:-4]
        assert got[i].n_replaced == 1 and new != v and re.sub(r"\d", "9", new) == re.sub(r"\d", "9", v)
    assert all(got[i].text[4] == "0" for i in range(2, 6))
    again = {r.doc_id: r.text for r in pseudonyms.pseudonymise(rows, key="for this test").collect()}
    other = {r.doc_id: r.text for r in pseudonyms.pseudonymise(rows).collect()}
    assert all(again[i] == got[i].text for i in again) and any(other[i] != again[i] for i in again)


def test_url_rules(spark):
    urls = ["https://WWW.Example.com/en/1?x", "http://a.example.com/en/2", "http://b.com/fr", "http://com", None,
            "no scheme", "x://shop.net/es/3#y", "http://notexample.com/en/"]
    got = {r.i: r for r in url_filter.judge_urls(
        spark.createDataFrame(list(enumerate(urls)), "i int, u string"), "i", "u").collect()}
    assert [got[i].rule for i in range(8)] == [
        "www.example.com/en/", "example.com/en/", "com/", None, None, None, "net/es/", "com/"]
    assert (got[0].host, got[0].path, got[4].host, got[3].path) == ("www.example.com", "/en/1", "", "")
    assert got[0].verdict == "allow" and got[6].verdict == "block"


def test_a_rare_verdict_is_learnt(spark):
    # four of 600 labelled URLs are blocked, and only their digits tell them from the others
    urls = [f"http://site.x/good/page{'a' * (i % 20)}" for i in range(596)] + [f"http://site.x/evil/9876543210{i}" for i in range(4)]
    urls += ["http://site.x/more/98765432107", "http://site.x/more/pageaaaa"]
    got = {r.i: r.verdict for r in url_filter.judge_urls(
        spark.createDataFrame(list(enumerate(urls)), "i int, u string"), "i", "u",
        {"x/good/": "allow", "x/evil/": "block"}, max_examples=50).collect()}
    assert (got[600], got[601]) == ("block", "allow")


def test_odd_and_empty_tables(odd, spark):
    items = spark.createDataFrame([(1, "one two three four")], "item_id long, text string")
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    n = odd.count()
    for table, rows in ((odd, n), (odd.limit(0), 0)):
        assert near_duplicates.near_duplicates(table).count() == rows
        assert repeated_passages.remove_repeats(table).count() == rows
        assert source_mix.mix_sources(table).count() == rows
        assert token_store.token_digests(table, path).count() == rows
        assert pseudonyms.pseudonymise(table).count() == rows
        assert decontamination.contained_items(table, items).count() == min(rows, 1)
        assert license_scan.find_licenses(table).count() == 0
        model = language.fit(table)
        assert table.select(language.identify(model, spark, F.col("text"))).count() == rows
