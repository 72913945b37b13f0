"""Each corpus operator against a plain version, on small rows with nulls, ties and copies."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import jaccard_join, jobs, personal_data
from quarry.llm.decontaminate import benchmark_passages, best_stretch
from quarry.llm.hashing import word_hashes
from quarry.llm.jaccard_join import link_near_copies
from quarry.llm.language_id import identify_language, train_language_model
from quarry.llm.licenses import scan_licenses
from quarry.llm.phrase_prints import fingerprint_documents, half_edited_likeness, likeness
from quarry.llm.pieces import PieceVocabulary, decode_pieces, encode_pieces, shared_starts
from quarry.llm.sharding import shard_by_bytes
from quarry.llm.storage import store
from quarry.llm.token_lengths import context_limits, length_histogram
from quarry.llm.warc import read_warc, write_warc

SCHEMA = "doc_id long, text string, shard string, n long"


def _texts() -> list[str | None]:
    """Made-up texts: random words, copies, near copies, and odd ones."""
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(400)]
    base = rng.choices(words, k=80)
    texts: list[str | None] = [" ".join(rng.choices(words, k=rng.randint(1, 120))) for _ in range(40)]
    for _ in range(30):  # some of these are linked only through others
        near = list(base)
        for _ in range(rng.randint(0, 3)):
            near[rng.randrange(len(near))] = rng.choice(words)
        texts.append(" ".join(near))
    return [*texts, None, "", " \n ", "one two", "One  two", "one two", "é ▁ x\ty  z", "a" * 5000, texts[0], texts[0]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).persist()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_even_and_slots_gapless(docs, no_docs):
    rows = shard_by_bytes(docs, shards=4).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(_texts())))
    size = Counter()
    for r in rows:
        size[r.shard] += len((r.text or "").encode()) + 1
    assert max(size.values()) - min(size.values()) <= 2 * 5001
    for shard in size:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    assert shard_by_bytes(no_docs).count() == 0


def test_archives_give_back_every_page(spark, docs, out_dir):
    pages = docs.select(F.col("doc_id").alias("page_id"), F.col("text").alias("html"), F.lit("http://a b/\n").alias("url"))
    manifest = write_warc(pages, f"file://{out_dir}", range_bytes=3000, file_bytes=500)
    assert manifest.count() > 3
    first: dict[str, int] = {}
    for i, t in enumerate(_texts()):
        first.setdefault(t or "", i)
    write_warc(pages.limit(0), f"file://{out_dir}-none")
    assert read_warc(spark, f"file://{out_dir}-none").count() == 0
    for r in read_warc(spark, f"file://{out_dir}").collect():
        data = (_texts()[r.page_id] or "").encode()
        original = first[data.decode()]
        assert r.payload_bytes == len(data)
        assert r.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert (r.record_type, r.refers_to) == (("response", None) if original == r.page_id else ("revisit", original))


def test_pieces_equal_the_library_and_decode(docs):
    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for r in decode_pieces(encode_pieces(docs, model), model).collect():
        text = _texts()[r.doc_id]
        assert r.text == text
        if text is not None and "▁" not in text:
            assert r.piece_ids == library.encode(text)


def test_shared_starts_of_sorted_words():
    assert shared_starts(["a", "ab\0c", "ab\0d", "b", "x" * 30, "x" * 31]) == [0, 1, 2, 0, 0, 24]
    assert shared_starts([]) == []


def test_unigram_paths_have_the_best_score():
    scores = {" ": -5.0, "a": -3.0, "b": -3.0, " a": -4.0, "ab": -3.5, "ba": -2.0, " ab": -9.0}
    vocabulary = PieceVocabulary({p: i for i, p in enumerate(scores)}, scores, list(range(100, 356)))

    def best(word):
        if not word:
            return 0.0
        return max(scores[word[:n]] + best(word[n:]) for n in (1, 2, 3) if word[:n] in scores)

    names = list(scores)
    for word, ids in vocabulary.encode_words([" ab", " aba", " abab", " b"]).items():
        assert "".join(names[i] for i in ids) == word
        assert sum(scores[names[i]] for i in ids) == pytest.approx(best(word))


def test_limits_are_exact(spark):
    lengths = [0, 0, 3, 3, 9, 5000, 12000]
    rows = context_limits(length_histogram(spark.createDataFrame([(n,) for n in [*lengths, None]], "n_tokens long"))).collect()
    assert len(rows) == 5
    for r in rows:
        assert r.docs_longer == sum(n > r.length for n in lengths)
        assert r.tokens_kept == sum(min(n, r.length) for n in lengths)


def test_groups_of_near_copies_are_exact(docs, no_docs):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    sets = [shingles(t) for t in _texts()]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_near_copies(docs).collect()}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}
    assert link_near_copies(no_docs).count() == 0


def test_near_copies_of_one_text_are_linked_through_it(spark, monkeypatch):
    """Copies that are alike only to the text they come from are not compared with each other."""
    compared = []

    def counting_store(df, name):
        table = store(df, name)
        if name == "jaccard-rest":  # what is left to compare pair by pair
            compared.append(table.count())
        return table

    monkeypatch.setattr(jaccard_join, "store", counting_store)
    words = [f"word{i}" for i in range(404)]
    # five words altered in each copy, of which two copies share one place at most: 88 % like the text, under 80 % like another
    altered = [{5 * (13 * k + (i + i // 13 * k) % 13) + 4: f"own{i}-{k}" for k in range(5)} for i in range(60)]
    texts = [" ".join(own.get(at, word) for at, word in enumerate(words)) for own in altered]
    docs = spark.createDataFrame(list(enumerate([*texts, " ".join(words)])), "doc_id long, text string")
    assert {r.component_id for r in link_near_copies(docs).collect()} == {0}
    assert compared == [0]


def test_long_texts_of_one_kind_are_not_compared_pair_by_pair(spark, monkeypatch):
    """Long texts with too many words of their own are told apart before whole sets are read."""
    left = []

    def counting_store(df, name):
        table = store(df, name)
        if name == "jaccard-rest":
            left.append(table.count())
        return table

    monkeypatch.setattr(jaccard_join, "store", counting_store)
    # every 20th word is a text's own, so that two texts share a good half of their shingles
    texts = [" ".join(f"own{i}-{k}" if i % 20 == k else f"word{i}" for i in range(3000)) for k in range(14)]
    docs = spark.createDataFrame(list(enumerate([*texts, texts[9] + " end"])), "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in link_near_copies(docs).collect()}
    assert found == {i: i for i in range(14)} | {14: 9}
    assert left == [0]


def test_documents_that_share_many_tokens_are_paired_once(spark):
    # documents 1 and 2 share 30 tokens; two texts have the id 3, and one of them shares the later tokens
    rows = [(t, a, 100, t, a, 1, 100) for t in range(30) for a in (1, 2)] + [(t, 3, 100, t % 5, 3, 1, 100) for t in (0, 5, 6)]
    tokens = spark.createDataFrame(rows, "token long, a long, n long, place long, component long, main long, least long")
    sketches = [(i, [0] * 16, None) for i in (1, 2, 3, 3)]
    sketches = spark.createDataFrame(sketches, "id long, sketch array<long>, wide array<long>")
    pairs = [tuple(r) for r in jaccard_join._remaining_pairs(tokens, sketches, 80).collect()]
    assert pairs.count((1, 2)) == 1
    assert set(pairs) == {(1, 2), (1, 3), (2, 3)}


def test_language_is_told_for_unseen_texts(spark):
    # made-up languages that differ in their letters
    rng = random.Random(1)
    rows = [
        (lang, " ".join("".join(rng.choices(letters, k=5)) for _ in range(30)))
        for lang, letters in (("aa", "abcde"), ("bb", "defgh"), ("cc", "ghiab"))
        for _ in range(30)
    ]
    texts = spark.createDataFrame([*rows, ("aa", None), (None, "x"), ("bb", "12 !")], "lang string, text string")
    found = texts.select("lang", "text", identify_language(train_language_model(texts.limit(60)), F.col("text")).alias("f"))
    for r in found.collect():
        assert 0 <= r.f.score <= 1
        assert (r.f.lang_pred == "und") == (r.text in (None, "12 !"))
    known = texts.select("lang", identify_language(train_language_model(texts), F.col("text")).lang_pred.alias("p"))
    assert known.where("lang = p").count() == 90
    nothing = texts.select(identify_language(train_language_model(texts.limit(0)), F.col("text")).lang_pred.alias("p"))
    assert {r.p for r in nothing.collect()} == {"und"}


def test_texts_in_no_learned_language_are_dropped(spark):
    # made-up languages that differ in their letters; the last rows are in none of them
    rng = random.Random(2)

    def text(letters):
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(40))

    rows = [(lang, text(letters)) for lang, letters in (("aa", "abcde"), ("bb", "defgh"), ("cc", "ghiab")) for _ in range(250)]
    rows += [(None, text(letters)) for letters in ("uvwxyz", "жзийклм", "mnopqrstuvwxyz") for _ in range(5)]
    table = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, lang string, text string")
    kept = corpus_pipeline.keep_known_languages(spark, table, "").collect()
    assert sorted(r.doc_id for r in kept) == list(range(750))


def test_unlabelled_documents_stay(spark):
    rows = [(1, "some words", None), (2, "é", None), (3, "12 !", None), (4, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, table, "").collect()} == {1, 2}


def test_fingerprints_follow_the_text(docs, no_docs):
    texts = [t or "" for t in _texts()]
    prints = {r.doc_id: r.fingerprint for r in fingerprint_documents(docs).collect()}
    assert prints[0] == prints[len(texts) - 1]
    rows = half_edited_likeness(docs, range_bytes=2000).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text, after = texts[r.doc_id], texts[(r.doc_id + 1) % len(texts)]
        cut = len(text) // 2
        assert r.edited_sha256 == hashlib.sha256((text[: len(text) - cut] + after[:cut]).encode()).hexdigest()
        assert r.fingerprint == prints[r.doc_id]
        assert r.near_next == likeness(r.fingerprint, prints[(r.doc_id + 1) % len(texts)])
    assert half_edited_likeness(no_docs).count() == 0


def test_changed_benchmark_passages_are_found(spark):
    words = [f"word{i}" for i in range(200)]
    item = words[:30]
    changed = [w if i % 9 else "other" for i, w in enumerate(item)]
    texts = [" ".join(words[50:90] + changed + words[100:]), " ".join(words[40:]), None, "", " ".join(item[:6])]
    texts += ["part of the text here", "Of  the", "one of two three four five six seven"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "of the"), (None, "two three four five six")], "item_id long, text string")
    found = benchmark_passages(table, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 7), (6, 9), (7, None)]
    assert benchmark_passages(table, benchmark.limit(0)).count() == benchmark_passages(table.limit(0), benchmark).count() == 0


def test_best_stretch_has_the_most_equal_words():
    rng = random.Random(3)
    for _ in range(300):
        theirs = [f"w{i}" for i in range(rng.randint(10, 24))]
        ours = [w if rng.random() < 0.8 else "other" for w in theirs]
        equal = [a == b for a, b in zip(ours, theirs)]
        ranges = [(s, e) for s in range(len(equal)) for e in range(s + 1, len(equal) + 1)]
        most = max((sum(equal[s:e]) for s, e in ranges if 5 * sum(equal[s:e]) > 4 * (e - s)), default=0)
        word, size, found = best_stretch(*(word_hashes(" ".join(w).encode()) for w in (ours, theirs)))
        assert found == most == sum(equal[word : word + size])
        assert 5 * found > 4 * size or not most


def test_short_passages_with_two_changed_words_are_found(spark):
    item = [f"word{i}" for i in range(16)]
    text = " ".join(["before", *item[:7], "new", "words", *item[9:], "after"])
    table = spark.createDataFrame([(3, text)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    assert [tuple(r) for r in benchmark_passages(table, benchmark).collect()] == [(3, 7, 1, 16, 14)]


def test_licence_names_and_notices(spark):
    grant = "permission is hereby granted free of charge to ANY person obtaining a copy of this thing and associated documentation files to deal in the software without restriction including without limitation the rights to use copy modify"
    texts = ["The MIT License, not the Apache-License. cc by cc by", grant, None, "mit and license", ""]
    rows = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), min_cover=0.4).collect()}
    assert [(p.start, p.label) for p in rows[0].places] == [(1, "mit"), (5, "apache"), (7, "cc-by"), (9, "cc-by")]
    assert [s.label for s in rows[1].spans] == ["mit"]
    assert all(not rows[i].places and not rows[i].spans for i in (2, 3, 4))


def test_personal_data_is_found_and_redacted(spark):
    # all of this personal data is made up for the test
    texts = {
        "write a.b@c.example_d@e.org now": [(6, 19, "email"), (19, 27, "email")],
        "é 10.0.0.1.2 and 999.1.1.1": [(2, 10, "ip")],
        "card 4111 1111-1111 1111, 4111111111111112": [(5, 24, "card")],
        "call +1 (555) 123-4567 or +12": [(5, 22, "phone")],
        "9" * 30000: [],
        "": [],
    }
    rows = [(t, [list(s) for s in spans]) for t, spans in texts.items()] + [(None, [])]
    table = spark.createDataFrame([(t,) for t, _ in rows], "text string")
    spans = personal_data.proposed_spans(F.col("text"))
    model = personal_data.train_span_model(table.select(spans.alias("spans")))
    kept = personal_data.accepted_spans(spans, model)
    for r in table.select("text", kept.alias("spans"), personal_data.redact(F.col("text"), kept).alias("out")).collect():
        assert [(s.start, s.end, s.kind) for s in r.spans] == texts.get(r.text, [])
        if r.text and r.text.startswith("call"):
            assert r.out == "call <phone> or +12"
        if not r.spans:
            assert r.out == r.text


def test_places_of_thousands_of_matches(spark):
    # made-up addresses
    text = "".join(f"é{'x' * (i % 7)} u{i}@example.org" for i in range(3000))
    spans = spark.createDataFrame([(text,)], "text string").select(personal_data.proposed_spans(F.col("text")).alias("s")).first().s
    assert [(s.start, s.end) for s in spans] == [m.span() for m in re.finditer(r"u\d+@example\.org", text)]


def test_secrets_are_found_after_words_of_any_case(spark):
    # these secrets are made up for the test
    secret = "0a1b2c3d4e5f60718293"
    cues = ["token = ", "TOKEN = \"", "API_KEY=", "Password: ", "Secret='"]
    table = spark.createDataFrame([(c + secret,) for c in [*cues, "BROKEN = "]], "text string")
    spans = table.select("text", personal_data.proposed_spans(F.col("text")).alias("spans")).collect()
    found = {r.text: [(s.start, s.end, s.kind) for s in r.spans] for r in spans}
    assert found == {c + secret: [(len(c), len(c + secret), "secret")] for c in cues} | {"BROKEN = " + secret: []}


def test_one_near_copy_stays_of_repeated_and_missing_ids(spark):
    one, two, three, four = (" ".join(f"{c}{i}" for i in range(20)) for c in "abcd")
    rows = [(1, one), (1, one), (5, one), (2, two), (2, three), (None, four), (None, four), (None, two), (None, "alone here"), (7, "")]
    rows = [(*r, "kept", 3) for r in rows]
    table = spark.createDataFrame(rows, "doc_id long, text string, row_key string, row_no long").repartition(3)
    assert {tuple(r)[2:] for r in corpus_pipeline.keep_one_of_near_copies(spark, table, "").collect()} == {("kept", 3)}
    kept = [tuple(r)[:2] for r in corpus_pipeline.keep_one_of_near_copies(spark, table, "").collect()]
    assert sorted(t for _, t in kept) == sorted([one, two, three, four, "alone here", ""])
    assert (1, one) in kept and (2, three) in kept


def test_pipeline_keeps_clean_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    encoded = {r.doc_id for r in corpus_pipeline.run(spark, sf0001).collect()}
    leaks = {r.doc_id for r in jobs.find_benchmark_leaks(spark, sf0001).collect()}
    groups = {r.doc_id: r.component_id for r in link_near_copies(docs).collect()}
    assert encoded == {i for i, g in groups.items() if i == g and i not in leaks}
