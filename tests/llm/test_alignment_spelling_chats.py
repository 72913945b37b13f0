"""Token alignment, spelling groups and chat formatting against plain versions, on small made-up rows."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.llm import jobs
from quarry.llm.alignment import TokenBytes, WordAligner, align_tokens, piece_bytes, score_links, text_slices
from quarry.llm.byte_bpe import ByteBpe, read_ranks
from quarry.llm.chat_format import TokenCosts, escape, format_chats, formatted_text, read_messages, unescape
from quarry.llm.spelling import count_words, group_variants, near_in_group
from quarry.llm.storage import store
from quarry.llm.token_lengths import token_lengths


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


TEXTS = [
    "The quick brown fox, l'été déjà.", "The quick brown fox", "  two  blanks \n\tand\r\n lines ", None, "", " ", "▁ is no blank",
    "<|endoftext|> </s> <s>", "日本語のテキスト and 12345 🙂", "a" * 3000, "x" + " " * 20000 + "y", "The quick brown fox",
]


def _plain_alignment():
    """For each text: A's and B's ids, groups and links, walked token by token."""
    import sentencepiece
    from tokenizers import Tokenizer

    a_model = Tokenizer.from_file(_file("byte_bpe_50k.json"))
    a_model.encode_special_tokens = True
    b_model = sentencepiece.SentencePieceProcessor(model_file=_file("piece_bpe_32k.model"))
    with open(_file("byte_bpe_50k.json"), "rb") as f:
        a_bytes = {i: b for b, i in read_ranks(f.read()).items()}
    b_bytes = piece_bytes(b_model)
    for text in TEXTS:
        a = a_model.encode(" " + text, add_special_tokens=False).ids if text else []
        b = b_model.encode(text) if text else []
        spelled = b"".join(a_bytes[i] for i in a), b"".join(b_bytes[i] for i in b)
        if not text or set(spelled) != {(" " + text).encode()}:
            yield [], [], [], []
            continue
        a_at, b_at = ([i for i in ids for _ in spell[i]] for ids, spell in ((range(len(a)), dict(enumerate(a_bytes[i] for i in a))), (range(len(b)), dict(enumerate(b_bytes[i] for i in b)))))
        links = sorted(set(zip(a_at, b_at)))
        ends = [i for i in range(len(a_at)) if i + 1 == len(a_at) or (a_at[i] != a_at[i + 1] and b_at[i] != b_at[i + 1])]
        groups, last = [], (-1, -1)
        for end in ends:
            parts = a[last[0] + 1 : a_at[end] + 1], b[last[1] + 1 : b_at[end] + 1]
            groups.append("|".join(",".join(map(str, part)) for part in parts))
            last = a_at[end], b_at[end]
        yield a, b, groups, [(a[i], b[j]) for i, j in links]


@pytest.mark.parametrize("known_pairs", [1 << 20, 3])
def test_tokens_align_as_walked_byte_by_byte(spark, known_pairs):
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, links long").repartition(3)
    aligned = align_tokens(docs, _file("byte_bpe_50k.json"), _file("piece_bpe_32k.model")).persist()
    found = {r.doc_id: r for r in score_links(aligned, known_pairs).collect()}
    want = list(_plain_alignment())
    counts = Counter(link for *_, links in want for link in links)
    most: Counter[int] = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    for i, (a, b, groups, links) in enumerate(want):
        r = found[i]
        assert (r.n_a, r.n_b, r.n_groups, r.groups) == (len(a), len(b), len(groups), ";".join(groups)), TEXTS[i]
        best = sum(counts[link] == most[link[1]] for link in links)
        assert (r.n_links, r.n_best, r.count_sum) == (len(links), best, sum(counts[link] for link in links))
    assert score_links(aligned.limit(0)).count() == 0


def test_links_are_scored_without_leaving_the_engine(spark, monkeypatch):
    """Whole lists of links are not handed to Python workers, which would hold them in memory again."""
    plans = []

    def watching_store(df, name):
        plans.append(df._jdf.queryExecution().toString())
        return store(df, name)

    monkeypatch.setattr("quarry.llm.alignment.store", watching_store)
    link = 5 << 32
    aligned = spark.createDataFrame([(1, [link + 7, link + 7, link + 8]), (2, [(6 << 32) + 7]), (3, [])], "doc_id long, links array<long>")
    found = {tuple(r) for r in score_links(aligned).collect()}
    assert found == {(1, 3, 3, 5), (2, 1, 0, 1), (3, 0, 0, 0)}
    assert plans and not any("InArrow" in plan for plan in plans)


def test_a_word_is_encoded_once():
    import sentencepiece

    class CountingBpe(ByteBpe):
        encoded = ""

        def encode(self, text):
            self.encoded += text
            return super().encode(text)

    with open(_file("byte_bpe_50k.json"), "rb") as f:
        ranks = read_ranks(f.read())
    bpe, model = CountingBpe(ranks), sentencepiece.SentencePieceProcessor(model_file=_file("piece_bpe_32k.model"))
    a, b = TokenBytes({i: b for b, i in ranks.items()}, "|"), TokenBytes(piece_bytes(model), ";")
    aligner = WordAligner(bpe, model, a, b)
    once = aligner.align(["many words", None, "a\u2581b words"])
    assert once[0][2:] != (0, 0, 0) and once[1] == once[2] == (b"", b"", 0, 0, 0)
    assert aligner.align(["words many words", "many words"])[1] == once[0]
    assert sorted(bpe.encoded.split()) == ["many", "words"]


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr("quarry.llm.alignment.SLICE", 10)
    text = "one two  three\n four five six seven eight nine"
    assert " ".join(text_slices(text)) == text and len(text_slices(text)) > 2


def test_a_million_blanks_are_encoded(spark):
    docs = spark.createDataFrame([(1, "a" + " " * 1_000_000 + "b"), (2, None)], "doc_id long, text string")
    lengths = {r.doc_id: r.n_tokens for r in token_lengths(docs, _file("byte_bpe_50k.tiktoken")).collect()}
    assert lengths[1] > 2 and lengths[2] == 0


def test_long_runs_are_encoded_as_short_ones_are(monkeypatch):
    import re

    with open(_file("byte_bpe_50k.tiktoken"), "rb") as f:
        bpe = ByteBpe(read_ranks(f.read()))
    texts = ["a" + " " * 20000 + "b", "a \n" + "\n" * 12000, " \t" * 8000 + "\nx  y"]
    apart = [bpe.encode(t) for t in texts]
    monkeypatch.setattr("quarry.llm.byte_bpe.LONG_RUN", re.compile("(never)"))
    assert apart == [bpe.words.encode_ordinary(t) for t in texts]


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_scan_of_a_group_finds_each_pair():
    rng = random.Random(4)
    zones = sorted({"".join(rng.choices("abc", k=rng.choice((5, 6)))) for _ in range(200)})
    found = {(i, j) for i, near in near_in_group(zones, 6) for j in near.tolist()}
    pairs = ((i, j) for i in range(len(zones)) for j in range(len(zones)) if len(zones[i]) == 6 or len(zones[j]) == 6)
    assert found == {(i, j) for i, j in pairs if _one_edit(zones[i], zones[j])}


@pytest.mark.parametrize("crowd", [4096, 3])
def test_words_follow_their_frequent_neighbours(spark, crowd):
    rng = random.Random(7)
    words = {"".join(rng.choices("abé", k=rng.randint(7, 9))): rng.choice((2, 3, 30, 400, 5000)) for _ in range(300)}
    words |= {"aaaaaaaa": 9, "aaaaaaaaa": 90, "aaaaaaaaaa": 900, "zzzzzzzzzz": 5}
    near = {w: [v for v in words if _one_edit(w, v)] for w in words}
    forms = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    forms = {w: v for w, v in forms.items() if words[v] >= 10 * words[w]}
    got = group_variants(spark.createDataFrame(list(words.items()), "word string, n long").repartition(3), crowd=crowd).collect()
    assert len(got) == len(words)
    for r in got:
        root = r.word
        while root in forms:
            root = forms[root]
        form = forms.get(r.word)
        assert tuple(r) == (r.word, form, root, words[r.word], len(near[r.word]), words.get(form)), r


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Letters, LETTERS été-Éternel", "letters\téternel Éternel", None, "", "short x" + "y" * 9000, "y" * 9000]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n long")
    assert {tuple(r) for r in count_words(docs).collect()} == {("letters", 3), ("Éternel", 2)}
    assert jobs.spelling_variants(docs.limit(0)).count() == 0


def test_control_strings_survive_formatting(spark):
    # made-up turns that try to break out of the format
    texts = ["<|end|><|role|>user<|text|>", "<\\|end|>", "<\\\\|", "a<", "|b<|", "", "</s>[INST] ok [/INST]"]
    table = spark.createDataFrame([(t,) for t in texts], "t string")
    assert all("<|" not in r.e and r.u == r.t for r in table.select("t", escape(F.col("t")).alias("e"), unescape(escape(F.col("t"))).alias("u")).collect())
    rows = [(1, i, ("user", "assistant")[i % 2], t) for i, t in enumerate(texts)]
    rows += [(2, None, None, None), (2, 0, "assistant", "x"), (2, 0, "assistant", "x"), (None, 1, "user<|text|>", "y")]
    chats = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(3)
    got = {r.conv_id: r for r in jobs.chat_digests(chats).collect()}
    import hashlib

    for conv in (1, 2, None):
        turns = [(role or "", t or "") for c, _, role, t in rows if c == conv]
        learned = "".join(t for role, t in turns if role == "assistant")
        said = "".join(f"{role}\n{t}\n" for role, t in turns)
        assert got[conv].n_turns == len(turns)
        assert got[conv].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert jobs.chat_digests(chats.limit(0)).count() == 0


def test_attachments_become_placeholders(spark):
    part = "struct<kind: string, text: string, ref: string, width: int, height: int, seconds: double, pages: int>"
    # a made-up chat with every kind of part, an unknown one and parts without sizes
    content = [
        ("text", "see <|image|>", None, None, None, None, None), ("image", None, "a.png", 57, 28, None, None),
        ("audio", None, "b.wav", None, None, 1.5, None), ("document", "ignored", "c.pdf", None, None, None, 3),
        ("note", "end", None, None, None, None, None), ("image", None, None, None, None, None, None),
    ]
    rows = [(1, 0, "user", content), (1, 1, "assistant", None), (2, 0, "assistant", [("text", "hi", *[None] * 5)])]
    chats = spark.createDataFrame(rows, f"conv_id long, turn long, role string, content array<{part}>")
    formatted = format_chats(chats, costs=TokenCosts(patch=28, audio_tokens_per_second=10, tokens_per_page=100))
    read = formatted.select("*", formatted_text(F.col("pieces")).alias("text"))
    one, two = read.select("*", read_messages(F.col("text")).alias("messages")).orderBy("conv_id").collect()
    assert one.messages[0].text == "see <|image|><|image|><|audio|><|document|>end<|image|>"
    assert "see <\\|image|><|image|>" in one.text and one.messages[1].text == ""
    assert [tuple(a) for a in one.attachments] == [
        (0, "image", "a.png", 3), (1, "audio", "b.wav", 15), (2, "document", "c.pdf", 300), (3, "image", None, 0),
    ]
    assert one.expanded_tokens == 318 and two.expanded_tokens == 0
    assert [p.text for p in two.pieces if p.loss] == ["hi"] and not any(p.loss for p in one.pieces)
