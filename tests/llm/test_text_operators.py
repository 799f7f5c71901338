"""Corpus operators on small texts made up for the tests, against brute-force versions."""

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest

from ledgerline.llm import bag_minhash, bpe, exact_dedup, id_files, near_dedup, range_coder, sentence_spans, token_edits
from ledgerline.llm import toxicity

DOCS = "doc_id long, text string, source string, keep_id long"
FILES = os.environ.get("TOKENIZER_DIR", "")
needs_files = pytest.mark.skipif(not FILES, reason="TOKENIZER_DIR is not set")


def table(spark, texts):
    """Rows with a clashing extra column; ids from 1."""
    return spark.createDataFrame([(i, t, None, 7) for i, t in enumerate(texts, 1)], DOCS)


def words(n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefgh") for _ in range(8)) for _ in range(n)]


# ------------------------------------------------------------------ exact copies

def test_exact_groups(spark):
    texts = ["Hello", "hello", None, "", "É", "é", "x" * 200_000, "X" * 200_000, "other"]
    out = {r.doc_id: r for r in exact_dedup.exact_duplicates(table(spark, texts)).collect()}
    groups = collections.defaultdict(list)
    for i, t in enumerate(texts, 1):
        groups[(t or "").encode().lower()].append(i)
    for data, ids in groups.items():
        for i in ids:
            assert (out[i].keep_id, out[i].group_size, out[i].kept) == (max(ids), len(ids), i == max(ids))
            assert out[i].text_sha256 == hashlib.sha256(data).hexdigest()


def test_exact_odd_rows(spark):
    assert exact_dedup.exact_duplicates(table(spark, []).limit(0)).count() == 0
    rows = spark.createDataFrame([(None, "a", None, 1), (3, "a", None, 1), (3, "a", None, 1), (None, "b", None, 1)], DOCS)
    out = [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_dedup.exact_duplicates(rows).collect()]
    assert collections.Counter(out) == {(None, None, 1, True): 1, (None, 3, 3, False): 1, (3, 3, 3, True): 2}
    assert exact_dedup.drop_exact_duplicates(rows).columns == rows.columns


@pytest.mark.parametrize("drop", [exact_dedup.drop_exact_duplicates, near_dedup.drop_near_duplicates])
def test_rows_that_share_an_id_are_told_apart_by_text(spark, drop):
    a, b, c = (" ".join(words(30, 500 + k)) for k in range(3))
    rows = [(5, a), (5, b), (7, a), (3, a), (9, c), (9, c), (None, "x y z"), (None, "x y z")]
    out = drop(spark.createDataFrame([(i, t, None, 1) for i, t in rows], DOCS))
    assert sorted(r.text for r in out.collect()) == sorted([a, b, c, "x y z"]) and out.columns[0] == "doc_id"


def test_grace_spills_and_ignores_hash_collisions():
    rng = random.Random(1)
    texts = [str(rng.randrange(300)).encode() * 20 for _ in range(3000)]
    rows = [(exact_dedup.content_hash(t), t, i, 1, b"") for i, t in enumerate(texts)]
    found = {d: (i, n) for _, d, i, n, _ in exact_dedup.distinct_records(iter(rows), limit=2000)}
    last, count = {t: i for i, t in enumerate(texts)}, collections.Counter(texts)
    assert found == {t: (last[t], count[t]) for t in count}
    same_hash = [(5, b"a", 1, 1, b"x"), (5, b"b", 2, 1, b"y"), (5, b"a", 3, 1, b"z")]
    assert sorted(exact_dedup.distinct_records(iter(same_hash))) == [(5, b"a", 3, 2, b"z"), (5, b"b", 2, 1, b"y")]


# ------------------------------------------------------------------ repeated passages

def test_repeated_passage_leaves_only_its_first_place(spark):
    own = [". ".join(" ".join(words(8, 10 * d + s)) for s in range(4)) + "." for d in range(4)]
    passage = " ".join(" ".join(words(9, 100 + s)) + "." for s in range(7))
    long_sentence = " ".join(words(60, 999)) + "."
    texts = [own[0] + " " + passage, own[1] + "\n" + passage + "\n" + own[2], own[3], None, "", long_sentence,
             own[3][:-20] + "\n" + long_sentence]
    out = {r.doc_id: r for r in sentence_spans.remove_repeated_spans(table(spark, texts)).collect()}
    assert len(out) == len(texts)
    assert out[1].text == texts[0] and out[3].text == texts[2] and out[6].text == long_sentence
    assert passage[:40] not in out[2].text and own[1] in out[2].text and own[2] in out[2].text
    assert long_sentence[:40] not in out[7].text and out[4].text is None and out[5].text == ""


def test_passage_inside_a_sentence_is_found_after_any_number_of_words(spark):
    passage = words(60, 50)
    texts = [" ".join([*words(before, 100 + before), *passage, *words(9, 200 + before)]) for before in range(14)]
    out = {r.doc_id: r for r in sentence_spans.remove_repeated_spans(table(spark, texts)).collect()}
    assert out[1].text == texts[0]
    edge = sentence_spans.LONG_SENTENCE
    for i, text in enumerate(texts[1:], 2):
        left = set(out[i].text.split())
        assert not left & set(passage[edge:-edge]) and set(text.split()) - set(passage) <= left


def test_repeated_passage_goes_up_to_its_last_sentence(spark):
    passage = " ".join(" ".join(words(n, 300 + n)) + "." for n in (11, 10, 12, 9, 5))
    own = [" ".join(words(8, 400 + k)) + "." for k in range(4)]
    texts = [f"{own[0]} {passage} {own[1]}", f"{own[2]} {passage} {own[3]}"]
    out = {r.doc_id: r.text for r in sentence_spans.remove_repeated_spans(table(spark, texts)).collect()}
    assert out == {1: texts[0], 2: f"{own[2]} {own[3]}"}


# ------------------------------------------------------------------ near copies

def jaccard(a, b):
    bags = []
    for t in (a, b):
        w = re.findall(r"[^\W_]+", t.lower())
        bags.append(collections.Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))))
    common = sum((bags[0] & bags[1]).values())
    return common / (sum(bags[0].values()) + sum(bags[1].values()) - common)


@pytest.mark.parametrize("block", [near_dedup.BLOCK, 2])
def test_near_classes_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    rng, texts = random.Random(4), []
    for family in range(8):
        base = words(200, family)
        for _ in range(6):
            own = list(base)
            for _ in range(rng.randrange(0, 9)):
                own[rng.randrange(len(own))] = "changed" + str(rng.random())[2:6]
            texts.append(" ".join(own))
    texts += ["", None, "one two", "One, two!", "la " * 300, "la " * 290, "la " * 100]
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(texts):
        for j in range(i):
            if a and texts[j] and jaccard(a, texts[j]) >= near_dedup.THRESHOLD:
                x, y = sorted((root(i), root(j)))
                parent[y] = x
    out = {r.doc_id: r.class_id for r in near_dedup.near_duplicates(table(spark, texts)).collect()}
    assert out == {i + 1: root(i) + 1 for i in range(len(texts))}


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(0)
    keys = rng.integers(1, 1 << 60, 300).astype(np.uint64)
    a, b = rng.integers(1, 40, 300), rng.integers(1, 40, 300)
    found = bag_minhash.signatures(np.concatenate([keys, keys]), np.repeat([0, 1], 300), np.concatenate([a, b]), 2, 4000)
    real = np.minimum(a, b).sum() / np.maximum(a, b).sum()
    assert abs((found[0] == found[1]).mean() - real) < 0.04


# ------------------------------------------------------------------ tokens

ODD_TEXTS = ["", " ", "a  b", "it's\n\n done ", "x" * 5000, "ab" * 4000, "<|endoftext|> a<|endoftext|>", "é ß 你好 😀\u200d",
             "tab\t\tand \n mixed  \u00a0 space", "12345 67"]


@needs_files
def test_bpe_equals_the_library_and_decodes(spark):
    from tokenizers import Tokenizer

    path = os.path.join(FILES, "byte_bpe_50k.json")
    library, coder = Tokenizer.from_file(path), bpe.BytePairCoder(path)
    rng = random.Random(2)
    texts = ODD_TEXTS + ["".join(rng.choice([*"ab1 \n'", "the", "  ", "'s", "é"]) for _ in range(20)) for _ in range(500)]
    for text in texts:
        ids = library.encode(text, add_special_tokens=False).ids
        packed = list(coder.encode(text))
        assert np.frombuffer(b"".join(packed), "<u4").tolist() == ids
        assert "".join(coder.decode([b"".join(packed)[k:k + 4] for k in range(0, 4 * len(ids), 4)])) == text
    rows = bpe.round_trip(table(spark, [None, "hi"]), path).orderBy("doc_id").collect()
    assert rows[0].n_tokens == 0 and rows[0].decoded_sha256 == hashlib.sha256(b"").hexdigest()


@needs_files
def test_id_files_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(FILES, "word_bpe_49k.json")
    library, texts = Tokenizer.from_file(path), [*ODD_TEXTS, None]
    id_files.write_id_files(table(spark, texts), str(tmp_path / "ids"), path)
    start = 0
    for row in id_files.read_id_files(spark, str(tmp_path / "ids")).orderBy("doc_id").collect():
        ids = library.encode(texts[row.doc_id - 1] or "", add_special_tokens=False).ids + [1]
        assert (row.start, row.n_tokens) == (start, len(ids)) and np.frombuffer(row.ids, "<u4").tolist() == ids
        start += len(ids)


def test_blocks_are_independent_and_checked():
    ids = np.random.default_rng(1).zipf(1.5, 10_000) % 5000
    frame = range_coder.encode_blocks(ids)
    assert (range_coder.decode_blocks(frame) == ids).all()
    assert (range_coder.decode_blocks(frame, [1]) == ids[4096:8192]).all()
    assert frame["checks"][0] == zlib.crc32(ids[:4096].astype("<u4").tobytes())
    # one byte damaged on purpose
    frame["blocks"][0] = frame["blocks"][0][:50] + bytes([frame["blocks"][0][50] ^ 1]) + frame["blocks"][0][51:]
    with pytest.raises(ValueError):
        range_coder.decode_blocks(frame, [0])
    assert len(range_coder.decode_blocks(frame, [2])) == 10_000 - 8192


@needs_files
def test_edited_counts_equal_a_fresh_count(spark, monkeypatch):
    monkeypatch.setattr(token_edits, "LEAF_CHARS", 8)
    count, rng = token_edits.TokenCounter(os.path.join(FILES, "byte_bpe_50k.tiktoken")), random.Random(3)
    pieces = ["a", "the", " ", " ", "  ", "\n", "'s", "12", "é", "hello", " world"]
    for _ in range(2000):
        text = "".join(rng.choice(pieces) for _ in range(rng.randrange(40)))
        places = sorted(rng.sample(range(len(text) + 1), min(len(text) + 1, 4)))
        edits = [(a, b, rng.choice(pieces)) for a, b in zip(places[::2], places[1::2])]
        tree = token_edits.CountTree.of(text, count)
        new, _ = token_edits.apply_edits(text, tree, edits, count)
        for a, b, r in reversed(edits):
            text = text[:a] + r + text[b:]
        assert new == text and tree.tokens == count(text)


# ------------------------------------------------------------------ toxicity

def test_toxicity_learns_terms_and_sees_through_disguise(spark):
    rng, rows, labels = random.Random(5), [], []
    for i in range(400):
        text = words(30, i)
        if i % 4 == 0:
            text[rng.randrange(30)] = rng.choice(["clown", "idiot"])
        rows.append((i, " ".join(text), None, 0))
        labels.append((i, int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, DOCS)
    model = toxicity.learn(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert set(model.terms) == {toxicity.fold("clown"), toxicity.fold("idiot")}
    # insults in disguise, made up for the test
    test = table(spark, ["you 1D10T here", "such a сlown", "a clown fish swims", "clowning", "", None, "calm words"])
    assert [r.predicted for r in toxicity.toxicity_scores(test, model).orderBy("doc_id").collect()] == [1, 1, 0, 0, 0, 0, 0]


def test_toxicity_learns_terms_of_a_rare_language(spark):
    rows, rare = [], [f"grob{c}" for c in "abcd"]  # insults made up for the test
    for i in range(1200):
        text = words(12, i)
        if i % 3 == 0:
            text[3:5] = [rare[i // 60 % 4], rare[(i // 60 + 1) % 4]] if i % 60 == 0 else ["clown", "idiot"]
        rows.append((i, " ".join(text), None, 0))
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(1200)], "doc_id long, toxic int")
    model = toxicity.learn(spark.createDataFrame(rows, DOCS), labels.filter("doc_id % 60 <> 0 or doc_id < 720"))
    test = table(spark, [f"{rare[0]} und {rare[1]} hier", "calm words"])
    assert [r.predicted for r in toxicity.toxicity_scores(test, model).orderBy("doc_id").collect()] == [1, 0]


# ------------------------------------------------------------------ odd rows in all stages

def test_repeats_in_one_text_leave_another_with_the_same_id_alone(spark):
    shared, own = (". ".join(" ".join(words(12, s + k)) for k in range(4)) + ". " for s in (900, 950))
    docs = spark.createDataFrame([(1, shared), (5, shared), (5, own)], "doc_id long, text string")
    out = sorted(r.text for r in sentence_spans.remove_repeated_spans(docs).collect())
    assert out == sorted([shared, own, ""])


def test_toxic_rows_go_by_their_own_text(spark):
    rows = [(i, " ".join(words(20, i)) + (" clown" if i % 2 else ""), i) for i in range(200)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(200)], "doc_id long, toxic int")
    kind = "doc_id long, text string, density int"
    docs = spark.createDataFrame(rows + [(1, "calm words", 7), (None, "a clown", 7), (None, None, 7)], kind)
    out = toxicity.drop_toxic(docs, labels)
    assert out.columns == docs.columns
    assert sorted(r.density for r in out.collect()) == sorted([i for i in range(200) if i % 2 == 0] + [7, 7])


def test_long_words_are_searched_for_addresses_in_linear_time():
    text = "x" * 10 ** 6 + " b@c.org " + "z" * 10 ** 6 + "@"
    assert token_edits.redactions(text) == [(10 ** 6 + 1, 10 ** 6 + 8, "[email]")]


@pytest.mark.parametrize("drop", [exact_dedup.drop_exact_duplicates, near_dedup.drop_near_duplicates])
def test_deduplication_keeps_columns_of_any_name_and_empty_tables(spark, drop):
    kind = "doc_id long, text string, _row int, kept string, maybe date, slot array<int>"
    a, b = " ".join(words(30, 700)), " ".join(words(30, 701))
    rows = spark.createDataFrame([(1, a, 4, "x", None, [1]), (2, b, 5, None, None, None), (3, a, 6, "y", None, [])], kind)
    out = drop(rows)
    assert out.columns == rows.columns and {r.text for r in out.collect()} == {a, b} and out.count() == 2
    assert all((r._row, r.kept) in {(4, "x"), (5, None), (6, "y")} for r in out.collect())
    assert drop(rows.limit(0)).count() == 0


def test_one_row_survives_spilling(spark):
    rows = [(i, f"text {i % 50} " + "x" * 500, None, i) for i in range(400)]
    out = exact_dedup.drop_exact_duplicates(spark.createDataFrame(rows, DOCS).repartition(3), limit=4000).collect()
    assert sorted((r.doc_id, r.keep_id) for r in out) == [(i, i) for i in range(350, 400)]
