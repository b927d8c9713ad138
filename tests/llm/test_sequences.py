"""Rearranged texts, conversation tries and token ids against plain models, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from foilake.llm import prefix_trie as tries
from foilake.llm import tree_encoding
from foilake.llm.fill_in_middle import MARKS, fill_in_middle, restore


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_rearranged_texts_equal_a_plain_model(spark):
    rnd = random.Random(1)
    pieces = ["ab", "C", " ", "\n", "é", "<", "P", ">", "<S", "ß", "1", "😀", "\x00", "  "]
    texts = [None, "", "<P>", "a<S", "\n", "x" * 50, "word " * 30_000, *("".join(rnd.choices(pieces, k=rnd.randint(0, 40))) for _ in range(1500))]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, form string").repartition(3)
    found = {r.doc_id: tuple(r) for r in fill_in_middle(docs).withColumn("back", restore(F.col("text"), F.col("form"))).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        draws = [int(digest(f"1:{i}")[8 * k : 8 * k + 8], 16) for k in range(4)]
        a, b = sorted(d % (len(units) + 1) for d in draws[:2])
        prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
        form = "plain" if not text or any(m in text for m in MARKS) or draws[2] % 100 >= 90 else "spm" if draws[3] % 100 < 20 else "psm"
        moved = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        chars = (None, None) if form == "plain" else (len(prefix), len(middle))
        assert found[i] == (i, moved, form, len(units), *chars, text)


def plain_trie(convs: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, below = defaultdict(list), defaultdict(set)
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for node in members:
        if node:
            below[node[:-1]].add(node)
    leaves, saved = defaultdict(int), defaultdict(int)
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += not below[node]
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1]) if node else 0
    rows = []
    for node, own in members.items():
        ends = ",".join(str(c) for c in sorted(own) if len(convs[c]) == len(node))
        rows.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(below[node]), leaves[node], saved[node], digest(ends)))
    return sorted(rows, key=str)


@pytest.mark.parametrize("range_rows", [300_000, 60])
def test_prefix_trie_equals_a_plain_model(spark, monkeypatch, range_rows):
    """Ranges of a few conversations cut through openings, very common conversations and long ones."""
    monkeypatch.setattr(tries, "RANGE_ROWS", range_rows)
    rnd = random.Random(range_rows)
    convs: dict[int, list] = {}
    for i in range(150):
        shared = list(convs[rnd.choice(list(convs))]) if convs and rnd.random() < 0.7 else []
        own = [(rnd.choice(["user", "assistant", ""]), rnd.choice(["x", "yy", "é", "", "zzz"])) for _ in range(rnd.choice([0, 0, 1, 2, 3, 40 if i % 9 == 0 else 1]))]
        convs[3 * i - 50] = shared[: rnd.randint(0, len(shared))] + own
    convs |= {2000 + i: convs[-47] for i in range(60)}
    rows = [(c, i if i else None, r or None, t or None, "x") for c, turns in convs.items() for i, (r, t) in enumerate(turns)]
    rnd.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth string")
    everyone = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    assert sorted(map(tuple, tries.prefix_trie(turns, everyone).collect()), key=str) == plain_trie(convs)


def test_prefix_trie_of_repeated_rows_and_of_nothing(spark):
    rows = [(1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "a"), (None, 0, "user", "b")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert sorted((r.depth, r.conv_id, r.n_convs) for r in tries.prefix_trie(turns).collect()) == [(0, 1, 2), (1, 1, 2), (2, 1, 1)]
    assert tries.prefix_trie(turns.limit(0)).count() == 0


@pytest.fixture(scope="module")
def tokenizer_file():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


def test_joined_pieces_equal_the_whole_encoding(tokenizer_file):
    from tokenizers import Tokenizer

    full = Tokenizer.from_file(tokenizer_file)
    rnd = random.Random(4)
    bits = ["a", "b", "th", "ing", "'s", "'", "'re", "!", "-", " ", "\n", "1", "é", "́", "ß", "😀", "₂", "日本", "<|endoftext|>", "<|", "ﬁ", "\x00", "a" * 30, "ab" * 20, "." * 25]
    for _ in range(400):
        text = "".join(rnd.choices(rnd.sample(bits, rnd.randint(1, 8)), k=rnd.randint(2, 200)))
        cuts = tree_encoding.halves(len(text), rnd.choice([5, 17, 40, 100]))
        pieces = [np.array(full.encode(text[a:b], add_special_tokens=False).ids, np.uint32) for a, b in zip(cuts, cuts[1:])]
        assert tree_encoding.join_pieces(full, text, cuts, pieces).tolist() == full.encode(text, add_special_tokens=False).ids


def test_encoded_and_decoded_texts_equal_the_library(spark, tokenizer_file):
    from tokenizers import Tokenizer

    full = Tokenizer.from_file(tokenizer_file)
    rnd = random.Random(5)
    texts = [None, "", " ", "a" * 5_000, "Don't <|startoftext|> É" * 90, *(" ".join(rnd.choices(["Thing", "é1", "x-y", "\n"], k=rnd.randint(1, 400))) for _ in range(60))]
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    found = tree_encoding.decode_ids(tree_encoding.encode_texts(docs, tokenizer_file, piece_chars=300), tokenizer_file).collect()
    want = []
    for i, text in enumerate(texts):
        ids = full.encode(text or "", add_special_tokens=False).ids
        want.append((i // 2, len(ids), np.array(ids, "<u4").tobytes(), full.decode(ids, skip_special_tokens=False)))
    assert sorted((r.doc_id, r.n_tokens, bytes(r.ids), r.text) for r in found) == sorted(want)


def test_no_rows_give_no_rows(spark, tokenizer_file):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert fill_in_middle(none).count() == 0
    assert tree_encoding.decode_ids(tree_encoding.encode_texts(none, tokenizer_file), tokenizer_file).count() == 0
