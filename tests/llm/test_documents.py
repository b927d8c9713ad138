"""Operators on documents against plain models, on small made-up rows with nulls, ties, repeats and clashing columns."""

from __future__ import annotations

import os
import random
import re
import tracemalloc
from collections import defaultdict

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from foilake.llm.automaton import StartFinder
from foilake.llm.exact_duplicates import EXACT_DUPLICATES_SQL, drop_exact_duplicates, exact_duplicates
from foilake.llm.fingerprints import fingerprint_texts, likeness, winnow
from foilake.llm.languages import fit_languages, identify, keep_identified
from foilake.llm.near_duplicates import keep_one_of_near_duplicates, link_sets, near_duplicate_groups, shingle_sets
from foilake.llm.packing import pack, unpack
from foilake.llm.repeated_passages import _match, remove_repeated_passages
from foilake.llm.secrets import FORMATS, RULES, find_secrets
from foilake.llm.sequence_packing import pack_sequences, plan_sequences
from foilake.llm.source_mixing import mix_sources, word_count
from foilake.llm.tokens import token_pieces

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[str | None]:
    """Random words; near and exact copies, passages in many texts, odd white space, one very long text."""
    rnd = random.Random(4)
    words = [f"{a}{b}" for a in "abcdefghijklmnopqrstuvwxyz" for b in ("o", "é", "ER", "un.")]
    base = [[rnd.choice(words) for _ in range(rnd.choice([0, 1, 3, 4, 5, 12, 13, 60, 200]))] for _ in range(60)]
    passage = [rnd.choice(words) for _ in range(40)]
    for i in range(40):
        text = list(base[rnd.randrange(60)])
        for _ in range(rnd.randrange(3)):
            if text:
                text[rnd.randrange(len(text))] = rnd.choice(words)
        if i % 3 == 0:
            at = rnd.randrange(len(text) + 1)
            text[at:at] = passage
        base.append(text)
    base.append([rnd.choice(words) for _ in range(30_000)])
    return [None, "", " \n\t", *(rnd.choice([" ", "\n", " \t "]).join(t) for t in base)]


@pytest.fixture(scope="module")
def rows():
    return [(i * 3 - 5, t, t, "x") for i, t in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With columns named like those that the operators make on the way."""
    return spark.createDataFrame(rows, "doc_id long, text string, part string, class string").repartition(5)


def test_near_duplicate_groups_equal_all_pairs(docs, rows):
    sets = {}
    for doc, text, *_ in rows:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {d: d for d in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicate_groups(docs).collect()}
    assert found == {d: (len(s), group[d]) for d, s in sets.items()}
    kept = keep_one_of_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group.values()))


def test_set_links_derived_from_a_like_set_equal_all_pairs():
    import numpy as np

    rnd = random.Random(2)
    sets = []
    for _ in range(4):
        core = rnd.sample(range(5_000), 60)
        sets += [np.unique([*core[rnd.randrange(9) :], *rnd.sample(range(5_000, 9_000), rnd.randrange(9))]) for _ in range(60)]
    sizes = np.array([len(s) + rnd.randrange(3) for s in sets])
    links, label = link_sets(sizes, sets, None, 80)
    alike = [[i != j and 100 * (n := len(np.intersect1d(a, b))) >= 80 * (sizes[i] + sizes[j] - n) for j, b in enumerate(sets)] for i, a in enumerate(sets)]
    assert links.tolist() == [sum(row) for row in alike]
    assert all(label[i] == label[j] for i, row in enumerate(alike) for j, yes in enumerate(row) if yes)


def test_repeated_passages_equal_a_scan_of_all_windows(docs, rows):
    words = {d: WORD.findall(t or "") for d, t, *_ in rows}
    first: dict[tuple, int] = {}
    for doc in sorted(words):
        for i in range(len(words[doc]) - 12):
            first.setdefault(tuple(words[doc][i : i + 13]), doc)
    want = {}
    for doc, own in words.items():
        gone = {j for i in range(len(own) - 12) if first[tuple(own[i : i + 13])] < doc for j in range(i, i + 13)}
        want[doc] = (len(own), len(gone), " ".join(w for i, w in enumerate(own) if i not in gone))
    found = {r.doc_id: (r.n_words, sum(s.end - s.start for s in r.removed), r.text) for r in remove_repeated_passages(docs).collect()}
    assert found == want


def test_hits_go_to_their_own_part_in_a_table_of_100_tb():
    """With the numbers of parts and groups that 100 TB of text give."""
    import numpy as np

    parts, groups = 12_500_003, 6_700_000
    ids = np.array([parts * 7 + p for p in (0, 249_998, 250_002, parts - 1)])
    runs = np.array([5 << 1 | 1, 5 << 1, 5 << 1, 5 << 1], np.uint64)
    table = pa.Table.from_batches([pack(np.full(4, groups - 1), np.arange(4), runs, ids[:, None], 4)])
    sent = _match(parts)(table).to_pylist()
    assert [r["part"] for r in sent] == sorted((ids % parts).tolist())
    names, owner, values, _ = unpack(sent, 4)
    assert names[owner, 0].tolist() == [groups - 1] * 4 and values.tolist() == [5] * 4


def test_exact_duplicates_equal_sql(docs, rows):
    con = duckdb.connect()
    con.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    con.executemany("INSERT INTO documents VALUES (?, ?)", [r[:2] for r in rows])
    want = sorted(con.execute(EXACT_DUPLICATES_SQL).fetchall())
    assert sorted(map(tuple, exact_duplicates(docs).collect())) == want
    assert sorted(map(tuple, exact_duplicates(docs, share=0.02).collect())) == want  # some texts are frequent
    assert sorted(r.doc_id for r in drop_exact_duplicates(docs).collect()) == [r[0] for r in want if r[3]]


def test_mixing_takes_budgets_and_loses_nothing(spark):
    rows = [(i, "big" if i < 800 else "small" if i < 995 else None, "one two three") for i in range(1000)] + [(1000, "none", None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    mixed = mix_sources(docs, word_count(F.col("text")), repeats=3.0, block_tokens=100)
    times = {r.source: (r.n, r.d) for r in mixed.groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("d")).collect()}
    assert times["big"] == (800, 800)
    assert times["none"] == (1, 1)
    assert times[None] == (15, 5)
    assert times["small"][1] == 195 and 195 < times["small"][0] < 3 * 195
    cut = mix_sources(docs, word_count(F.col("text")), entropy=0.5, budget=900)
    assert 900 <= cut.agg(F.sum(word_count(F.col("text")))).first()[0] <= 909


def test_packing_fills_gapless_sequences(spark):
    rnd = random.Random(1)
    lengths = [rnd.choice([64, 40, 33, 30, 21, 7, 1, rnd.randint(1, 64)]) for _ in range(3000)]
    packed = pack_sequences(spark.createDataFrame([(i, n, 0) for i, n in enumerate(lengths)], "id long, length long, part int"), 64).collect()
    by_sequence = defaultdict(list)
    for r in packed:
        by_sequence[r.sequence_id].append((r.offset, r.length))
    assert sorted(r.id for r in packed) == list(range(3000))
    for places in by_sequence.values():
        ends = [0]
        for offset, length in sorted(places):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 64
    assert len(by_sequence) <= 1.02 * sum(lengths) / 64 + 1
    assert plan_sequences({}, 64) == []
    with pytest.raises(ValueError, match="doesn't fit"):
        plan_sequences({65: 1}, 64)


def test_token_pieces_equal_the_tokenizer(spark, docs, rows):
    from tokenizers import Tokenizer

    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    file = os.path.join(folder, "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    found = defaultdict(bytes)
    for r in sorted(token_pieces(docs, file, capacity=100).collect()):
        assert r.start == r.piece * 100 and r.length == len(r.ids) // 4 <= 100
        found[r.doc_id] += bytes(r.ids)
    for doc, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert found[doc] == b"".join(i.to_bytes(4, "little") for i in ids)


def test_packed_corpus_holds_every_token(spark, docs, rows):
    from tokenizers import Tokenizer

    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    tokenizer = Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))
    found, ends = defaultdict(bytes), defaultdict(int)
    packed = corpus_pipeline.pack(spark, docs, "").collect()
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += len(r.ids) // 4
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        found[r.doc_id] += bytes(r.ids)
    assert max(ends.values()) <= 2048
    for doc, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert found[doc] == b"".join(i.to_bytes(4, "little") for i in ids)


def test_winnowing_keeps_rightmost_smallest_hashes():
    rnd = random.Random(3)
    text = "".join(rnd.choice("abé ") for _ in range(300))
    grams = [int(winnow([text[i : i + 16]])[0][0]) for i in range(len(text) - 15)]
    want = []
    for at in range(len(grams) - 31):
        least = min(grams[at : at + 32])
        place = max(i for i in range(at, at + 32) if grams[i] == least)
        if not want or want[-1] != (least, place):
            want.append((least, place))
    hashes, positions, bounds = winnow(["", text, "short"])
    assert list(zip(hashes[bounds[1] : bounds[2]].tolist(), positions[bounds[1] : bounds[2]].tolist(), strict=True)) == want
    assert bounds.tolist() == [0, 0, len(want), len(want) + 1]


def test_likeness_of_equal_and_other_texts(docs):
    prints = fingerprint_texts(docs, ["doc_id"], {"a": "text", "b": "part"})
    assert prints.where(likeness(F.col("a_hashes"), F.col("b_hashes")) != 1.0).count() == 0


def test_languages_are_told_apart(spark):
    # made-up words of two languages
    rnd = random.Random(5)
    speech = {"aa": ["tion", "the", "ing", "ou", "wh"], "bb": ["sch", "ung", "ein", "keit", "ö"]}
    make = lambda lang, n: " ".join("".join(rnd.choices(speech[lang], k=2)) for _ in range(n))
    known = spark.createDataFrame([(lang, make(lang, 200)) for lang in speech for _ in range(50)] + [(None, "x"), ("aa", None)], "lang string, text string")
    model = fit_languages(known)
    asked = [(lang, make(lang, n)) for lang in speech for n in (8, 30, 500)] + [("und", None), ("und", ""), ("und", "12 -- 7"), ("und", "½ ①²")]
    found = spark.createDataFrame(asked, "lang string, text string").select("lang", identify(F.col("text"), model).alias("f")).collect()
    assert all(r.f.lang == r.lang and 0 <= r.f.score <= 1 for r in found)
    assert keep_identified(known).count() == 100
    assert fit_languages(known.limit(0)) == {}


def test_language_margins_do_not_depend_on_length(spark):
    # made-up words of two related languages
    rnd = random.Random(7)
    syllables = [a + b for a in "bcdfghklmnprst" for b in "aeiou"]
    shared = ["".join(rnd.choices(syllables, k=3)) for _ in range(300)]
    speech = {lang: shared + ["".join(rnd.choices(syllables, k=3)) for _ in range(300)] for lang in ("aa", "bb")}
    make = lambda lang, n: " ".join(rnd.choices(speech[lang], k=n))
    known = [(f"{lang}{i}", lang, make(lang, 200)) for lang in speech for i in range(50)]
    clear = [(f"clear {lang} {n}", None, make(lang, n)) for lang in speech for n in (100, 1_000, 200_000)]
    mixed = [(f"mixed {n} {i}", None, " ".join(make(lang, n) for lang in speech)) for n in (100, 5_000) for i in range(5)]
    docs = spark.createDataFrame(known + clear + mixed, "name string, lang string, text string")
    kept = {r.name for r in keep_identified(docs).select("name").collect()}
    assert {name for name, *_ in clear} <= kept
    assert sum(name in kept for name, *_ in mixed) <= 3
    scores = {r.name: r.s for r in docs.where("name like 'clear%'").select("name", identify(F.col("text"), fit_languages(docs))["score"].alias("s")).collect()}
    assert min(scores.values()) > max(scores.values()) / 3, scores


def test_few_long_texts_fill_a_dictionary_and_copies_count_once(spark):
    # made-up words
    rnd = random.Random(8)
    make = lambda n: " ".join("".join(rnd.choices("abcdefgh", k=5)) for _ in range(n))
    few = [make(5_000) for _ in range(3)] + ["short text", "12"]
    many = [make(100) for _ in range(60)]
    known = [("few", t) for t in few] + [("many", t) for t in many] + [("many", t) for t in many[:20] for _ in range(300)]
    model = fit_languages(spark.createDataFrame(known, "lang string, text string").repartition(4), dictionary_bytes=6_000, texts=50)
    assert all(5_940 <= len(content) <= 6_000 for content in model.values()), {k: len(v) for k, v in model.items()}
    assert b" short text " in model["few"] and all(t[:1_900].encode() in model["few"] for t in few[:3])
    assert sum(t[:100].encode() in model["many"] for t in many) == 50


def test_every_language_is_learnt(spark):
    # made-up words
    rnd = random.Random(9)
    known = [(f"l{i:03}", " ".join("".join(rnd.choices("abcdefgh", k=6)) for _ in range(40))) for i in range(230)]
    labelled = spark.createDataFrame(known, "lang string, text string")
    model = fit_languages(labelled)
    assert model == {lang: f" {text} ".encode() for lang, text in known}
    with pytest.raises(ValueError, match="more than 229 languages"):
        fit_languages(labelled, model_bytes=229 * 4_000)


def test_secrets_equal_plain_patterns(spark):
    # made-up credentials
    patterns = {
        "assign": (r"""(?a:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
        "access": (r"AKIA[A-Z0-9]+", 0, 20),
        "hex": (r"[0-9a-f]+", 0, 24),
    }
    pieces = ["password", "Token", "api_key", "APIKEY", "=", ":", " ", '"', "'", "AKIA", "A1B2C3", "ABCDEF", "deadbeef", "0123456789", "é", "x", "\n", "/"]
    rnd = random.Random(6)
    texts = [None, *("".join(rnd.choices(pieces, k=rnd.randint(0, 30))) for _ in range(4000))]
    found = {r.doc_id: [tuple(s) for s in r.spans] for r in find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        spans = [(m.start(), k, kind, m.end()) for k, (kind, (p, g, n)) in enumerate(patterns.items()) for m in re.finditer(p, text or "") if len(m[g]) >= n]
        assert found[i] == [(kind, a, b) for a, _, kind, b in sorted(spans)]


def test_known_key_formats_and_very_long_runs(spark):
    # made-up credentials
    key = "ghp_" + "aB3" * 12
    texts = [f"é {key}, xoxb-123-abcdefghijklmn", "0123456789abcdef" * 60_000, "-----BEGIN RSA PRIVATE KEY-----", "ghp_short"]
    found = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), (*RULES, *FORMATS)).collect()
    assert {r.doc_id: [tuple(s) for s in r.spans] for r in found} == {0: [("code_host", 2, 42), ("chat", 44, 67)], 1: [("hex", 0, 960_000)], 2: [("private_key", 0, 31)], 3: []}
    finder = StartFinder([(r.start or r.pattern, r.ignore_case) for r in RULES])
    assert finder.find(texts[1].encode(), finder.rows()) == [(0, 4)]


def test_empty_tables(docs):
    none = docs.limit(0)
    for result in (near_duplicate_groups(none), remove_repeated_passages(none), exact_duplicates(none), find_secrets(none), keep_identified(none.withColumn("lang", F.lit("x")))):
        assert result.count() == 0
    assert mix_sources(none.withColumn("source", F.lit("s")), word_count(F.col("text"))).count() == 0


def test_shingles_of_many_texts_take_little_memory():
    numbers = np.random.default_rng(1).integers(0, 100_000, (3000, 350))  # words made up for the test
    texts = pa.array([" ".join(map(str, row)) for row in numbers.tolist()])
    tracemalloc.start()
    owner, _ = shingle_sets(texts, 5)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert np.bincount(owner).tolist() == [346] * 3000
    assert peak < 10 * texts.nbytes
