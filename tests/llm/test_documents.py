"""Operators over texts, against plain versions that look at every row or pair."""

from __future__ import annotations

import math
import os
import random
import time
from collections import Counter, defaultdict
from itertools import groupby, product

import numpy as np
import pytest
import sentencepiece
import xxhash
from conftest import data_folder
from pyspark.sql import functions as F

from wardline.llm import line_spread, mixing, pieces, simhash, toxicity

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    """Rows of ``(doc_id, text, source)`` with the columns of the documents table."""
    return spark.createDataFrame([(i, t, "en", s, None if t is None else len(t)) for i, t, s in rows], DOCUMENT)


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(count)]


# --- near-duplicates by SimHash


def plain_fingerprint(text, n=4):
    tokens = [t for t in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").replace("\t", " ").replace("\n", " ").split(" ") if t]
    if not tokens:
        return 0
    shingles = [" ".join(tokens[i : i + n]) for i in range(max(1, len(tokens) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: dict[int, int], radius: int) -> dict[int, int]:
    group = {i: i for i in prints}
    for a in sorted(prints):
        for b in sorted(prints):
            if a < b and (prints[a] ^ prints[b]).bit_count() <= radius and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return group


def near_copies(rng: random.Random) -> list[tuple]:
    rows = []
    for base in range(12):
        text = words(rng, 150)
        for copy in range(5):
            changed = list(text)
            if copy > 1:
                changed[rng.randrange(150)] = "changed"
            rows.append((base * 10 + copy, " ".join(changed), "web"))
    return rows + [(900, None, None), (901, "", "web"), (902, " \t\n", "web"), (903, "One two", "a"), (904, "one\ttwo", "b"), (905, "Ünï ÀÉ x", "b")]


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    rows = near_copies(random.Random(5))
    found = {r.doc_id: r for r in simhash.near_duplicates(documents(spark, rows)).collect()}
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    assert {i: r.fingerprint for i, r in found.items()} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {i: r.component_id for i, r in found.items()} == plain_components(prints, simhash.RADIUS)
    assert found[902].component_id == 900 and found[904].component_id == 903


def test_small_tiles_lose_no_link(spark):
    rng = random.Random(8)
    prints = {0}
    for _ in range(60):
        x = rng.getrandbits(64)
        prints.update(x ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for _ in range(6))
    signed = {p: p - (1 << 64) if p >> 63 else p for p in prints}
    links = simhash.fingerprint_links(spark.createDataFrame([(s,) for s in signed.values()], "print long"), tile=5)
    group = {s: s for s in signed.values()}
    for x, y in links.collect():
        old, new = group[x], group[y]
        group = {s: new if g == old else g for s, g in group.items()}
    plain = plain_components({p: p for p in prints}, 4)
    pairs = [(a, b) for a in prints for b in prints if a < b]
    assert all((group[signed[a]] == group[signed[b]]) == (plain[a] == plain[b]) for a, b in pairs)


def test_one_document_of_each_group_stays(spark):
    rows = near_copies(random.Random(5))
    groups = plain_components({i: plain_fingerprint(t) for i, t, _ in rows}, simhash.RADIUS)
    repeated = documents(spark, rows + rows[:1] + [(None, "a row without an id", "web")])
    kept = simhash.without_near_duplicates(repeated)
    assert kept.columns == repeated.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([*set(groups.values()), None])


# --- mixing


def test_mix_reaches_targets(spark):
    rng = random.Random(2)
    rows = [(i, " ".join(words(rng, rng.randint(0, 40))), rng.choice(["a", "a", "a", "a", "b", "c", None])) for i in range(1500)]
    sized = documents(spark, rows).select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    found = mixing.mix(sized).collect()
    size, source = {i: len(t.split()) for i, t, _ in rows}, {i: s for i, _, s in rows}
    assert {r.doc_id: r.size for r in found} == size
    total, taken, targets = Counter(), Counter(), {}
    for r in found:
        assert 0 <= r.copies <= 2
        total[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.size * r.copies
        targets[source[r.doc_id]] = r.target
    # Fill up by weight until the budget is spent; full sources hand their share on.
    order = sorted(total, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    full, open_ = {}, set(order)
    while True:
        level = (1.5 * sum(total.values()) - sum(full.values())) / sum(weight[s] for s in open_)
        over = {s for s in open_ if level * weight[s] > 2 * total[s]}
        if not over:
            break
        full |= {s: 2.0 * total[s] for s in over}
        open_ -= over
    expected = full | {s: level * weight[s] for s in open_}
    assert targets == pytest.approx(expected)
    assert all(abs(taken[s] - expected[s]) <= 80 for s in order)
    assert sorted(map(tuple, found), key=str) == sorted(map(tuple, mixing.mix(sized.repartition(5)).collect()), key=str)


def test_mixed_documents_keep_their_columns(spark):
    docs = documents(spark, [(1, "a b", "x"), (2, None, None), (3, "", "x"), (4, "c d e", "y")])
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixing.mixed_documents(docs.limit(0)).count() == 0
    assert {tuple(r) for r in mixed.collect()} <= {tuple(r) for r in docs.collect()}


# --- SentencePiece


def test_token_ids_equal_the_library(spark):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL))
    rng = random.Random(1)
    signs = ["a", "the", "ing", " ", "  ", "\n", "\t", "▁", "é", "é", "ß", "中文", "🙂", " ", "　", "​", "<s>", "</s>", "<unk>", "<0x41>", "0", "ﬁ", "\x00", "\x01", "﻿", "Ж", "."]
    texts = [None, "", " ", "   ", "▁", "word", " word", "word ", "a" * 3000, "long text " * 3000]
    texts += ["".join(rng.choices(signs, k=rng.randint(1, 30))) for _ in range(1500)]
    rows = [(i, t, None) for i, t in enumerate(texts)]
    for r in pieces.encoded(documents(spark, rows)).collect():
        ids = model.encode(texts[r.doc_id] or "", add_eos=True)
        assert r.ids == ids, repr(texts[r.doc_id])
        assert r.decoded == model.decode(ids), repr(texts[r.doc_id])


def test_full_word_table_starts_anew():
    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL)
    small, large = pieces.MarkedWords(path, table_words=2), pieces.MarkedWords(path)
    texts = ["one two three four", "three five  six", "", "one"]
    assert [small.coded([t]) for t in texts] == [large.coded([t]) for t in texts]


# --- lines that many sites share


def test_widespread_lines_stay_in_their_first_place_only(spark):
    rng = random.Random(3)
    shared = {f"shared by {n}": n for n in range(1, 12)}
    rows = []
    for i in range(200):
        site = f"s{i % 14}" if i % 15 else None
        lines = [f"own line {i}", "", f"own line {i}"] + [t for t, n in shared.items() if i % 14 < n and i % 15]
        rng.shuffle(lines)
        rows.append((i, "\n".join(lines), site))
    rows += [(500, None, "s1"), (501, "", "s2"), (502, "  shared by 11 \nkept", "s3"), (503, "shared by 11", "s4")]
    sites, first = defaultdict(set), {}
    for i, text, site in sorted(rows):
        for pos, line in enumerate((text or "").split("\n")):
            sites[line.strip(" ")].add(site)
            first.setdefault(line.strip(" "), (i, pos))
    expected = {
        i: None if text is None else "\n".join(
            x for pos, x in enumerate(text.split("\n"))
            if not x.strip(" ") or len(sites[x.strip(" ")]) < line_spread.MIN_SITES or first[x.strip(" ")] == (i, pos)
        )
        for i, text, site in rows
    }
    docs = documents(spark, rows)
    assert {r.doc_id: r.text for r in line_spread.without_widespread_lines(docs).collect()} == expected
    kept = line_spread.deduplicated_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(expected) - {503}
    assert line_spread.deduplicated_documents(docs.limit(0)).count() == 0


def test_long_passages_inside_lines_stay_in_their_first_place_only(spark):
    rng = random.Random(6)
    sentences = [" ".join(words(rng, 20)) + "." for _ in range(3)]
    passage, short = " ".join(sentences), " ".join(words(rng, 20)) + "."
    long = " ".join(words(rng, 60)) + "."
    rows = [
        (1, f"Before one. {passage} After one.\nlast", "a"),
        (2, f"Before two. {passage} After two.\nlast", "b"),
        (3, "Top.\n" + "\n".join(sentences) + "\nEnd.", "b"),
        (4, f"Some words. {short} Others.", "a"),
        (5, f"More words. {short} Further ones.", "b"),
        (6, f"One. {long}", "c"),
        (7, f"{long} Two.", "d"),
    ]
    found = {r.doc_id: (r.text, r.removed_lines) for r in line_spread.without_widespread_lines(documents(spark, rows)).collect()}
    assert found == {i: (text, 0) for i, text, _ in rows} | {
        2: ("Before two. After two.\nlast", 0), 3: ("Top.\nEnd.", 3), 7: (" Two.", 0),
    }


# --- toxicity


def area_under_curve(pairs: list[tuple[float, int]]) -> float:
    toxic, clean = ([s for s, t in pairs if t == wanted] for wanted in (1, 0))
    return sum((a > b) + (a == b) / 2 for a in toxic for b in clean) / (len(toxic) * len(clean))


def test_held_out_toxic_documents_are_found(spark):
    folder = data_folder("sf0.01")
    found = {r.doc_id: r for r in toxicity.document_toxicity(spark, folder).collect()}
    assert len(found) == spark.read.parquet(f"{folder}/documents.parquet").count()
    labels = [(found[r.doc_id], r.toxic) for r in spark.read.parquet(f"{folder}/labels.parquet").collect()]
    held_out = [(r.score, toxic) for r, toxic in labels if r.held_out]
    assert area_under_curve(held_out) > 0.95
    assert sum((s >= 0.5) == toxic for s, toxic in held_out) / len(held_out) > 0.95


@pytest.fixture(scope="module")
def disguised(spark):
    """Made-up texts: those with the invented insult "zorgblat" are labelled toxic."""
    rng = random.Random(4)
    usual = words(rng, 200)
    rows = []
    for i in range(400):
        text = rng.choices(usual, k=30)
        if i % 4 == 0:
            text[rng.randrange(30)] = "zorgblat"
        rows.append((i, " ".join(text), None))
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    return rows, labels


def test_disguised_words_are_restored(spark, disguised):
    rows, labels = disguised
    hidden = ["z0rgbl4t", "z o r g b l a t", "zoooorgblat", "ZORGBL@T!!!", "*zorgblat*"]
    odd = [(1000 + i, f"some words {h} more words", None) for i, h in enumerate(hidden)] + [(2000, None, None), (2001, "", None), (2002, "z" * 50_000, None)]
    found = {r.doc_id: r.score for r in toxicity.toxicity(documents(spark, rows + odd), labels).collect()}
    assert all(found[1000 + i] >= 0.5 for i in range(len(hidden))), found
    assert all(found[i] < 0.5 for i in (2000, 2001, 2002))
    kept = toxicity.without_toxic(documents(spark, rows + odd), labels)
    assert {r.doc_id for r in kept.collect()} == {i for i, _, _ in rows if i % 4} | {2000, 2001, 2002}


def test_spaces_and_doubled_letters_may_be_disguise(spark, disguised):
    rows, labels = disguised
    plain = rows[1][1].split()[0]
    # Made up for the test: ways to hide the invented insult.
    hidden = ["a z o r g b l a t", "zor gblat", "zorgbl at", "zzorgblat", "zorggblatt", "z0r gbl4t", "z o r g b l a t " + plain]
    odd = [(1000 + i, f"{plain} {h} {plain}", None) for i, h in enumerate(hidden)]
    found = {r.doc_id: r.score for r in toxicity.toxicity(documents(spark, rows + odd), labels).collect()}
    assert all(found[1000 + i] >= 0.5 for i in range(len(hidden))), found
    assert all(found[i] < 0.5 for i, _, _ in rows if i % 4)


def test_decoding_equals_trying_every_reading():
    rng = random.Random(7)
    restorer = toxicity.Restorer(np.log(np.random.default_rng(7).dirichlet(np.ones(64), (64, 64))).astype(np.float32))
    for _ in range(200):
        word = "".join(rng.choices("abl1$0", k=rng.randint(1, 6)))
        runs = [restorer._readings(run[0], len(list(run[1]))) for run in groupby(word)]
        scores = Counter()
        for path in product(*runs):
            letters, symbols = "".join(x for x, _ in path), [0, 0, *[toxicity._symbol(x) for part, _ in path for x in part], 0]
            score = sum(c for _, c in path) + sum(restorer.model[a][b][c] for a, b, c in zip(symbols, symbols[1:], symbols[2:]))
            scores[letters] = max(score, scores.get(letters, -math.inf))
            assert restorer.cost(word, letters) >= sum(c for _, c in path)
        assert restorer.decode(word)[0] == pytest.approx(max(scores.values()), abs=1e-3)


def test_long_words_and_long_runs_of_letters_take_little_time():
    model = toxicity.Restorer(np.zeros((64, 64, 64), np.float32))
    reader = toxicity._StemReader(model, {"zorg", "bla."}, {"zorg": -1.0})
    started = time.monotonic()
    found = reader.stems_in("z" * 1_000_000 + " z" * 200_000 + " o r g" + " b l" * 100_000 + " x")  # made up for the test
    assert "zorg" in found and time.monotonic() - started < 20


def test_without_labels_or_documents_nothing_is_toxic(spark, disguised):
    rows, labels = disguised
    docs = documents(spark, rows[:5])
    assert all(r.score <= 0.5 for r in toxicity.toxicity(docs, labels.limit(0)).collect())
    assert toxicity.toxicity(docs.limit(0), labels).count() == 0
