"""Filter audit, document fingerprints and ranked search, against plain versions over made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from wardline.llm import filter_audit, imatch, ranked_search
from wardline.llm.terms import split_terms

DOCUMENT = "doc_id long, text string, source string, failed string, n long, run int"


def documents(spark, rows):
    """``(doc_id, text, source)`` with further columns whose names the operators use inside."""
    return spark.createDataFrame([(*row, "x", 7, 1) for row in rows], DOCUMENT)


def made_up_texts(rng: random.Random, count: int) -> list[str | None]:
    words = ["".join(rng.choices("abcdeABé", k=rng.randint(1, 6))) for _ in range(300)]
    texts: list[str | None] = [" ".join(rng.choices(words[: rng.choice([20, 300])], k=rng.randint(1, 120))) for _ in range(count)]
    texts += rng.choices(texts, k=count // 3) + [t + " #tag" for t in texts[:5]]
    return texts + [None, "", "", " \t\n", "$", "ONE", "x" * 30_000, "中文 中文"]


# --- filters in every order


def test_filter_steps_equal_running_every_order(spark):
    rng = random.Random(1)
    texts = made_up_texts(rng, 60)
    rows = [(i, t, rng.choice(["a", "a", "b", None, ""])) for i, t in enumerate(texts)]
    labels = {i: (rng.randint(0, 1), rng.choice([0, 1, None])) for i in rng.sample(range(len(rows)), 40)}
    seen, failing = set(), {}
    for i, text, source in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failing[i] = source or "", {
            name for name, fails in {
                "A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words),
                "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "D": bool(re.search(r"[#$%&*|]", text)), "E": text in seen,
            }.items() if fails
        }
        seen.add(text)
    expected, total = {}, Counter()
    for part in {p for p, _ in failing.values()}:
        own = {i: fails for i, (p, fails) in failing.items() if p == part}
        for order in map("".join, permutations("ABCDE")):
            left, gone = set(own), set()
            for step, name in enumerate(order, start=1):
                removed = {i for i in left if name in own[i]}
                redundant = sum(name in own[i] for i in gone)
                left, gone = left - removed, gone | removed
                total[part, name] += len(removed)
                expected[part, order, step] = (
                    len(left), len(removed), redundant, sum(fails == {name} for fails in own.values()),
                    *[sum(labels.get(i, (0, 0))[k] == 1 for i in removed) for k in (0, 1)],
                )
    known = spark.createDataFrame([(i, *v) for i, v in labels.items()] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    docs = documents(spark, rows)
    found = filter_audit.filter_steps(filter_audit.failed_filters(docs, known), "ABCDE", ("good", "toxic")).collect()
    assert len(found) == len(expected)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in found} == {k: v + (total[k[0], k[1][k[2] - 1]],) for k, v in expected.items()}
    empty = filter_audit.failed_filters(docs.limit(0), known)
    assert filter_audit.filter_steps(empty, "ABCDE", ("good", "toxic")).count() == 0


def test_every_order_uses_one_edge_per_step():
    edges = filter_audit.lattice_edges(4)
    assert all(sum(k for s, _, k in edges if s.bit_count() == step) == math.factorial(4) for step in range(4))


# --- fingerprints


def test_fingerprints_survive_edits_and_tell_texts_apart(spark):
    rng = random.Random(2)
    vocabulary = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(3000)]
    rows = [(i * 7, " ".join(rng.choices(vocabulary, k=rng.randint(60, 400))), "s") for i in range(300)]
    rows += [(9000, None, "s"), (9001, "", "s"), (9002, "!!!", "s"), (9003, "two words", "s"), (9004, rows[0][1], "s"), (9005, "z " * 40_000, "s")]
    docs = documents(spark, rows)
    found = {r.doc_id: r for r in imatch.edit_robustness(docs).collect()}
    assert len(found) == len(rows)
    for (i, text, _), (_, following, _) in zip(rows, rows[1:] + rows[:1]):
        text, following = text or "", following or ""
        quarter = len(text) // 4
        changed = text[: len(text) - quarter] + following[:quarter]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), hashlib.sha256(changed.encode()).hexdigest())
        assert 0 <= found[i].near_next <= 1 and 0 <= found[i].near_edited <= 1
    usual = [found[i] for i, _, _ in rows[:300]]
    assert sum(r.near_edited for r in usual) / 300 > 0.4
    assert sum(r.near_next for r in usual) / 300 < 0.1
    prints = {r.doc_id: r.fingerprint for r in imatch.fingerprints(docs).collect()}
    assert prints == {i: r.fingerprint for i, r in found.items()}
    assert prints[0] == prints[9004] and prints[9000] == prints[9001] != prints[9002]
    assert imatch.edit_robustness(docs.limit(0)).count() == 0
    assert imatch.edit_robustness(docs.where("doc_id = 7")).first().near_next == 1.0


def test_lexicon_holds_the_terms_of_the_band(spark):
    rows = [(i, f"all half{i % 2} tenth{i % 10} own{i}", None) for i in range(100)]
    held = set(imatch.lexicon(documents(spark, rows), rare=0.05, common=0.3).tolist())
    assert held == set(imatch._hashes({b"tenth%d" % i for i in range(10)}).tolist())


def test_large_texts_are_drawn_in_blocks(monkeypatch):
    text = b" ".join(b"term%d" % i for i in range(500))
    whole = imatch.fingerprint(text, imatch._hashes(set()))
    monkeypatch.setattr(imatch, "_BLOCK", 7)
    assert imatch.fingerprint(text, imatch._hashes(set())) == whole


# --- ranked search


def plain_search(texts: dict, queries: dict, k: int = 10) -> set[tuple]:
    def terms(text):
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower))

    docs = {i: t for i, text in texts.items() if (t := terms(text))}
    total = sum(t.total() for t in docs.values())
    holding = Counter(term for t in docs.values() for term in t)
    found = set()
    for item, text in queries.items():
        scores = []
        for i, t in docs.items():
            m = 25 + 75 * t.total() * len(docs) // total
            score = sum(
                n * math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * holding[x] + 1))) * (10**9 * t[x] // (1000 * t[x] + 8 * m))
                for x, n in terms(text).items() if x in t
            )
            scores += [(-score, i)] * (score > 0)
        found |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], start=1)}
    return found


def test_search_equals_scoring_every_document(spark, monkeypatch):
    rng = random.Random(3)
    texts = dict(enumerate(made_up_texts(rng, 150)))
    items = {i: " ".join((texts[i] or "").split()[: rng.randint(1, 40)]) for i in range(30)} | {90: "nowhere", 91: "", 93: "ONE one One"}
    items |= {94: items[3], 95: f"{items[4]} {items[5]}"}
    queries = spark.createDataFrame([*items.items(), (92, None), (3, items[3])], "item_id long, text string")
    docs = documents(spark, [(i, t, None) for i, t in texts.items()])
    expected = plain_search(texts, items)
    assert {tuple(r) for r in ranked_search.search(docs, queries).collect()} == expected
    monkeypatch.setattr(ranked_search, "BLOCK_QUERIES", 9)
    monkeypatch.setattr(ranked_search, "LONG_QUERY", 20)
    assert {tuple(r) for r in ranked_search.search(docs.repartition(3), queries).collect()} == expected
    assert ranked_search.search(docs.limit(0), queries).count() == 0
    assert ranked_search.search(docs, queries.limit(0)).count() == 0


def test_shared_sums_add_up_to_the_queries():
    rng = random.Random(4)
    queries = [set(rng.sample("abcdefghijklmnop", rng.randint(0, 12))) for _ in range(40)]
    pairs, parts = ranked_search.shared_sums(queries)

    def leaves(part) -> list[str]:
        return [part] if isinstance(part, str) else [x for p in pairs[part] for x in leaves(p)]

    assert [sorted(x for p in own for x in leaves(p)) for own in parts] == [sorted(q) for q in queries]
    assert sum(map(len, parts)) + len(pairs) < sum(map(len, queries))


def test_terms_are_split_at_ascii_signs_only():
    assert split_terms("A-b c_d É4\x1fé–x".encode()) == [b"a", b"b", b"c", b"d", "É4".encode(), "é–x".encode()]
    assert split_terms(None) == []
