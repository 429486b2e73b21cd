"""License scan, whitening and prefix trees against brute force. All texts, vectors and turns are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import defaultdict

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fieldops.llm import license_scan, prefix_tree, tree_sums, whitening
from fieldops.llm.license_rules import ANCHORS, Rule, license_rules

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl", "so so": "so"}
TEXTS = [
    None, "", " \n", "...", "MIT License", "mit-LICENSE; mit License", "submit license", "MİT license", "so so so so",
    "Licensed under the Apache License, Version 2.0.", "GNU Lesser General Public License v3",
    "This work is licensed under the GNU General Public License, version 3. All rights reserved.",
    "SPDX-License-Identifier: MIT", "CC BY-NC-SA 4.0 or CC BY 4.0", "Apache License " * 300, "word " * 30_000 + "MIT License",
    "King's MIT License \U0001F600 café license",
]


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_scan(text, rules):
    """Every rule tried on the text; then each detection compared with every other."""
    words = " " + "".join(w + " " for w in plain_words(text))
    spans = []
    for k, rule in enumerate(rules):
        for m in re.finditer(f"(?<= )(?:{rule.regex})(?= )", words):
            first = words[:m.start()].count(" ") - 1
            spans.append((first, first + m[0].count(" ") + 1, rule.priority, -k, rule.label))
    return sorted({(s[4], *s[:2]) for s in spans if not any(
        o != s and o[0] <= s[0] and o[1] >= s[1] and o[2] >= s[2] and (o[:3] != s[:3] or o[3] > s[3]) for o in spans)})


def test_licenses_as_by_brute_force(spark):
    docs = spark.createDataFrame([(k if k else None, t, "own", "own") for k, t in enumerate(TEXTS + TEXTS[4:6])],
                                 "doc_id long, text string, words string, licenses string")
    rows = license_scan.scan_licenses(docs, PHRASES).collect()
    assert len(rows) == len(TEXTS) + 2
    rules = license_rules()
    for r in rows:
        text = (TEXTS + TEXTS[4:6])[r.doc_id or 0]
        words = plain_words(text)
        places = sorted((label, i, i + len(p)) for phrase, label in PHRASES.items() for p in [phrase.split()]
                        for i in range(len(words)) if words[i:i + len(p)] == p)
        assert r.n_words == len(words)
        assert sorted((s.label, s.first_word, s.end_word) for s in r.phrases) == places
        assert sorted({(s.label, s.first_word, s.end_word) for s in r.licenses}) == plain_scan(text, rules)
    assert license_scan.scan_licenses(docs.limit(0), PHRASES).count() == 0


def test_a_wider_or_stronger_rule_wins(spark):
    rules = [Rule("inner", 1, 0.5, "licen", "b license"), Rule("outer", 1, 0.5, "licen", "a b license"),
             Rule("strong", 2, 0.5, "licen", "license"), Rule("equal", 1, 0.5, "licen", "a b license")]
    docs = spark.createDataFrame([(1, "a b license c b license")], "doc_id long, text string")
    found = license_scan.scan_licenses(docs, {}, rules).first().licenses
    assert [(s.label, s.first_word) for s in found] == [("outer", 0), ("strong", 2), ("inner", 4), ("strong", 5)]


def test_every_rule_can_be_reached():
    rules, missed = license_rules(), set()
    assert len(rules) > 200
    for rule in rules:
        assert any(a in rule.keyword for a in ANCHORS), rule

        @settings(max_examples=5, database=None, deadline=None, suppress_health_check=list(HealthCheck))
        @given(st.from_regex(re.compile(rule.regex.replace(r"\S", "[a-z]"), re.ASCII), fullmatch=True))
        def try_texts(text):
            if rule.keyword not in text:
                missed.add((rule.keyword, text))

        try_texts()
    assert not missed


def whitened_rows(spark, rows):
    found, model = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>, whitened string"))
    return {r.vec_id: r for r in found.collect()}, model


def test_whitening_as_by_dense_eigenvectors(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 40)) * np.linspace(3, 0.5, 40) + 1
    rows = [(k, v.tolist(), "own") for k, v in enumerate([*x, *x[:30]])]
    rows += [(900, None, None), (901, [math.nan] * 40, None), (902, [None] * 40, None), (903, [1.0], None), (904, [], None), (905, [1e300] * 40, None)]
    found, model = whitened_rows(spark, rows)
    assert sorted(found) == list(range(330))
    grid = np.floor(64 * np.array([r[1] for r in rows[:330]])).astype(int) + 1_000_000
    fit = np.unique(grid, axis=0)
    apart = fit - fit.mean(0)
    size, turn = np.linalg.eigh(apart.T @ apart / len(fit))
    expected = (grid - fit.mean(0)) @ turn[:, :-17:-1] / np.sqrt(size[:-17:-1])
    got = np.array([found[k].whitened for k in range(330)])
    assert np.allclose(np.abs(got), np.abs(expected), atol=1e-8)
    assert np.allclose(model.explained, size[:-17:-1] / size.sum()) and model.identity_error < 1e-9
    assert [int(found[k].deviation) for k in range(330)] == [sum(int(a) ** 2 for a in len(fit) * row - fit.sum(0)) for row in grid]


def test_whitening_finds_equal_deviations_in_many_dimensions(spark):
    """More dimensions than a block spans, and 20 directions that share the largest deviation."""
    x = np.vstack([np.eye(90)[:20] * 8, np.eye(90)[:20] * -8, np.random.default_rng(4).normal(size=(400, 90)) / 16])
    found, model = whitened_rows(spark, [(k, v.tolist(), None) for k, v in enumerate(x)])
    fit = np.unique(np.floor(64 * x), axis=0)
    assert np.allclose(model.deviations**2, np.linalg.eigvalsh(np.cov(fit.T, bias=True))[:-17:-1], rtol=1e-9)
    assert np.allclose(model.components.T @ model.components, np.eye(16), atol=1e-12)
    assert len(found) == 440


def test_whitening_without_deviation(spark):
    found, model = whitened_rows(spark, [(1, [1.0, 2.0], None), (2, [1.0, 2.0], None)])
    assert [(r.whitened, int(r.deviation)) for r in found.values()] == [([], 0)] * 2 and model.n == 1
    found, model = whitened_rows(spark, [(1, [1.0, 2.0], None), (2, [1.0, 3.0], None)])
    assert sorted(round(r.whitened[0] ** 2, 9) for r in found.values()) == [1, 1] and model.explained.tolist() == [1.0]
    assert whitened_rows(spark, [(1, None, None)]) == ({}, None)


def test_subtree_sums_of_random_forests(spark):
    r = random.Random(7)
    chain = [(k, k - 1) for k in range(1, 90)] + [(0, None)]
    bushes = [(1000, None)] + [(1000 + k, 1000 + r.randrange(max(0, k - 4), k)) for k in range(1, 300)]
    star = [(2000, None)] + [(2000 + k, 2000) for k in range(1, 100)]
    rows = [(a, a % 7, b, None if b is None else b % 7, r.randint(0, 9)) for a, b in chain + bushes + star]
    total = {row[0]: row[4] for row in rows}
    for a, _, b, _, _ in sorted(rows, reverse=True):  # children have greater numbers than their parents
        if b is not None:
            total[b] += total[a]
    nodes = spark.createDataFrame(rows, "node_1 long, node_2 long, up_1 long, up_2 long, amount long")
    found = tree_sums.subtree_sums(nodes, ["amount"]).collect()
    assert {x.node_1: x.amount for x in found} == total and len(found) == len(rows)
    assert tree_sums.subtree_sums(nodes.limit(0), ["amount"]).count() == 0


def plain_tree(rows, ids):
    sequences = defaultdict(list)
    for conv, turn, role, text in rows:
        sequences[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends, kids = defaultdict(list), defaultdict(list), defaultdict(int)
    for conv in sorted(ids):
        turns = tuple(t[2:] for t in sorted(sequences[conv]))
        ends[turns].append(conv)
        for d in range(len(turns) + 1):
            members[turns[:d]].append(conv)
    for key in members:
        if key:
            kids[key[:-1]] += 1
    saved = {key: (len(m) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", key[-1][1])) if key else 0 for key, m in members.items()}
    below = lambda key: [k for k in members if k[:len(key)] == key]
    return sorted((m[0], len(key), members[key[:-1]][0] if key else -1, len(m), kids[key], sum(not kids[k] for k in below(key)),
                   sum(saved[k] for k in below(key)), hashlib.sha256(",".join(map(str, ends[key])).encode()).hexdigest())
                  for key, m in members.items())


def test_prefix_tree_as_by_brute_force(spark, monkeypatch):
    monkeypatch.setattr(prefix_tree, "_BLOCK", 4)
    r = random.Random(11)
    rows = [(c, t, r.choice(["user", "user", None]), r.choice(["hi", "hi there", "", None, "a b\tc"]))
            for c in range(60) for t in range(r.randint(0, 5))]
    rows += [(100, None, "user", "hi"), (100, 0, "user", "b"), (100, 0, "user", "a"), (100, 0, "user", "a"), (101, None, None, None)]
    rows += [(c, t, "user", f"turn {t}") for c in (200, 201, 202) for t in range(30 + c % 2)]
    turns = prefix_tree.number_turns(spark.createDataFrame([(*x, "own") for x in rows], "conv_id long, turn long, role string, text string, depth string"))
    ids = {*range(60), *(x[0] for x in rows)}
    convs = spark.createDataFrame([(i,) for i in ids], "conv_id long")
    found = prefix_tree.build_tree(turns, convs).fillna(-1).collect()
    assert sorted(map(tuple, found)) == plain_tree(rows, ids)
    assert prefix_tree.build_tree(turns.limit(0), convs.limit(0)).count() == 0
