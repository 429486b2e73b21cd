"""Text operators against brute force, exact round trips and odd rows. All texts are made up."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fieldops.llm import candidates, graph, line_dedup, mixing, packing, set_join, token_files
from fieldops.llm.encoding import WordEncoder
from fieldops.session import new_run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string"
RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choice("abcdefghijklmnop") for _ in range(RANDOM.randint(2, 9))) for _ in range(400)]


def prose(n, seed):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(n))


ODD = [None, "", "   ", "\n\n", "One", "one", "tab\tand  spaces \n end.", "é́ ß İ 中文 字", "<|endoftext|> x", "a" * 3000, prose(4000, 1)]


def table(spark, texts, ids=None, sources=None):
    """Rows with an extra column whose name the operators use themselves."""
    rows = [(i if ids is None else ids[i], t, None, sources[i] if sources else None, None, "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def vocabularies():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return [os.path.join(folder, n) for n in ("word_bpe_49k.json", "byte_bpe_50k.json")]


def expected_ids(path, texts, end):
    found = Tokenizer.from_file(path).encode_batch([t or "" for t in texts], add_special_tokens=False)
    return [np.array([*e.ids, end], "<u4").tobytes() for e in found]


def test_words_have_the_ids_of_their_text(vocabularies):
    alphabet = list("ab'st \n\t\r  \x1c\x0b\x85Éé́.1!中Σ ")
    texts = ODD[1:] + ["".join(RANDOM.choice(alphabet) for _ in range(RANDOM.randint(1, 30))) for _ in range(3000)]
    for path in vocabularies:
        encoder = WordEncoder(path, kept_words=500)
        assert [encoder.encode(t) for t in texts] == [x[:-4] for x in expected_ids(path, texts, 0)]


def test_token_files_give_back_every_id(spark, vocabularies):
    texts = ODD + [prose(300, k) for k in range(80)]
    ids = [k * 7 % 97 for k in range(len(texts))]
    path = new_run_dir(spark, "token-files-test")
    token_files.write_token_files(table(spark, texts, ids).repartition(3), path, vocabularies[0], 2)
    found = {r.doc_id: r for r in token_files.read_token_files(spark, path).collect()}
    start = 0
    for doc_id, own in sorted(zip(ids, expected_ids(vocabularies[0], texts, 2))):
        assert (found[doc_id].start, found[doc_id].n_tokens, bytes(found[doc_id].ids)) == (start, len(own) // 4, own)
        start += len(own) // 4


def test_token_files_of_an_empty_table(spark, vocabularies):
    path = new_run_dir(spark, "token-files-test")
    token_files.write_token_files(table(spark, []), path, vocabularies[0], 2)
    assert token_files.read_token_files(spark, path).count() == 0


def test_packing_places_every_id_once(spark, vocabularies):
    texts = ODD + [prose(n, n) + "." for n in range(1, 900, 9)] + ["twice", "twice"]
    rows = packing.pack(table(spark, texts).coalesce(2), vocabularies[1], 0).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
    for doc_id, own in enumerate(expected_ids(vocabularies[1], texts, 0)):
        pieces = sorted(documents[doc_id], key=lambda r: r.start)
        assert b"".join(bytes(p.ids) for p in pieces) == own
        assert all(p.doc_tokens == len(own) // 4 and p.ids_crc32 == zlib.crc32(bytes(p.ids)) for p in pieces)
    lengths = []
    for pieces in sequences.values():
        at = 0
        for p in sorted(pieces, key=lambda r: r.offset):
            assert p.offset == at
            at += p.length
        lengths.append(at)
    assert max(lengths) <= 1024
    padding = sum(1024 - n for n in lengths if n & (n - 1))
    assert padding < 0.02 * sum(lengths)
    assert packing.pack(table(spark, []), vocabularies[1], 0).count() == 0


def test_every_sentence_and_document_end_is_a_place_to_cut():
    r = random.Random(4)
    for _ in range(100):
        ids = np.array([r.random() < r.choice([0.02, 0.4]) for _ in range(r.randint(1, 300))], dtype="i8")
        doc_ends = np.array(sorted({ids.size, *[r.randint(1, ids.size) for _ in range(3)]}))
        places, penalties = packing.cut_places(ids, doc_ends, np.array([False, True]), 50)
        cost = dict(zip(places.tolist(), penalties.tolist()))
        sentences = {i + 1 for i, ends in enumerate(ids) if ends}
        assert all(cost[p] == 0 for p in doc_ends)
        assert all(cost[p] == packing.SENTENCE_PENALTY for p in sentences - set(doc_ends.tolist()))
        assert places[0] == 0 and places[-1] == ids.size
        assert np.diff(places).max(initial=0) <= 50
        natural = sorted({0, *sentences, *doc_ends.tolist()})
        for a, b in zip(natural, natural[1:]):  # none within a sentence that is short enough
            assert b - a > packing.INNER_SPACING or not any(a < p < b for p in cost)


def test_cuts_cost_least():
    r = random.Random(2)
    for _ in range(200):
        cuts = np.array(sorted({0, *[r.randint(1, 60) for _ in range(12)], *range(8, 60, 8)}))
        pay = np.array([r.randint(0, 6) for _ in cuts])
        cost = {0: 0}
        for j in range(1, len(cuts)):
            cost[j] = min(cost[i] + 10 - (cuts[j] - cuts[i]) for i in range(j) if cuts[j] - cuts[i] <= 10) + pay[j]
        ends = packing.choose_cuts(cuts, pay, 10)
        got = sum(10 - (b - a) + pay[list(cuts).index(b)] for a, b in zip([0, *ends], ends))
        assert got == cost[len(cuts) - 1] and ends[-1] == cuts[-1]


def test_sources_reach_their_weights(spark):
    sources = ["a"] * 3000 + ["b"] * 500 + [None] * 100
    docs = table(spark, ["0123456789"] * len(sources), sources=sources)
    mixed = mixing.mix_sources(docs, {"a": 1.0, "b": 1.0})
    assert mixed.columns == docs.columns
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert set(counts) == {"a", "b"} and all(abs(n - 1800) < 180 for n in counts.values())
    assert sorted(mixed.collect(), key=str) == sorted(mixing.mix_sources(docs, {"a": 1.0, "b": 1.0}).collect(), key=str)
    assert mixing.mix_sources(table(spark, [])).count() == 0
    assert mixing.mix_sources(table(spark, ODD)).columns == docs.columns


def test_small_sources_reach_their_weights(spark):
    sources = ["a"] * 9900 + ["b"] * 100
    docs = table(spark, ["0123456789"] * len(sources), sources=sources)
    counts = {r.source: r["count"] for r in mixing.mix_sources(docs, {"a": 0.5, "b": 0.5}).groupBy("source").count().collect()}
    assert all(abs(counts[s] - 5000) < 400 for s in "ab")
    limited = {r.source: r["count"] for r in mixing.mix_sources(docs, {"a": 0.5, "b": 0.5}, most=8).groupBy("source").count().collect()}
    assert all(abs(limited[s] - 800) < 150 for s in "ab")


def test_columns_named_like_results_do_no_harm(spark):
    docs = table(spark, ["a line\nb", "a line"], sources=["s", "s"]).selectExpr("*", "'own' as rate", "7 as n_lines", "8 as n_removed", "9 as score")
    assert {r.rate for r in mixing.mix_sources(docs, seed=3).collect()} <= {"own"}
    assert sorted((r.n_lines, r.n_removed) for r in line_dedup.dedup_lines(docs).collect()) == [(1, 1), (2, 0)]
    assert corpus_pipeline.remove_repeated_lines(spark, docs, "").columns == docs.columns


def test_poisson_quantile(spark):
    rows = spark.range(20_000).select(mixing.poisson_quantile(mixing.uniform("id"), spark_lit(2.5), 8.0).alias("k"))
    mean, variance = rows.selectExpr("avg(k)", "var_pop(k)").first()
    assert abs(mean - 2.5) < 0.06 and abs(variance - 2.5) < 0.12


def spark_lit(x):
    from pyspark.sql import functions as F

    return F.lit(x)


def test_similar_lines_stay_once(spark):
    line = prose(40, 3)
    near = line.replace(line.split()[20], "changed", 1)
    texts = [f"{line}\nfirst", f"second\n\n{near}", None, "", f"  {line.upper()}\nthird", line, "first"]
    found = {r.doc_id: r for r in line_dedup.dedup_lines(table(spark, texts)).collect()}
    assert [found[k].text for k in range(len(texts))] == [texts[0], "second\n", None, "", "third", "", ""]
    assert [found[k].n_removed for k in range(len(texts))] == [0, 1, 0, 0, 1, 1, 1]
    assert found[1].n_lines == 2 and found[0].node == "own"
    assert line_dedup.dedup_lines(table(spark, [])).count() == 0


def test_one_of_equal_rows_keeps_its_lines(spark):
    texts = ["own\n\nline", "own\n\nline", "own\n\nline", None, None, "other", "line\nnew", "null id", "null id"]
    docs = table(spark, texts, ids=[4, 4, 4, 5, 5, 6, 7, None, None])
    found = sorted((str(r.doc_id), r.text, r.n_lines, r.n_removed) for r in line_dedup.dedup_lines(docs).where("text is not null").collect())
    assert found == [("4", "", 2, 2), ("4", "", 2, 2), ("4", "own\n\nline", 2, 0), ("6", "other", 1, 0), ("7", "new", 2, 1),
                     ("None", "", 1, 1), ("None", "null id", 1, 0)]
    assert line_dedup.dedup_lines(docs).where("text is null and n_lines = 0 and n_removed = 0").count() == 2


def test_repeated_rows_and_null_ids_keep_the_same_lines(spark):
    docs = table(spark, ["same line", "same line", "same line"], ids=[4, 4, None])
    assert sorted((str(r.doc_id), r.text) for r in line_dedup.dedup_lines(docs).collect()) == [("4", ""), ("4", ""), ("None", "same line")]


def test_rows_of_one_id_lose_their_own_repeats_only(spark):
    for doc_id in (None, 7):
        docs = table(spark, ["x\ny\nz", "p\nx\nq"], ids=[doc_id, doc_id])
        found = [r.text.split("\n") for r in line_dedup.dedup_lines(docs).collect()]
        assert sorted(line for text in found for line in text) == ["p", "q", "x", "y", "z"]
    same_place = table(spark, ["x\ny", "x\nz"], ids=[None, None])
    assert sorted("\n".join(r.text for r in line_dedup.dedup_lines(same_place).collect()).split("\n")) == ["x", "y", "z"]


def shingles_of(line):
    return {line[i:i + 8] for i in range(max(len(line) - 7, 1))}


def share_of_similar_in_a_bucket(spark, pairs):
    """Of the pairs of lines that are similar by brute force, those that the buckets bring together."""
    similar = []
    for a, b in pairs:
        x, y = shingles_of(a), shingles_of(b)
        if a != b and 100 * len(x & y) >= 80 * len(x | y):
            similar.append((a, b))
    assert len(similar) > 300
    docs = table(spark, [line for pair in similar for line in pair])
    keys = {r.doc_id: r.key for r in line_dedup.lines(docs).select("doc_id", "key").collect()}
    buckets = defaultdict(set)
    for r in line_dedup._buckets(docs).collect():
        buckets[r.node].add(r.bucket)
    return sum(bool(buckets[keys[2 * k]] & buckets[keys[2 * k + 1]]) for k in range(len(similar))) / len(similar)


def test_similar_lines_without_spaces_share_a_bucket(spark):
    r = random.Random(8)
    pairs = []
    for _ in range(600):
        line = "".join(chr(r.randrange(0x4E00, 0x9F00)) for _ in range(100))
        at = r.randrange(10)
        pairs.append((line, line[:at] + line[at + 1:]))
    assert share_of_similar_in_a_bucket(spark, pairs) > 0.99


def test_similar_short_lines_share_a_bucket(spark):
    r = random.Random(9)
    pairs = []
    for _ in range(6000):
        words = [r.choice(WORDS) for _ in range(r.randint(5, 20))]
        at = r.randrange(len(words))
        other = words[at][:-1] if r.random() < 0.5 else r.choice(WORDS)
        pairs.append((" ".join(words), " ".join([*words[:at], other, *words[at + 1:]])))
    assert share_of_similar_in_a_bucket(spark, pairs) > 0.995


def test_lines_between_the_ends_of_a_bucket_are_compared(spark):
    """Lines of one template, where many pairs are similar and many aren't, group as by brute force."""
    r = random.Random(11)
    template = prose(30, 12).split()
    texts = []
    for _ in range(60):
        own = list(template)
        for at in r.sample(range(30), 4):
            own[at] = r.choice(WORDS)
        texts += [" ".join(own), " ".join([*own[:-1], r.choice(WORDS)])]
    sets, root = [shingles_of(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        before = list(root)
        for i, x in enumerate(sets):
            for j in range(i):
                if root[i] != root[j] and 100 * len(x & sets[j]) >= 80 * len(x | sets[j]):
                    root[i] = root[j] = min(root[i], root[j])
        if root == before:
            break
    found = [r.doc_id for r in line_dedup.dedup_lines(table(spark, texts)).where("n_removed = 0").collect()]
    assert sorted(found) == sorted(set(root))


def test_every_pair_of_a_bucket_is_compared(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_buckets", lambda docs: line_dedup.lines(docs).selectExpr("1L as bucket", "key as node"))
    texts = [text for k in range(30, 36) for text in (prose(30, k), prose(30, k) + " end")]
    found = line_dedup.dedup_lines(table(spark, texts)).collect()
    assert sorted(r.doc_id for r in found if r.n_removed) == [1, 3, 5, 7, 9, 11]


def test_no_hubs_are_sought_for_few_pairs(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "_buckets", lambda docs: line_dedup.lines(docs).selectExpr("1L as bucket", "key as node"))
    monkeypatch.setattr(candidates, "_with_hubs", lambda members: pytest.fail("a round of hubs for a dozen lines"))
    texts = [text for k in range(30, 36) for text in (prose(30, k), prose(30, k) + " end")]
    found = line_dedup.dedup_lines(table(spark, texts)).collect()
    assert sorted(r.doc_id for r in found if r.n_removed) == [1, 3, 5, 7, 9, 11]


def test_variants_are_compared_with_the_text_they_come_from(spark):
    """Only node 100 links with the others, and only it is in every bucket: each node is compared once."""
    members = spark.createDataFrame([(b, n) for b in range(20) for n in range(200) if n == 100 or n % 20 != b], "bucket long, node long")
    compared = []

    def verify(pairs):
        compared.append(pairs.count())
        return pairs.where("a = 100 or b = 100")

    found = candidates.linked_classes(members.repartition("bucket"), lambda nodes: nodes.selectExpr("node", "1 as size", "node as p0", "node as p1"),
                                      lambda a, b: spark_lit(True), verify, new_run_dir(spark, "variants-test"))
    assert {(r.node, r.component) for r in found.collect()} == {(n, 0) for n in range(200)}
    assert sum(compared) == 199


def jaccard_classes(texts, words, percent):
    sets, root = [], list(range(len(texts)))
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append({tuple(w[i:i + words]) for i in range(max(len(w) - words + 1, 1))} if w else set())

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                x, y = find(i), find(j)
                root[max(x, y)] = min(x, y)
    return [(i, len(s), find(i)) for i, s in enumerate(sets)]


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80)])
def test_similar_texts_join_as_by_brute_force(spark, words, percent):
    texts = list(ODD)
    for k in range(60):
        base = prose(RANDOM.choice([2, 11, 12, 13, 25, 60, 300]), k).split()
        texts.append(" ".join(base))
        for _ in range(RANDOM.randint(0, 4)):
            for _ in range(RANDOM.randint(0, 3)):
                base[RANDOM.randrange(len(base))] = RANDOM.choice(WORDS)
            texts.append(" ".join(base[:len(base) - RANDOM.randint(0, 1)]))
    found = set_join.join_similar(table(spark, texts), words, percent).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in found) == jaccard_classes(texts, words, percent)
    assert set_join.join_similar(table(spark, [])).count() == 0


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_bucket_and_others_seldom_do(percent):
    rng = np.random.default_rng(6)
    common = rng.integers(1 << 64, size=3000, dtype="u8")  # every set is drawn from these, so each element is frequent
    met = 0
    for _ in range(1500):
        x = rng.choice(common, rng.integers(1, 400), replace=False)
        gone = rng.integers(0, x.size * (100 - percent) // 100 + 1)
        most = (x.size - gone) * 100 // percent - x.size
        y = np.concatenate((x[gone:], rng.integers(1 << 64, size=max(most, 0), dtype="u8")))
        assert 100 * (x.size - gone) >= percent * (x.size + max(most, 0)) or most < 0
        x, y, other = (np.unique(v) for v in (x, y, rng.choice(common, x.size, replace=False)))
        buckets = set(set_join.entries(x, percent).tolist())
        if most >= 0 and not np.array_equal(x, y):
            assert buckets & set(set_join.entries(y, percent).tolist())
        met += x.size > 20 and bool(buckets & set(set_join.entries(other, percent).tolist()))
    assert met < 150


def test_sketches_tell_long_sets_apart_and_never_rule_out_similar_ones():
    rng = np.random.default_rng(5)
    for size in (1100, 6000):
        x, other = (rng.integers(1 << 63, size=n, dtype="u8") for n in (size, size + size // 9))
        for changed in (1, size // 20, size // 9):
            y = np.concatenate((x[2 * changed:], rng.integers(1 << 63, size=changed, dtype="u8")))
            assert set_join.bits_apart(set_join.sketch(x), set_join.sketch(y)) <= 3 * changed
        assert set_join.bits_apart(set_join.sketch(x), set_join.sketch(other)) * 180 > (x.size + other.size) * 20


def test_similar_long_texts_join_as_by_brute_force(spark):
    r, texts = random.Random(8), []
    for k, size in enumerate((500, 520, 1030, 2500, 2500)):
        base = prose(size, 100 + k).split()
        texts.append(" ".join(base))
        for changed in (1, size // 80, size // 60, size // 55, size // 40):
            other = list(base)
            for at in r.sample(range(size), changed):
                other[at] = r.choice(WORDS)
            texts.append(" ".join(other[:size - r.randint(0, 30)]))
    found = set_join.join_similar(table(spark, texts)).collect()
    assert sorted((x.doc_id, x.n_shingles, x.component_id) for x in found) == jaccard_classes(texts, 3, 90)


def test_one_row_of_similar_documents_stays(spark):
    one, two, three = (prose(60, k) for k in (21, 22, 23))
    docs = table(spark, [one, one, two, three, three, two, two, "", ""], ids=[1, 2, 2, None, None, 5, 5, 6, 6])
    found = corpus_pipeline.keep_one_of_similar(spark, docs, "").collect()
    assert sorted((str(r.doc_id), r.text) for r in found) == sorted([("1", one), ("2", two), ("None", three), ("6", ""), ("6", "")])


def test_components_of_random_links(spark):
    links = [(RANDOM.randrange(300), RANDOM.randrange(300)) for _ in range(200)] + [(400 + k, 401 + k) for k in range(40)] + [(None, 1)]
    root = {n: n for link in links if None not in link for n in link}
    for _ in root:
        for a, b in links:
            if a is not None:
                root[a] = root[b] = min(root[a], root[b])
    alone = {n for n in root if not any(n in link and link[0] != link[1] for link in links)}
    found = graph.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted((r.node, r.component) for r in found) == sorted((n, c) for n, c in root.items() if n not in alone)
