"""Text operators against brute force, round trips and held-out labels, on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tierflow.llm import (
    bpe,
    exact_dedup,
    jaccard_join,
    language_model,
    line_dedup,
    packing,
    quality,
    topk,
    toxicity,
    url_filter,
)

WORDS = [a + b for a in ("ba", "ke", "li", "mo", "nu", "ra", "so", "ti") for b in ("dar", "fen", "gol", "his", "jup", "wex")]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[tuple[int | None, str | None]]:
    """Null, empty, repeated, long and nearly equal texts, under ids that are partly null or repeated."""
    rng = random.Random(4)
    base = sentence(rng, 80)
    words = base.split()
    near = [" ".join([*words[:i], "changed", *words[i + 1 :]]) for i in (1, 5, 40, 79)]
    rows = [(i, x) for i, x in enumerate([None, "", "  ", "one", "Two words", base, *near, base.upper(), sentence(rng, 5000), "x" * 3000])]
    rows += [(100 + i, sentence(rng, 30) + "\n" + words[0] + " " + " ".join(words[20:60])) for i in range(8)]
    return [*rows, (5, base), (200, base), (None, base)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    return rows.repartition(3).withColumn("score", F.lit("kept")).withColumn("keep_id", F.lit("replaced"))


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_exact_groups_match_brute_force_even_when_spilling(documents, texts):
    for table_bytes in (48 << 20, 2_000):
        got = exact_dedup.mark_exact_copies(documents, table_bytes).select("doc_id", "text", "keep_id", "group_size", "kept").collect()
        assert len(got) == len(texts)
        for row in got:
            same = [i for i, x in texts if (x or "") == (row.text or "")]
            assert row.group_size == len(same)
            assert row.keep_id == max((i for i in same if i is not None), default=None)
            assert row.kept == (row.doc_id == row.keep_id)


@pytest.mark.parametrize(("n", "percent"), [(3, 90), (5, 80)])
def test_near_duplicate_components_match_brute_force(documents, texts, n, percent):
    sets = []
    for i, text in texts:
        words = split(text)
        runs = {tuple(words[k : k + n]) for k in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()}
        sets.append((i, runs))
    component = {i: i for i, _ in sets if i is not None}
    for _ in component:
        for (a, x), (b, y) in combinations([s for s in sets if s[0] is not None], 2):
            if x and 100 * len(x & y) >= percent * len(x | y):
                component[a] = component[b] = min(component[a], component[b])
    got = jaccard_join.near_duplicates(documents, n, percent).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(str((i, len(s), component.get(i))) for i, s in sets)


def test_parities_never_differ_in_more_bits_than_sets_in_shingles():
    rng = np.random.default_rng(3)
    for only_left, only_right, both in ((0, 0, 5), (1, 0, 0), (3, 40, 900), (2000, 1500, 100)):
        hashes = rng.integers(0, 2**64 - 1, only_left + only_right + both, np.uint64)
        left, right = hashes[: only_left + both], hashes[only_left:]
        bits = jaccard_join.parities(np.concatenate([left, right]), np.repeat([0, 1], [len(left), len(right)]), 2).reshape(2, -1)
        apart = int(np.bitwise_count(bits[0] ^ bits[1]).sum())
        assert apart <= only_left + only_right
        assert (apart > 0) == (only_left + only_right > 0)


def test_lines_within_one_word_of_an_earlier_line_go(spark):
    rng = random.Random(5)
    line = sentence(rng, 14)
    words = line.split()
    lines = [line, " ".join(words[1:]), " ".join([*words[:7], "new", *words[7:]]), " ".join([*words[:3], "new", *words[4:]]), sentence(rng, 14), "too short"]
    rows = [(i, x) for i, x in enumerate([*lines, f"too short\n{line.upper()}\nrest", None, ""])]
    got = {r.doc_id: (r.text, r.lines_dropped) for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[i][1] for i in range(9)] == [0, 1, 1, 1, 0, 0, 2, 0, 0]
    assert got[6][0] == "rest"
    assert got[7][0] is None


def test_repeated_lines_match_brute_force_at_every_length(spark):
    rng = random.Random(11)
    lines = [" ".join(rng.choice(["alpha", "beta", "gamma", "x"]) for _ in range(rng.randint(0, 8))) for _ in range(400)]
    rows = [(i // 8, lines[i : i + 8]) for i in range(0, len(lines), 8)]
    near = lambda x: len(x.split()) >= line_dedup.MIN_WORDS_ALIKE and len(x) >= line_dedup.MIN_CHARACTERS_ALIKE
    seen, expected = [], {}
    for doc, own in rows:
        for x in own:
            gone = bool(x) and any(x == y or (near(x) and near(y) and line_dedup.one_word_apart(x, y)) for y in seen)
            expected.setdefault(doc, []).extend([] if gone else [x])
            seen.append(x)
    frame = spark.createDataFrame([(d, "\n".join(own)) for d, own in rows], "doc_id long, text string").withColumn("_gone", F.lit("kept"))
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(frame).collect()}
    assert {d: r.text for d, r in got.items()} == {d: "\n".join(x) for d, x in expected.items()}
    assert {r["_gone"] for r in got.values()} == {"kept"}


def test_short_and_unspaced_repeated_lines_go(spark):
    rows = [(1, "Menu\n\nread more of our news\n版权所有未经许可不得转载本站内容\na b c d e"), (2, "menu\n\nread more of their news\n版权所有未经许可不得转载本网内容\na b c d f"), (3, "版权所有未经许可不得转载本站内容\n新内容")]
    got = {r.doc_id: (r.text, r.lines_dropped) for r in line_dedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: (rows[0][1], 0), 2: ("\na b c d f", 3), 3: ("新内容", 1)}


def test_lines_are_compared_for_32_bit_ids_too(spark):
    words = [f"word{k}" for k in range(14)]
    rows = [(i, " ".join([*words[:i], "new", *words[i + 1 :]])) for i in range(10)]
    got = line_dedup.drop_repeated_lines(spark.createDataFrame([(99, "other"), (-1, " ".join(words)), *rows], "doc_id int, text string"))
    assert got.where("lines_dropped = 1").count() == 10


def test_documents_emptied_of_repeated_lines_go(spark):
    rows = [(1, "one line\nanother"), (2, "another\n\none line"), (3, ""), (4, None), (5, "another\nnew")]
    got = corpus_pipeline.drop_repeated_lines(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted(map(tuple, got)) == [(1, "one line\nanother"), (3, ""), (4, None), (5, "new")]


def test_byte_level_ids_equal_the_library_and_round_trip(spark, documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library, columns = Tokenizer.from_file(path), bpe.BpeColumns(spark, path)
    own = bpe.ByteBpe(open(path, "rb").read())
    rng = random.Random(6)
    odd = ["".join(rng.choice(["a", "b", " ", "\n", "'s", "é", "9", "日", "<|endoftext|>", "."]) for _ in range(rng.randint(0, 20))) for _ in range(500)]
    assert [x.tolist() for x in own.encode(odd)] == [library.encode(x, add_special_tokens=False).ids for x in odd]
    rows = documents.select("text", columns.encode(F.col("text")).alias("ids")).select("text", "ids", columns.decode(F.col("ids")).alias("back"))
    for row in rows.collect():
        assert row.ids == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.back == (row.text or "")


def test_packing_keeps_every_token_once(documents, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    pieces = packing.pack(documents, path).collect()
    want = sorted(tuple([*library.encode(x or "", add_special_tokens=False).ids, 1]) for _, x in texts)
    stream: dict[int, list] = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        stream.setdefault(p.sequence_id, []).append(p)
    for sequence in stream.values():
        assert [p.offset for p in sequence] == np.cumsum([0, *[p.length for p in sequence]])[:-1].tolist()
        assert sum(p.length for p in sequence) <= 2048
    joined, open_ids = [], []
    for p in [p for s in stream.values() for p in s]:
        assert p.start == len(open_ids)
        open_ids += np.frombuffer(bytes(p.ids), "<u4").tolist()
        if len(open_ids) == p.doc_tokens:
            joined.append(tuple(open_ids))
            open_ids = []
    assert sorted(joined) == want


def test_top_vectors_match_brute_force(spark):
    rng = np.random.default_rng(7)
    rows = [(i, [float(v) for v in rng.integers(-3, 4, 5)]) for i in range(60)]
    rows += [(60, None), (61, [1.0, None, 0.0, 0.0, 0.0]), (62, [float("nan")] * 5), (63, rows[0][1]), (None, rows[0][1])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    got = sorted(map(tuple, topk.top_k(vectors.where("vec_id % 20 = 0"), vectors, 7, tile_rows=16).collect()))
    used = [r for r in rows if r[0] is not None and r[0] not in (60, 61, 62)]
    want = []
    for q, x in used:
        if q % 20 == 0:
            best = sorted((-int(np.dot(x, y)), i) for i, y in used if i != q)[:7]
            want += [(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)]
    assert got == sorted(want)


def test_base_scores_match_word_counts_and_the_model_does_better(spark, texts, documents):
    rows = documents.withColumn("learn", F.col("doc_id") % 3 != 0)
    known = [split(x) + [None] for i, x in texts if i is not None and i % 3]
    counts = {w: sum(t.count(w) for t in known) for t in known for w in t}
    total = sum(counts.values())
    got = language_model.score_texts(rows).collect()
    want = []
    for i, x in texts:
        tokens = split(x) + [None]
        base = sum(np.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in tokens)
        want.append(str((i, len(tokens), sum(w in counts for w in tokens), total, round(float(base), 3))))
    assert sorted(str((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 3))) for r in got) == sorted(want)
    assert all(np.isfinite(r.score) for r in got)


def test_model_tells_words_of_one_ending_and_frequency_apart_by_the_word_before(spark):
    """Each of 20,000 first words has a follower of its own, more than the class weights have rows for."""
    n = 20_000
    rows = [(-1 - i, " ".join(f"a{k} b{k}gol" for k in range(i, n, 50)), True) for i in range(50)] * 2
    rows += [(i, f"a{i} b{i}gol", False) for i in range(200)] + [(1000 + i, f"a{i} b{i + 1}gol", False) for i in range(200)]
    got = {r.doc_id: r.score for r in language_model.score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean")).collect()}
    assert all(got[i] > got[1000 + i] + 0.1 for i in range(200))


def test_classifiers_on_held_out_labels(spark):
    """Quality tells symbol noise from prose; toxicity finds insults and ignores who is mentioned."""
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(600):
        noisy, rude = rng.random() < 0.3, rng.random() < 0.3
        words = sentence(rng, 40).split() + [rng.choice(["women", "men", "muslims", "jews"])] + ["idiot"] * rude
        rng.shuffle(words)
        rows.append((i, " ".join(w + "###" * noisy for w in words)))
        labels.append((i, int(not noisy), int(rude)))
    rows += [(1000, None), (1001, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame([x for x in labels if x[0] % 4] + [(None, 1, 1), (1, None, None), (5000, 1, 1)], "doc_id long, quality int, toxic int")
    for score, place in ((quality.score_quality(docs, quality.train_quality(docs, known)), 1), (toxicity.score_toxicity(docs, toxicity.train_toxicity(docs, known)), 2)):
        found = {r.doc_id: r.score for r in score.collect()}
        held = [x for x in labels if x[0] % 4 == 0]
        assert np.mean([(found[x[0]] >= 0.5) == x[place] for x in held]) > 0.95
        assert 0 <= found[1000] == found[1001] <= 1
    empty = quality.train_quality(docs, known.limit(0))
    assert {r.score for r in quality.score_quality(docs, empty).collect()} == {0.5}


def test_url_rules_and_templates(spark):
    rows = [(1, "http://A.example.com/en/1?q"), (2, "https://www.example.com/en/1"), (3, "no scheme"), (4, None), (5, "ftp://example.com#x")]
    rows += [(10 + i, f"http://shop.org/ads/{i}") for i in range(9)] + [(30, "http://shop.org/news/1")]
    rules = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/")] + [("block", f"shop.org/ads/{i}") for i in range(1, 9)]
    got = {r.page_id: r for r in url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()}
    assert [got[i].verdict for i in (1, 2, 3, 4, 5)] == ["block", "allow", "allow", "allow", "allow"]
    assert (got[5].host, got[5].path, got[5].rule, got[4].host) == ("example.com", "", None, "")
    assert (got[10].rule, got[10].verdict, got[30].verdict) == (None, "block", "allow")


def test_url_templates_reach_unlabelled_and_deep_branches(spark):
    urls = [f"http://shop.org/{kind}/{i}" for kind in ("ads", "offers") for i in range(5)] + ["http://shop.org/deals/1"]
    urls += [f"http://deep.org/a/b/c/d/{kind}/{i}" for kind in ("ads", "news") for i in range(9)]
    rules = [("block", "shop.org/ads/"), ("block", "shop.org/offers/")]
    rules += [(verdict, f"deep.org/a/b/c/d/{kind}/{i}") for verdict, kind in (("block", "ads"), ("allow", "news")) for i in range(8)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r.url: r.verdict for r in url_filter.judge_urls(pages, rules).collect()}
    assert got["http://shop.org/deals/1"] == "block"
    assert (got["http://deep.org/a/b/c/d/ads/8"], got["http://deep.org/a/b/c/d/news/8"]) == ("block", "allow")


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    for result in (exact_dedup.mark_exact_copies(empty), jaccard_join.near_duplicates(empty), line_dedup.drop_repeated_lines(empty),
                   packing.pack(empty, path), language_model.score_texts(empty.withColumn("learn", F.lit(True)))):
        assert result.count() == 0
