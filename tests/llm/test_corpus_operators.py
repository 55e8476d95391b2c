"""Filter audit, token alignment and repeated spans against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter
from itertools import accumulate, permutations

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tierflow.llm import filter_audit, queries, repeated_spans, token_alignment
from tierflow.llm.perfect_hash import PerfectHash

DOCUMENTS = "doc_id long, text string, lang string, source string"


def noise(rng: random.Random, n: int, letters: str = "abcdefgh é") -> str:
    return "".join(rng.choice(letters) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Null, empty, periodic, copied and overlapping texts; some ids are null or repeated."""
    rng = random.Random(6)
    shared = noise(rng, 300)
    texts = [
        noise(rng, 400) + shared + noise(rng, 50), None, "", shared, shared[:100], shared[:99], "a" * 450, "ab" * 200,
        noise(rng, 20) + shared[37:200] + noise(rng, 90) + shared[150:290], shared * 2, "UPPER CASE & more " * 12,
        " ".join(f"word{i}" for i in range(130)), " ".join(f"Word{i}" for i in range(130)), "  two\x0bwords here <s> <|endoftext|>\x00 ",
        shared[:150] + noise(rng, 10) + shared[140:], noise(rng, 30_000, "ab cdé①\n"),
    ]
    found = [(i, x, ("de", "en", None)[i % 3], "web") for i, x in enumerate(texts)]
    return [*found, (3, shared, "de", "web"), (3, shared + "!", "en", "web"), (None, shared[20:180], None, None), (99, texts[11], "en", None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    clashing = {c: F.lit("unused") for c in ("place", "piece", "digest", "mask", "n_a", "runs")}
    return spark.createDataFrame(rows, DOCUMENTS).repartition(3).withColumns(clashing)


def test_repeated_spans_match_brute_force(documents):
    for length in (100, 40):
        hashes = F.hash(F.coalesce("text", F.lit("")))
        keyed = {(r.doc_id, r.text or ""): r.h for r in documents.select("doc_id", "text", hashes.alias("h")).collect()}
        seen, expected = set(), {}
        for doc, text in sorted(keyed, key=lambda k: (-1 if k[0] is None else k[0], keyed[k])):
            data, gone = text.encode(), set()
            for at in range(len(data) - length + 1):
                window = data[at : at + length]
                gone |= set(range(at, at + length)) if window in seen else set()
                seen.add(window)
            kept = bytes(b for i, b in enumerate(data) if i not in gone)
            expected[doc, len(data), kept] = (len(gone), sum(i - 1 not in gone for i in gone))
        got = repeated_spans.drop_repeated_spans(documents, length).collect()
        assert len(got) == documents.count()
        assert {(r.doc_id, r.n_bytes, bytes(r.kept)): (r.n_removed, r.n_spans) for r in got} == expected


def test_stretches_are_the_same_when_texts_are_cut_into_blocks(monkeypatch):
    data = np.frombuffer(noise(random.Random(3), 5_000, "ab").encode(), np.uint8)
    bounds = np.array([0, 700, 700, 750, len(data)])
    whole = repeated_spans.stretches(data, bounds, 60, 20)
    monkeypatch.setattr(repeated_spans, "BLOCK", 512)
    parts = repeated_spans.stretches(data, bounds, 60, 20)

    def windows(found) -> dict[int, int]:
        return {s + i: p for p, s, n in zip(found.piece, found.start, found.windows, strict=True) for i in range(n)}

    inside = [s for a, b in zip(bounds[:-1], bounds[1:], strict=True) for s in range(a, b - 59)]
    assert windows(whole) == windows(parts) and sorted(windows(whole)) == inside


def test_token_alignment_matches_both_libraries(documents, rows):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    with open(token_alignment.default_files()[0], "rb") as ranks, open(token_alignment.default_files()[1], "rb") as model:
        sides = token_alignment.Alignment(ranks.read(), model.read())
    counts, expected = Counter(), []
    for doc, text, *_ in rows:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        if b"".join(sides.b.tokens[i] for i in b) != (" " + text).encode() if text else True:
            expected.append((doc, [], [], [], ""))
            continue
        ends_a = {end: i for i, end in enumerate(accumulate(len(sides.a.tokens[x]) for x in a))}
        ends_b = {end: i for i, end in enumerate(accumulate(len(sides.b.tokens[x]) for x in b))}
        links = [(ends_a[end], ends_b[end]) for end in sorted(ends_a.keys() & ends_b.keys())]
        groups = [
            ",".join(map(str, a[i + 1 : k + 1])) + "|" + ",".join(map(str, b[j + 1 : m + 1]))
            for (i, j), (k, m) in zip([(-1, -1), *links], links, strict=False)
        ]
        pairs = [(a[i], b[j]) for i, j in links]
        counts.update(pairs)
        expected.append((doc, a, b, pairs, ";".join(groups)))
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    wanted = [
        (doc, len(a), len(b), len(p), len(p), sum(counts[x] == best[x[1]] for x in p), sum(counts[x] for x in p), groups)
        for doc, a, b, p, groups in expected
    ]
    got = token_alignment.align_tokens(documents, *token_alignment.default_files()).collect()
    assert Counter(map(tuple, got)) == Counter(wanted)


def test_perfect_hash_numbers_keys_without_gaps():
    keys = np.unique(np.random.default_rng(5).integers(0, 2**62, 20_000).astype(np.uint64))
    numbered = PerfectHash(keys)
    assert sorted(numbered.number(keys)) == list(range(len(keys)))
    assert set(numbered.number(keys + np.uint64(1 << 62))) == {-1}
    assert list(PerfectHash(keys[:0]).number(keys[:2])) == [-1, -1]


def test_filter_audit_matches_brute_force(documents, rows):
    masks = filter_audit.failure_masks(documents, "lang").withColumns({"good": F.col("doc_id") % 2 == 0, "toxic": F.col("doc_id") == 3})
    least = {}
    for doc, text, *_ in rows:
        if doc is not None:
            least[text or ""] = min(doc, least.get(text or "", doc))
    parts: dict[str, list[tuple[set[str], bool, bool]]] = {}
    for doc, text, lang, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = [
            len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            re.search(r"[#$%&*|]", text), doc is not None and doc > least[text],
        ]
        of = {x for x, fail in zip("ABCDE", fails, strict=True) if fail}
        parts.setdefault(lang or "", []).append((of, doc is not None and doc % 2 == 0, doc == 3))
    expected = {}
    for part, docs in parts.items():
        removals = Counter()
        for order in permutations("ABCDE"):
            left = docs
            for i, x in enumerate(order):
                gone = [d for d in left if x in d[0]]
                left = [d for d in left if x not in d[0]]
                removals[x] += len(gone)
                fails = [d[0] for d in docs if x in d[0]]
                expected[part, "".join(order), i + 1] = [
                    len(left), len(gone), len(fails) - len(gone), fails.count({x}), sum(d[1] for d in gone), sum(d[2] for d in gone)
                ]
        for key, counts in expected.items():
            if key[0] == part:
                counts.append(removals[key[1][key[2] - 1]])
    got = {tuple(r)[:3]: list(r)[3:] for r in filter_audit.audit_orders(masks).collect()}
    assert got == expected


def test_wide_fields_hold_counts_of_many_documents(spark):
    wide = filter_audit.wide_integers("AB")
    total = filter_audit.unpack(3 * 10**18 * wide[3] + 4 * 10**18 * wide[1], 5)
    assert total == [7 * 10**18, 0, 3 * 10**18, 4 * 10**18, 7 * 10**18]


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], DOCUMENTS)
    masks = filter_audit.failure_masks(empty, "lang").withColumns({"good": F.lit(None).cast("boolean"), "toxic": F.lit(True)})
    assert repeated_spans.drop_repeated_spans(empty).collect() == []
    assert token_alignment.align_tokens(empty, *token_alignment.default_files()).collect() == []
    assert filter_audit.audit_orders(masks).collect() == []


def test_named_jobs_return_digests_of_whole_texts(spark, rows, tmp_path):
    known = [r for r in rows if r[0] is not None]
    spark.createDataFrame(known, DOCUMENTS).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(0, 1, 0), (10, 0, 1), (10, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spans = {r.doc_id: r for r in queries.documents_without_repeated_spans(spark, str(tmp_path)).collect()}
    assert spans[0].kept_sha256 == hashlib.sha256(rows[0][1].encode()).hexdigest() and spans[4].n_removed == spans[4].n_bytes > 99
    aligned = {r.doc_id: r for r in queries.token_alignment_counts(spark, str(tmp_path)).collect()}
    assert aligned[1].groups_sha256 == "" and len(aligned[0].groups_sha256) == 64
    audit = queries.filter_interactions(spark, str(tmp_path)).where("filter_order = 'CABDE' and step = 1").collect()
    assert {r.part: (r.removed, r.good_lost, r.toxic_lost) for r in audit} == {"de": (1, 0, 0), "en": (1, 1, 1), "": (0, 0, 0)}
