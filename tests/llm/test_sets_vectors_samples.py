"""Similarity join, vector codes and importance resampling against plain versions, on small made-up rows."""

import hashlib
import math
import random
import re
import zlib

import pytest

from daypulse.llm import codebooks, importance, setjoin

__all__ = []


def test_boundary_has_the_least_rows():
    assert [setjoin.subset_rows(n, 85) for n in (5, 6, 7, 13)] == [0, 1, 8, 28]


def test_documents_without_an_id_stand_alone(spark):
    docs = spark.createDataFrame([(None, "a b c d e"), (None, "a b c d e"), (3, "a b c d e"), (2, "A b c d e")], "doc_id bigint, text string")
    got = sorted(((r["doc_id"], r["component_id"]) for r in setjoin.similar_sets(docs).collect()), key=str)
    assert got == [(2, 2), (3, 2), (None, None), (None, None)]


def plain_codes(rows, n_parts, entries, rounds):
    """Codes, errors and codebooks by trying every entry for every part."""
    ints = {i: [math.floor(4096 * x) for x in v] for i, v in rows}
    width = len(next(iter(ints.values()))) // n_parts
    part = lambda i, p: ints[i][p * width:(p + 1) * width]
    books = [[part(i, p) for i in sorted(ints)[:entries]] for p in range(n_parts)]
    def near(i, p):
        return min((sum((a - b) ** 2 for a, b in zip(part(i, p), e)), n) for n, e in enumerate(books[p]))
    for _ in range(rounds):
        held = [[[] for _ in book] for book in books]
        for i in ints:
            for p in range(n_parts):
                held[p][near(i, p)[1]].append(part(i, p))
        books = [[[sum(c) // len(c) for c in zip(*of)] if of else e for of, e in zip(held[p], books[p])] for p in range(n_parts)]
    found = {i: [near(i, p) for p in range(n_parts)] for i in ints}
    return {i: ("".join(f"{n:02x}" for _, n in f), sum(d for d, _ in f)) for i, f in found.items()}, books


def test_vector_codes_equal_trying_every_entry(spark):
    rng = random.Random(12)
    rows = [(i, [rng.choice([-1.5, 0.0, 0.25, rng.random()]) for _ in range(8)], i % 3 or None) for i in range(60)]
    rows += [(60 + i, rows[5][1], 7) for i in range(9)]
    odd = [(-1, None, 1), (-2, [1.0, None] * 4, 1), (-3, [math.nan] + [0.0] * 7, 1), (900, [0.0] * 4, 1), (-5, [math.inf] * 8, None), (-6, [4e4] * 8, 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id bigint, embedding array<float>, label int, code string")
    codes, books = codebooks.encode_vectors(table, 4, 5, 3)
    want, plain = plain_codes([(i, v) for i, v, _ in spark.createDataFrame(rows, "a int, b array<float>, c int").collect()], 4, 5, 3)
    got = codebooks.with_label_errors(codes).collect()
    assert {r["vec_id"]: (r["code"], r["error"]) for r in got} == want and len(got) == len(rows)
    assert books.tolist() == plain
    labels = {i: label for i, _, label in rows}
    assert all(r["label_error"] == sum(e for i, (_, e) in want.items() if labels[i] == labels[r["vec_id"]]) for r in got)


def test_no_vectors_give_no_codes(spark):
    table = spark.createDataFrame([(1, None, 1)], "vec_id bigint, embedding array<float>, label int")
    codes, books = codebooks.encode_vectors(table)
    assert codebooks.with_label_errors(codes).count() == 0 and codebooks.codebook_digest(books) == hashlib.sha256().hexdigest()


def plain_sample(texts, target, percent, least, longest, buckets, seed):
    """(features, weight, score, rank) of every text, by sorting all scores."""
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(r.encode()) % buckets for r in runs]
    count = lambda rows: [sum(f.count(b) for f in rows) for b in range(buckets)]
    found = [features(t) for t in texts]
    s, t = count([f for _, f in found]), count([features(text)[1] for text in target])
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + buckets) / ((a + 1) * (sum(t) + buckets)))) for a, b in zip(s, t)]
    rows = []
    for i, (_, f) in enumerate(found):
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] for b in f)
        rows.append([len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = sorted((i for i, (n, _) in enumerate(found) if n >= least), key=lambda i: (-rows[i][2], i))
    for rank, i in enumerate(able[:percent * len(able) // 100], 1):
        rows[i][3] = rank
    return {i: tuple(r) for i, r in enumerate(rows)}
