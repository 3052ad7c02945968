"""SimHash components, importance resampling and the filter audit against plain Python on small rows, odd ones included."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from stratum.llm import filter_audit, resampling, simhash

SCHEMA = "doc_id bigint, text string, source string, words string, score string, fingerprint string"
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def sentence(seed: int, words: int) -> str:
    """Made-up words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abdeginorstuÄéЖ漢", k=rng.randint(1, 9))) for _ in range(words))


@pytest.fixture(scope="module")
def texts():
    base = [sentence(k, 40 + 12 * k) for k in range(25)]
    near = [t.replace(t.split()[30], "changed", 1) for t in base]
    odd = [None, "", " \n\t", "one", "One TWO", "x" * 5000, "a b " * 4000, "    nbsp", "cost $5 & more | #1\r\nEND", "🙂" * 50]
    return [*base, *near, *odd, base[3], base[3], base[4].upper(), sentence(99, 30_000)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "w", "s", "f") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_reachable(ids: list, prints: list[int]) -> dict:
    """The smallest id linked to each, by repeated relaxation over all pairs."""
    found, changed = dict(zip(ids, ids)), True
    while changed:
        changed = False
        for i, a in zip(ids, prints):
            best = min(found[j] for j, b in zip(ids, prints) if (a ^ b).bit_count() <= 3)
            changed |= best < found[i]
            found[i] = min(best, found[i])
    return found


def test_components_match_all_pairs(docs, texts):
    rows = simhash.similar_documents(docs).collect()
    prints = [plain_fingerprint(t) for t in texts]
    assert {r["doc_id"]: r["fingerprint"] for r in rows} == {i: f"{p:016x}" for i, p in enumerate(prints)}
    assert {r["doc_id"]: r["component_id"] for r in rows} == smallest_reachable(list(range(len(texts))), prints)
    assert len(rows) == len(texts)


def test_every_pair_within_three_bits_is_found(spark):
    rng = random.Random(5)
    values = set()
    for _ in range(150):
        value = rng.getrandbits(64)
        values.add(value)
        for flips in (1, 2, 3, 4, 5):
            values.add(value ^ sum(1 << bit for bit in rng.sample(range(64), flips)))
    values |= {0, 7, (1 << 64) - 1, 1 << 63, 3 << 15}
    signed = np.array(sorted(values), np.uint64).view(np.int64).tolist()
    found = simhash.similar_fingerprints(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()
    pairs = {frozenset((r["one"] & (1 << 64) - 1, r["other"] & (1 << 64) - 1)) for r in found}
    assert pairs == {frozenset((a, b)) for a in values for b in values if 0 < (a ^ b).bit_count() <= 3}


def test_components_of_odd_tables(spark, docs):
    assert simhash.similar_documents(docs.limit(0)).count() == 0
    rows = spark.createDataFrame([(None, "a b c d"), (5, "a b c d"), (5, "a b c d"), (None, "quite another text here")], "doc_id bigint, text string")
    assert sorted((str(r["doc_id"]), str(r["component_id"])) for r in simhash.similar_documents(rows).collect()) == [
        ("5", "5"), ("5", "5"), ("None", "5"), ("None", "None")
    ]


def plain_features(text: str | None) -> list[str]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def test_feature_buckets_are_crcs_of_words_and_pairs(texts):
    seen = 0
    for row, buckets, begins in resampling.feature_buckets(pa.array([None, *texts, ""])):
        for k, (begin, end) in enumerate(zip(begins, begins[1:])):
            expected = Counter(zlib.crc32(f.encode()) % 10000 for f in plain_features([None, *texts, ""][row + k]))
            assert Counter(buckets[begin:end].tolist()) == expected
            seen += 1
    assert seen == len(texts) + 2


def test_draw_matches_plain_python(spark, docs, texts):
    wanted = [texts[0], texts[1], None]
    target = spark.createDataFrame([(t,) for t in wanted], "text string")
    buckets = lambda text: [zlib.crc32(f.encode()) % 10000 for f in plain_features(text)]
    s, t = (Counter(b for text in side for b in buckets(text)) for side in (texts, wanted))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + 10000) / ((s[b] + 1) * (t.total() + 10000))))
    expected = {}
    for i, text in enumerate(texts):
        found = buckets(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        expected[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None]
    long_enough = sorted((i for i in expected if expected[i][0] >= 39), key=lambda i: (-expected[i][2], i))
    for rank, i in enumerate(long_enough[: 25 * len(long_enough) // 100], 1):
        expected[i][3] = rank
    rows = resampling.resample(docs, target).collect()
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in rows} == expected
    assert len(rows) == len(texts)


def test_draw_from_odd_tables(spark, docs):
    assert resampling.resample(docs.limit(0), docs).count() == 0
    text = sentence(1, 50)
    rows = spark.createDataFrame([(1, text)] * 4 + [(None, text), (2, "short")], "doc_id bigint, text string")
    drawn = resampling.resample(rows, rows.limit(0), percent=50).collect()
    assert len(drawn) == 6 and sorted(r["rank"] for r in drawn if r["rank"]) == [1, 2]
    assert [r["score"] for r in drawn if r["doc_id"] is None] == [None]


def test_measures_match_plain_python(texts):
    many = [*texts, *["tie tie Tie"] * 3]
    for row, found in filter_audit.measure(pa.array(many)):
        for k, measures in enumerate(found.tolist()):
            text = many[row + k] or ""
            words = re.findall(r"[^\x20\x09-\x0D]+", text)
            assert measures == [
                len(words), len(set(words)), len(re.findall("[A-Z]", text)), len(re.findall(r"[#$%&*|]", text)), len(text)
            ]


def test_spans_with_equal_hashes_are_told_apart(monkeypatch):
    monkeypatch.setattr(filter_audit, "mix", lambda x: np.zeros(x.shape, np.uint64))
    data = np.frombuffer(b"ab cd ab ce ab", np.uint8)
    starts, owners = np.array([0, 3, 6, 9, 12]), np.array([0, 0, 0, 0, 1])
    found = filter_audit.distinct_spans(data, starts, np.full(5, 2), owners)
    assert sorted((int(owners[k]), bytes(data[starts[k] : starts[k] + 2])) for k in found) == [
        (0, b"ab"), (0, b"cd"), (0, b"ce"), (1, b"ab")
    ]


def test_audit_matches_filters_applied_in_every_order(spark, docs, texts):
    labels = spark.createDataFrame(
        [(i, int(i % 4 == 0), i % 3 % 2) for i in range(0, len(texts), 2)] + [(3, None, None), (None, 1, 1)], "doc_id bigint, quality int, toxic int"
    )
    rows = []
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
            "E": text in [t or "" for t in texts[:i]],
        }
        part = "" if i % 7 == 0 else f"s{i % 3}"
        rows.append((part, {k for k, v in fails.items() if v}, i % 4 == 0, i % 2 == 0 and i % 3 % 2 == 1))
    expected, shapley = {}, Counter()
    for part in {r[0] for r in rows}:
        everything = [r for r in rows if r[0] == part]
        for order in permutations("ABCDE"):
            left, gone = everything, []
            for step, name in enumerate(order, 1):
                out = [r for r in left if name in r[1]]
                shapley[part, name] += len(out)
                redundant = sum(name in r[1] for r in gone)
                left, gone = [r for r in left if name not in r[1]], gone + out
                expected[part, "".join(order), step] = [
                    len(left), len(out), redundant, sum(r[1] == {name} for r in everything), sum(r[2] for r in out), sum(r[3] for r in out)
                ]
    found = filter_audit.audit_filters(docs, labels).collect()
    assert len(found) == len(expected)
    for r in found:
        key = (r["part"], r["filter_order"], r["step"])
        assert list(r)[3:] == [*expected[key], shapley[r["part"], r["filter_order"][r["step"] - 1]]]
    assert filter_audit.audit_filters(docs.limit(0), labels).count() == 0
