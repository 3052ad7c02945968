"""Corpus operators against brute force and round trips on small rows, with NULLs, empty and repeated texts."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import time
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from stratum.llm import (
    decontamination, line_templates, main_text, near_duplicates, outliers, packing, quality, secrets, sharding, warc,
)
from stratum.llm.words import LETTERS_ONLY, word_hashes

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, id string"


def sentence(seed: int, words: int) -> str:
    """Made-up words, the same for the same seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abdeginorstu", k=rng.randint(2, 9))) for _ in range(words))


def documents(spark, texts):
    """Documents with extra columns whose names the operators use inside."""
    rows = [(i, t, "en" if i % 2 else None, f"s{i % 3}" if i % 5 else None, 0, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    base = [sentence(k, 60) for k in range(30)]
    near = [base[0].replace(base[0].split()[30], "changed", 1), "start " + base[1]]
    line = "all rights reserved by the owners of site 17"
    lined = [f"{sentence(100 + k, 20)}\n{line.replace('17', str(k))}\n{sentence(200 + k, 55)}" for k in range(12)]
    return [*base, *near, base[2], base[2], None, "", "one", " \n ", *lined, sentence(5, 9000)]


def test_near_duplicate_classes_match_all_pairs(spark, texts):
    docs = documents(spark, texts)
    sets = [set(zip(*[(t or "").split()[k:] for k in range(5)])) or {tuple((t or "").split())} for t in texts]
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(docs.union(docs.limit(3))).collect()}
    assert len(found) == len(texts)
    for i, a in enumerate(sets):
        for j in range(i):
            if a != {()} and len(a & sets[j]) / len(a | sets[j]) >= 0.8:
                assert found[i] == found[j]
    assert found[30] == 0 and found[31] == 1 and found[33] == 2 and found[35] == found[34]
    assert len(set(found.values())) == len(texts) - 5
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len(texts) - 5
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_near_copies_are_found_among_documents_that_share_a_passage(spark):
    # Pairs differ in fewer words than documents of different pairs, which all fall just short of the limit.
    shared, texts = sentence(700, 172), []
    for k in range(150):
        own = sentence(1000 + k, 17)
        texts += [f"{shared} {own} {sentence(2000 + 2 * k + copy, 10)}" for copy in range(2)]
    sets = [set(zip(*[t.split()[k:] for k in range(5)])) for t in texts]
    alike = {(i, j) for j in range(len(texts)) for i in range(j) if len(sets[i] & sets[j]) / len(sets[i] | sets[j]) >= 0.8}
    assert alike == {(i, i + 1) for i in range(0, len(texts), 2)}
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()}
    assert found == {i: i - i % 2 for i in range(len(texts))}


def test_near_copies_that_repeat_a_phrase_are_found(spark):
    texts = []
    for k in range(40):
        text = sentence(1000 + k, 400)
        words = text.split()
        texts += [text, f"{text} {' '.join([*words[:5]] * (10 * k + 10))}"]
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()}
    assert [classes[k] for k in range(80)] == [k - k % 2 for k in range(80)]


def test_rows_with_missing_or_shared_ids_stay_unless_they_are_copies(spark):
    a, b, c, d, e = (sentence(600 + k, 60) for k in range(5))
    rows = [(1, a), (1, b), (2, f"{b} end"), (None, c), (None, c), (None, f"{a} end"), (None, d), (3, d), (3, e), (4, e)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    found = Counter((r["doc_id"], r["text"]) for r in near_duplicates.without_near_duplicates(docs).collect())
    assert found == Counter([(1, a), (1, b), (None, c), (3, d), (3, e)])


def shuffle_files(spark) -> set[str]:
    manager = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    return set(re.findall(r"shuffle_\w+", manager.getAllFiles().mkString(" ")))


@pytest.mark.parametrize("find", [near_duplicates.near_duplicate_classes, near_duplicates.without_near_duplicates])
def test_near_duplicate_search_leaves_no_shuffle_files(spark, texts, find):
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    docs, before, setting = documents(spark, texts), shuffle_files(spark), spark.conf.get(name, None)
    found = find(docs)
    end = time.monotonic() + 10
    # Spark removes the files in the background.
    while shuffle_files(spark) - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not shuffle_files(spark) - before
    assert spark.conf.get(name, None) == setting
    assert found.count() == found.count() > 0


def test_leaks_are_found_in_any_order(spark, texts):
    item = sentence(900, 40)
    words = item.split()
    leaked = [f"{texts[3]} {item} {texts[4]}", " ".join(words[20:] + ["between"] + words[:20]), " ".join(words[:15])]
    docs = documents(spark, [*texts, *leaked])
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "?!"), (10, "two unheardofwords")], "item_id int, text string")
    found = {(r["doc_id"], r["item_id"]): r["coverage"] for r in decontamination.benchmark_leaks(docs, benchmark).collect()}
    assert found == {(len(texts), 7): 1.0, (len(texts) + 1, 7): 1.0}
    assert decontamination.without_benchmark_leaks(docs, benchmark).count() == len(texts) + 1
    assert decontamination.benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_rows_go_by_their_own_text(spark, texts):
    item = sentence(900, 40)
    rows = [(1, item, "a"), (1, texts[0], "b"), (None, item, "c"), (None, texts[1], "d"), (2, None, "e"), (2, item, "f"), (3, texts[0], "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, leaked_text string")
    kept = decontamination.without_benchmark_leaks(docs, spark.createDataFrame([(7, item)], "item_id int, text string"))
    assert kept.columns == docs.columns and sorted(r["leaked_text"] for r in kept.collect()) == ["b", "d", "e", "g"]


def leaks_of(items, text):
    (_, hashes, bounds), = word_hashes(pa.array([text]), LETTERS_ONLY)
    return {(int(item), int(words)) for _, item, words in decontamination._Items(items, 5).leaks(hashes, bounds)}


def test_tiling_by_length_covers_what_listing_pairs_covers(monkeypatch):
    for seed in range(20):
        words = sentence(seed, 60).split()
        items = [" ".join(words[:40]), " ".join(words[20:] + words[:10]), "a few other words that nobody has written"]
        text = " ".join([*words[30:50], "between", *words[:20], *sentence(seed + 100, 30).split(), *words[50:]])
        listed = leaks_of(items, text)
        with monkeypatch.context() as patched:
            patched.setattr(decontamination, "LISTED_PAIRS", 0)
            assert leaks_of(items, text) == listed and len(listed) == 2


def test_repetitive_texts_take_little_memory():
    tracemalloc.start()
    assert leaks_of(["zero " * 400, "zero one " * 300], "zero " * 50_000) == {(0, 400)}
    assert tracemalloc.get_traced_memory()[1] < 60 << 20
    tracemalloc.stop()


def test_leaks_are_found_behind_other_quotes_and_capitals(spark):
    docs = documents(spark, ["Il disait : « L’ÉTÉ sera “beau” à Évian, même sans lac »", "nothing of the kind is written here at all"])
    benchmark = spark.createDataFrame([(1, "l'été sera \"beau\" à évian, même sans lac")], "item_id int, text string")
    assert [(r["doc_id"], r["coverage"]) for r in decontamination.benchmark_leaks(docs, benchmark).collect()] == [(0, 1.0)]


@pytest.mark.parametrize("mixture", [None, {"s0": 0.7, "s1": 0.2, "s2": 0.1}])
def test_every_token_is_packed_once(spark, texts, mixture):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = [*texts, "a  b\t\n c   d\n\n\nit's 3"]
    rows = packing.pack(documents(spark, texts), ranks, length=128, mixture=mixture).collect()
    ids = [np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 1], "<u4") for t in texts]
    pieces, sequences = defaultdict(int), defaultdict(int)
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["start"])):
        piece = ids[r["doc_id"]][r["start"] : r["start"] + r["length"]].tobytes()
        assert r["start"] == pieces[r["doc_id"]] and zlib.crc32(piece) == r["ids_crc32"] and bytes(r["tokens"]) == piece
        pieces[r["doc_id"]] += r["length"]
    assert [pieces[i] for i in range(len(texts))] == [len(x) for x in ids]
    for r in sorted(rows, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sequences[r["sequence_id"]]
        sequences[r["sequence_id"]] += r["length"]
    assert all(sequences[k] == 128 for k in range(len(sequences) - 1))
    if mixture:
        first = Counter()
        for r in rows:
            first[r["source"]] += r["length"] * (r["sequence_id"] == 0)
        assert abs(first["s0"] - 0.7 * 128) <= 2
    assert packing.pack(documents(spark, texts).limit(0), ranks).count() == 0


def test_quality_follows_the_labels_text(spark):
    good, bad = [sentence(k, 80) for k in range(60)], [" | ".join(sentence(k, 40).upper().split()) + "!!" for k in range(100, 160)]
    docs = documents(spark, [*good, *bad, None, ""])
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)] + [(500, 1), (1, None)], "doc_id bigint, quality int")
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels))
    scores = {r["doc_id"]: r["score"] for r in scored.collect()}
    assert min(scores[k] for k in range(60)) > max(scores[k] for k in range(60, 120))
    assert scores[120] == scores[121] and 0 <= scores[120] <= 1
    kept = quality.of_good_quality(docs, labels)
    assert kept.columns == docs.columns and kept.where("score = 'x'").count() == kept.count() >= 60
    assert quality.of_good_quality(docs, labels.limit(0)).count() == 122


def test_main_text_drops_what_the_site_repeats(spark):
    page = "<body><div><a href=/>Home</a> all news</div>{}<p>Site notice of the day</p></body>"
    rows = [(i, "http://a.example/x", page.format(f"<div><h1>T{i} &amp; more</h1><p>text {i}<br>goes<b>on</b></div>")) for i in range(8)]
    rows += [(8, None, None), (9, "junk", ""), (10, "http://b.example", "<article><p>kept &lt;b&gt;</p><form>no</form></article><div>no</div><foo")]
    found = {r["page_id"]: r["text"] for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert found == {**{i: f"T{i} & more text {i} goeson" for i in range(8)}, 8: "", 9: "", 10: "kept <b>"}


def test_main_text_keeps_what_articles_and_copied_pages_repeat(spark):
    article = "<body><article><p>text {}</p><ul><li>Yes</li></ul><table><tr><td>2021</td></tr></table></article></body>"
    rows = [(i, "http://a.example/x", article.format(i)) for i in range(6)]
    rows += [(i, "http://b.example/x", f"<head><meta content={i}></head><body><div>one page</div></body>") for i in range(6, 12)]
    # Five of 100 pages have the same cell, and all have the same line at the end.
    rows += [(i, "http://c.example/x", f"<body><div>page {i}</div><div>{'Total' if i < 17 else i}</div><div>end</div></body>") for i in range(12, 112)]
    found = {r["page_id"]: r["text"] for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert found == {
        **{i: f"text {i} Yes 2021" for i in range(6)}, **{i: "one page" for i in range(6, 12)},
        **{i: f"page {i} {'Total' if i < 17 else i}" for i in range(12, 112)},
    }


@pytest.mark.parametrize("html", [
    '<body class="has-sidebar"><p>kept</p></body>', '<article class="post comments-open"><p>kept</p></article>',
    "<html><head><title>t</title><meta name=a><body><p>kept</p>", "<head><title>t</title><p>kept</p>", "<head><link href=a> <b>kept</b>",
])
def test_main_text_of_pages_with_marked_or_unclosed_outer_elements(html):
    assert main_text.main_text(html, set()) == "kept"


@pytest.mark.parametrize("html", [
    "<article><svg-icon></svg-icon><p>kept</p></article>", "<article><title-bar>kept</title-bar></article>",
    "<article><svg class='a>b'/><p>kept</p></article>", "<article><svg viewBox='0'><title>no</title></svg><p>kept</p></article>",
    '<article><h2 id="social-impact">kept</h2></article>', '<article><section id="search-algorithms"><p>kept</p></section></article>',
    '<div class="post"><h2 id="reply-all">kept</h2></div>', '<div>kept</div><article class="comment"><p>no</p></article>',
    '<article>kept<ol class="comment-list"><li>no</li></ol></article>', '<article>ke<span class="advert">no<span>no</span></span>pt</article>',
    "<article>kept <button type=button>no</button></article>", '<article>kept <a class="share">no</article>',
    '<div class="main-nav">no</div><div>kept</div>', '<div class="site-footer">no</div>kept', "<article>kept<img class=ad> </article>",
])
def test_main_text_tells_names_from_topics(html):
    assert main_text.main_text(html, set()) == "kept"


@pytest.mark.parametrize("copies", [300, 9000])
def test_shards_are_even_and_keep_copies_together(spark, texts, copies):
    texts = [*texts[:-1] * 4, *(sentence(k, 5 + k % 40) for k in range(1000)), *["copy of one text"] * copies]
    rows = sharding.shard(documents(spark, texts), 4).collect()
    assert len(rows) == len(texts)
    slots, sizes, places = defaultdict(list), Counter(), defaultdict(set)
    for r in rows:
        text = texts[r["doc_id"]] or ""
        slots[r["shard"]].append(r["slot"])
        sizes[r["shard"]] += r["size"]
        places[text].add(r["shard"])
        assert (r["size"], r["text_crc32"]) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert len(sizes) == 4 and max(sizes.values()) <= 1.001 * min(sizes.values())
    # Only the copies that are more than a shard are spread.
    assert {text for text, found in places.items() if len(found) > 1} == ({"copy of one text"} if copies == 9000 else set())
    assert sharding.shard(documents(spark, []), 4).count() == 0


def test_archives_give_back_every_page(spark, scratch):
    html = ["<p>a</p>", None, "", "<p>a</p>", "é" * 5000, "x\r\n\r\ny", "<p>a</p>"]
    pages = spark.createDataFrame([(10 - i, f"http://x/ {i}\n" if i else None, h) for i, h in enumerate(html)], "page_id bigint, url string, html string")
    warc.write_archives(pages, f"{scratch}/archive")
    found = {r["page_id"]: r for r in warc.read_archives(spark, f"{scratch}/archive").collect()}
    for i, h in enumerate(html):
        payload = (h or "").encode()
        same = min(10 - k for k, other in enumerate(html) if (other or "") == (h or ""))
        r = found[10 - i]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r["record_type"], r["refers_to"]) == (("response", None) if same == 10 - i else ("revisit", same))


def test_recurring_lines_go_from_all_but_one(spark, texts):
    docs = documents(spark, texts)
    found = {r["doc_id"]: r for r in line_templates.without_recurring_lines(docs, count="dropped").collect()}
    assert len(found) == len(texts)
    lined = [i for i, t in enumerate(texts) if t and "all rights" in t]
    assert [found[i]["dropped"] for i in lined] == [0] + [1] * 11
    for i, text in enumerate(texts):
        if i in (32, 33):
            text = ""  # A copy of one long line.
        if i in lined[1:]:
            text = "\n".join(line for line in text.split("\n") if "all rights" not in line)
        assert found[i]["text"] == text
    assert line_templates.without_recurring_lines(docs.limit(0)).count() == 0


def test_long_passages_recur_from_two_documents_on(spark):
    passage, short = sentence(800, 51), sentence(801, 50)
    docs = documents(spark, [f"{sentence(810 + k, 30)}\n{passage}\n{short}" for k in range(2)])
    found = [r["text"] for r in line_templates.without_recurring_lines(docs).orderBy("doc_id").collect()]
    assert found == [f"{sentence(810, 30)}\n{passage}\n{short}", f"{sentence(811, 30)}\n{short}"]


def test_outliers_and_statistics(spark, texts):
    texts = [*texts, *[sentence(k, 70) for k in range(300, 420)], *[" ".join(w + "$$$" for w in sentence(k, 70).split()) for k in range(3)], "a b c a b c a b c\na\na\n\n"]
    found = {r["doc_id"]: r for r in outliers.judge_texts(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        times = Counter(zip(words, words[1:], words[2:]))
        covered = {j for k in range(len(words) - 2) if times[tuple(words[k : k + 3])] > 1 for j in (k, k + 1, k + 2)}
        lines = [line for line in (text or "").split("\n") if line.strip()]
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"], r["n_dup_lines"]) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))
    assert all(found[i]["kept"] for i in range(30)) and not any(found[i]["kept"] for i in range(len(texts) - 4, len(texts)))
    assert outliers.judge_texts(documents(spark, [])).count() == 0


def test_secrets_need_form_or_structure(spark):
    # All credentials below are made up for this test.
    part = lambda data: base64.urlsafe_b64encode(data).decode().rstrip("=")
    token = f"{part(b'{\"alg\":\"none\"}')}.{part(b'{\"sub\":\"made up\"}')}.{part(b'signature')}"
    key = base64.b64encode(b"\x30\x2e\x02\x01\x00\x04\x29" + bytes(41)).decode()
    texts = ["\U0001f600 Password = 'abcd1234'", "api-key: abcdefgh token=short", "AKIA" + "A1" * 8, "f" * 40, token, key, part(bytes(range(48))), None, ""]
    found = [r["spans"] for r in secrets.find_secrets(documents(spark, texts)).orderBy("doc_id").collect()]
    assert found == ["assign:2:22", "", "access:0:20", "hex:0:40", f"signed_token:0:{len(token)}", f"der_key:0:{len(key)}", "", "", ""]


def test_keys_are_found_whatever_their_last_line():
    # Made-up keys of zeros, in lines of 64 characters.
    for size in range(200, 250):
        body = b"\x02\x01\x00\x04\x81" + bytes([size]) + bytes(size)
        data = b"\x30\x82" + len(body).to_bytes(2) + body
        encoded = base64.b64encode(data).decode()
        key = "\n".join(encoded[k : k + 64] for k in range(0, len(encoded), 64))
        for after in ("\n-----END PRIVATE KEY-----", "\nend", ""):
            text = f"-----BEGIN PRIVATE KEY-----\n{key}{after}"
            assert list(secrets.structural_spans(text)) == [(28, "der_key", 28 + len(key))]


@pytest.mark.parametrize("line_break", ["\n", "\\n", "\\r\\n", "\r\n    ", "\n\t"])
def test_keys_are_found_in_escaped_and_indented_lines(line_break):
    # A made-up key of zeros.
    encoded = base64.b64encode(b"\x30\x81\xd0\x02\x01\x00\x04\x81\xca" + bytes(202)).decode()
    key = line_break.join(encoded[k : k + 64] for k in range(0, len(encoded), 64))
    text = f"key: -----BEGIN PRIVATE KEY-----{line_break}{key}{line_break}-----END PRIVATE KEY-----"
    start = text.index(encoded[:64])
    assert list(secrets.structural_spans(text)) == [(start, "der_key", start + len(key))]


def test_public_keys_are_no_secrets():
    # Made-up keys of zeros: an SSH key, and an RSA key with its algorithm and a bit string.
    ssh = b"\0\0\0\x07ssh-rsa\0\0\0\x03\1\0\1\0\0\0\x40" + bytes(64)
    rsa = b"\x30\x52\x30\x0d\x06\x09\x2a\x86\x48\x86\xf7\x0d\x01\x01\x01\x05\x00\x03\x41" + bytes(65)
    assert not [span for data in (ssh, rsa) for span in secrets.structural_spans(base64.b64encode(data).decode())]
