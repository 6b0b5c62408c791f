"""The text operators against brute force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from storage_ledger.llm import (
    conversations,
    decontamination,
    language_model,
    near_duplicates,
    repeats,
    spelling,
    vector_search,
)
from storage_ledger.llm.decontamination import build_index, contamination, item_phrases, proximity_matches
from storage_ledger.llm.html_text import main_text
from storage_ledger.llm.language_model import score_documents
from storage_ledger.llm.near_duplicates import connected_components, near_duplicate_groups
from storage_ledger.llm.packing import best_cuts, pack_documents
from storage_ledger.llm.quality import document_quality
from storage_ledger.llm.repeats import repeated_spans
from storage_ledger.llm.sharding import balanced_shards
from storage_ledger.llm.url_rules import UrlRule, judge_urls
from storage_ledger.llm.vector_search import nearest_vectors, whole_numbers
from storage_ledger.llm.warc import archive_round_trip

DOCUMENT = "doc_id long, text string, item_id string"  # item_id: a clashing extra column


def documents(spark, texts):
    return spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], DOCUMENT)


def words(count, seed):
    chosen = random.Random(seed)
    return " ".join("".join(chosen.choices("abcdefgh", k=4)) for _ in range(count))


def test_contamination_finds_windows_and_short_items(spark):
    item = words(20, 1)
    texts = [None, "", item, words(50, 2) + " " + item[:64] + " end", words(400, 3), "Two WORDS!"]
    items = spark.createDataFrame(
        [(1, item), (2, "two words"), (3, None), (4, "")], "item_id long, text string"
    )
    got = {r.doc_id: r for r in contamination(documents(spark, texts), items).collect()}
    assert [got[i].n_hit for i in range(6)] == [0, 0, 20, 13, 0, 2]
    assert [got[i].contaminated for i in range(6)] == [False, False, True, True, False, True]
    assert got[5]["items"] == ["2"]
    in_blocks = contamination(documents(spark, texts), items, block_bytes=1)
    assert {r.doc_id: r.n_hit for r in in_blocks.collect()} == {i: r.n_hit for i, r in got.items()}
    assert contamination(documents(spark, texts), items.limit(0)).where("contaminated").count() == 0


def test_contamination_equals_brute_force(spark, monkeypatch):
    chosen, window = random.Random(21), 4
    texts = [" ".join(chosen.choices("aabcde", k=chosen.randrange(40))) for _ in range(60)] + [None]
    tests = [(i % 25, " ".join(chosen.choices("abcdef", k=chosen.randrange(9)))) for i in range(30)]
    want = set()
    for at, text in enumerate(texts):
        held, hit, items = (text or "").split(), set(), set()
        for item, phrase in tests:
            wanted = phrase.split()
            size = min(window, len(wanted))
            for first in range(len(wanted) - size + 1 if size else 0):
                for place in range(len(held) - size + 1):
                    if held[place : place + size] == wanted[first : first + size]:
                        hit |= set(range(place, place + size))
                        items.add(str(item))
        bad = bool(hit) and 3 * len(hit) >= len(held)
        want.add((at, len(held), len(hit), tuple(sorted(items)), bad))
    items = spark.createDataFrame(tests, "item_id long, text string")
    got = contamination(documents(spark, texts), items, window=window, words_per_hit=3)
    assert {(*r[:3], tuple(r[3]), r[4]) for r in got.collect()} == want

    phrases = item_phrases(tests, window)
    segment = decontamination.Segment(build_index(documents(spark, texts).coalesce(1)).first().asDict())

    def places():
        return {pair for found in segment.exact(phrases) for pair in zip(*map(np.ndarray.tolist, found))}

    at_once = places()
    monkeypatch.setattr(decontamination, "PHRASES_AT_ONCE", 7)
    monkeypatch.setattr(decontamination, "PLACES_AT_ONCE", 5)
    assert at_once and places() == at_once


def test_proximity_ignores_word_order(spark):
    index = build_index(documents(spark, ["a x x b", "b a", "a " + "x " * 9 + "b"]))
    found = proximity_matches(index, item_phrases([(1, "a b")]), distance=3)
    assert {r.doc_id for r in found.collect() if r["items"]} == {0, 1}


def test_near_duplicates_are_grouped_and_others_left(spark):
    base = words(100, 4).split()
    edited = base[:50] + ["new"] + base[50:]
    texts = [words(80, 5), " ".join(base), " ".join(edited), " ".join(base), None, "", "one", "ONE"]
    got = {r.doc_id: r for r in near_duplicate_groups(documents(spark, texts)).collect()}
    assert [got[i].component_id for i in range(8)] == [0, 1, 1, 1, 4, 5, 6, 6]
    assert near_duplicate_groups(documents(spark, ["a"]).limit(0)).count() == 0


def test_near_duplicates_are_found_among_texts_of_one_template(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 1 << 14)  # Several blocks for a bucket.
    # Any two have a similarity of 0.715; ten pairs share six more words and have 0.754.
    template = words(200, 6)
    texts = [f"{template} {words(6, 100 + i)} {words(33, 500 + i)}" for i in range(300)]
    edited = range(0, 300, 30)
    texts += [f"{template} {words(6, 100 + i)} {words(33, 900 + i)}" for i in edited]
    found = near_duplicate_groups(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in found} == dict(enumerate([*range(300), *edited]))


def test_signatures_lose_fewer_pairs_than_the_bands():
    minima, share = near_duplicates.BANDS * near_duplicates.BAND_ROWS, near_duplicates.SIMILARITY_PERCENT / 100
    least = math.ceil((share - near_duplicates.SIGNATURE_SLACK) * minima)
    lost = sum(math.comb(minima, k) * share**k * (1 - share) ** (minima - k) for k in range(least))
    assert lost < (1 - share**near_duplicates.BAND_ROWS) ** near_duplicates.BANDS


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)], "a long, b long")
    assert {r.component for r in connected_components(links).where("node > 0").collect()} == {0}


@pytest.mark.parametrize("frequent", [2, 1000])
def test_repeats_equal_brute_force(spark, monkeypatch, frequent):
    monkeypatch.setattr(repeats, "FREQUENT_DOCUMENTS", frequent)
    monkeypatch.setattr(repeats, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 5000)
    chosen = random.Random(6)
    base = "".join(chosen.choices("abé\0", k=300))
    texts = [None, "", "a" * 200, "a" * 60]
    for i in range(120):
        start = chosen.randrange(200)
        texts.append("".join(chosen.choices("ab", k=9)) + base[start : start + chosen.randrange(100)])
        if i % 3 == 0:  # A third of the documents hold the same passage.
            texts[-1] += base[40:170] + "".join(chosen.choices("ab", k=40))
    rows = repeated_spans(documents(spark, texts), carried=["item_id"]).collect()
    got = {r.doc_id: r for r in rows}
    assert len(rows) == len(texts) and got[0].text is None and got[5].carried.item_id == "x"
    seen: set[bytes] = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        gone = {k + j for k, s in enumerate(strings) if s in seen for j in range(50)}
        seen.update(strings)
        assert bytes(got[i].kept) == bytes(b for k, b in enumerate(data) if k not in gone)
        spans = sum(k - 1 not in gone for k in gone)
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans) == (len(data), len(gone), spans)


def test_repeats_tell_anchors_of_equal_hash_apart():
    texts = np.frombuffer(b"x" * 24 + b"a" * 26 + b"y" * 24 + b"x" * 24 + b"b" * 26 + b"y" * 24, np.uint8).reshape(2, -1)
    numbers = np.zeros(2, np.uint64), np.arange(2), np.ones(2, np.uint32)
    assert repeats.repeated_starts(*numbers, texts).tolist() == [0, 0]
    assert repeats.repeated_starts(*numbers, texts[[0, 0]]).tolist() == [0, 1]


def test_shards_are_contiguous_and_balanced(spark):
    texts = [None, "", *("x" * (i % 90) for i in range(500))]
    rows = balanced_shards(documents(spark, texts), shards=5).orderBy("doc_id").collect()
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    sizes = [sum(r["size"] for r in rows if r.shard == s) for s in range(5)]
    assert max(sizes) - min(sizes) <= 2 * 98
    for shard in range(5):
        slots = [r.slot for r in rows if r.shard == shard]
        assert slots == list(range(len(slots)))


@pytest.mark.parametrize("block_bytes", [20_000, 1 << 27])
def test_archives_return_every_page(spark, block_bytes):
    chosen = random.Random(4)
    inner = "WARC/1.1\r\nWARC-Record-ID: <urn:page:99>\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    parts = ["\r", "\n", "\r\n", "\r\n\r\n", "WARC/1.1", "WARC/1.1\r\n", "x", "é" * 40, inner]
    pages = [None, "", "x" * 150, "x" * 150, "x" * 99, "x" * 99, "\r\n\r\nWARC/1.1", "\r\nWARC/1.1\r\n"]
    pages += ["".join(chosen.choices(parts, k=chosen.randrange(12))) for _ in range(150)]
    urls = ["u v", None, "x://WARC/1.1"]
    frame = spark.createDataFrame([(i, urls[i % 3], p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)
        rows = archive_round_trip(frame.coalesce(2)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert sorted(r.page_id for r in rows) == list(range(len(pages)))
    for row in rows:
        payload = (pages[row.page_id] or "").encode()
        first = (pages[row.page_id] or "") in pages and pages.index(pages[row.page_id])
        again = len(payload) >= 100 and first < row.page_id
        assert (row.payload_digest, row.payload_bytes) == (hashlib.sha256(payload).hexdigest(), len(payload))
        assert (row.record_type, row.refers_to) == (("revisit", first) if again else ("response", None))


def test_main_text_leaves_out_boilerplate():
    page = (
        "<html><head><title>t</title></head><body><nav><a>Home</a></nav><div class='ad'>Buy</div>"
        "<article><h1>A &amp; b</h1><p>Some <b>bold</b>\n text.<p>More.<div class=comments>me too</div>"
        "</article><script>x='</p>'</script><footer>(c)</footer>"
    )
    assert main_text(page) == "A & b Some bold text. More."
    assert main_text(None) == main_text("") == main_text("<nav>x</nav>") == ""


def test_main_text_keeps_all_content_regions():
    one, two = words(30, 10), words(24, 11)
    for tag in ("div", "section", "article"):
        page = f"<body><div><a>Home</a><a>News</a></div><{tag}><p>{one}</p></{tag}><{tag}><p>{two}</p></{tag}></body>"
        assert main_text(page) == f"{one} {two}"


def test_main_text_knows_omitted_end_tags():
    text = words(30, 14)
    assert main_text(f"<head><title>t</title><body><article><p>{text}") == text
    assert main_text(f"<title>t</title><p class=ad>Buy now<p>{text}") == text
    assert main_text(f"<ul><li class=ad>Buy now<li>{text}<ul><li>One</ul><li>Two</ul>") == f"{text} One Two"
    assert main_text(f"<table><tr><td class=ad>Buy now<td>{text}<tr><td>42</table>") == f"{text} 42"


def test_main_text_keeps_short_lines_of_the_content():
    text, menu = words(60, 15), "<div><a href=/>Home</a> <a href=/n>News</a></div>"
    for page, want in [
        (f"<div>{menu}<div>{text}</div><div>Short end.</div></div>", f"{text} Short end."),
        (f"Intro sentence.{menu}<div>{text}</div>Closing words.", f"Intro sentence. {text} Closing words."),
        (f"<h1>Heading</h1>{menu}<div><p>{text}</p></div>", f"Heading {text}"),
        (f"{menu}<table><tr><td>{text}</td><td>42</td></tr></table>", f"{text} 42"),
    ]:
        assert main_text(f"<html><head><title>t</title></head><body>{page}</body></html>") == want


def test_main_text_keeps_articles_in_marked_layouts():
    text, rest = words(60, 12), words(20, 13)
    article = f"<article><p>{text}</p><section id='related-work'><p>{rest}</p></section></article>"
    for name in ("layout has-sidebar", "no-sidebar", "sidebar-layout"):
        assert main_text(f"<div class='{name}'>{article}</div>") == f"{text} {rest}"
    others = f"<div class='related'><article><p>{words(90, 14)}</p></article></div>"
    assert main_text(article + others) == f"{text} {rest}"


@pytest.mark.parametrize("block_rows, group_bytes", [(8192, 32 << 20), (16, 1)])
def test_nearest_vectors_equal_brute_force(spark, monkeypatch, block_rows, group_bytes):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", block_rows)
    chosen = np.random.default_rng(8)
    vectors = [(i, row.tolist()) for i, row in enumerate(chosen.normal(0, 0.1, (300, 6)))]
    vectors += [(300, vectors[0][1]), (301, None), (302, [None] * 6), (303, [float("nan")] * 6)]
    table = whole_numbers(spark.createDataFrame(vectors, "vec_id long, embedding array<float>"))
    numbers = {r.vec_id: np.array(r.numbers) for r in table.collect()}
    assert len(numbers) == 301
    want = set()
    for query in range(0, 301, 50):
        best = sorted((-int(numbers[query] @ v), i) for i, v in numbers.items() if i != query)[:5]
        want |= {(query, rank + 1, i, -score) for rank, (score, i) in enumerate(best)}
    got = nearest_vectors(table.where("vec_id % 50 = 0"), table, group_bytes=group_bytes)
    assert {tuple(r) for r in got.collect()} == want


def test_quality_tells_held_out_documents_apart(spark):
    texts = [words(60, i) if i % 2 else words(60, i).replace(" ", "*** ") for i in range(400)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id long, quality int")
    rows = document_quality(documents(spark, [*texts, None, ""]), labels).collect()
    held = [r for r in rows if r.held_out and r.doc_id < 400]
    assert len(rows) == 402 and sum(r.predicted == r.doc_id % 2 for r in held) >= 0.95 * len(held)


def test_packed_ids_restore_every_document(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no tokenizers")
    path = f"{folder}/byte_bpe_50k.json"
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(path)
    texts = [None, "", "It's  done.\n\n He'll see 42!", "x " * 3000, *(words(90, i) + "." for i in range(40))]
    rows = pack_documents(documents(spark, texts), path, room=256).collect()
    for i, text in enumerate(texts):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        ids = plain.encode(text or "", add_special_tokens=False).ids + [1]
        assert b"".join(bytes(r.ids) for r in pieces) == np.array(ids, "<u4").tobytes()
    for sequence in {r.sequence_id for r in rows}:
        assert sum(r.length for r in rows if r.sequence_id == sequence) <= 256


def test_best_cuts_prefer_full_sequences():
    places = np.array([0, 4, 6, 10, 14, 20])
    assert [places[i] for i in best_cuts(places, np.zeros(6, int), 10)] == [10, 20]


def test_url_rules(spark):
    urls = [None, "no scheme", "http://A.example.org/es/x?q", "http://b.org/en/1", "http://com.net/fr/", "x://org"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [UrlRule("org/", "allow"), UrlRule("example.org/es/", "block")]
    got = {r.page_id: (r.host, r.rule, r.verdict) for r in judge_urls(pages, rules, "block").collect()}
    assert got[2] == ("a.example.org", "example.org/es/", "block")
    assert got[3] == ("b.org", "org/", "allow")
    assert got[0] == got[1] == ("", None, "block") and got[5] == ("org", None, "block")
    assert judge_urls(pages, []).where("rule is not null").count() == 0


def test_url_rules_without_ascii_tokens(spark):
    pages = spark.createDataFrame([(0, "http://пример.рф/x"), (1, "http://b.org/"), (2, None)], "page_id long, url string")
    rules = [UrlRule("рф", "block"), UrlRule("b.org", "block")]
    got = {r.page_id: r.rule for r in judge_urls(pages, rules).collect()}
    assert got == {0: "рф", 1: "b.org", 2: None}


def test_spelling_variants_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK_WORDS", 8)  # Large blocks are dealt into parts.
    chosen = random.Random(11)
    stems = ["".join(chosen.choices("abé", k=7)) for _ in range(12)]
    counts = Counter({stem: 10 ** (i % 4) for i, stem in enumerate(stems)})
    for stem in stems:
        for at in range(len(stem) + 1):  # Made-up typing errors.
            counts.update({stem[:at] + stem[at + 1 :], stem[:at] + "b" + stem[at:], stem[:at] + "ÿ" + stem[at + 1 :]})
    counts.update({"x" * 3000: 20, "x" * 3001: 2})
    texts = [" ".join([word] * n) for word, n in counts.items()]
    got = {r.word: r for r in spelling.spelling_variants(documents(spark, [*texts, None, ""]), min_count=1).collect()}

    def near(a, b):
        if len(a) > len(b):
            a, b = b, a
        same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
        return a != b and len(b) - len(a) < 2 and a[same + (len(a) == len(b)) :] == b[same + 1 :]

    known = {word: n for word, n in counts.items() if len(word) >= 7}
    assert set(got) == set(known)
    forms = {}
    for word, n in known.items():
        others = sorted((-m, other) for other, m in known.items() if near(word, other))
        form = others[0][1] if others and -others[0][0] >= 10 * n else None
        forms[word] = form
        assert (got[word].form, got[word].n, got[word].n_near) == (form, n, len(others))
        assert got[word].form_n == (known[form] if form else None)
    for word in known:
        root = word
        while forms[root]:
            root = forms[root]
        assert got[word].root == root


def discounted(counts):
    few = [sum(n == k for n in counts) for k in range(1, 5)]
    return language_model.discounts(*few)


def test_document_scores_equal_brute_force(spark, monkeypatch, scratch):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 500)  # Several blocks and shards.
    chosen = random.Random(12)
    texts = [" ".join(chosen.choices("The of a bb cc dd ee ff gg".split(), [9, 7, 5, 3, 2, 2, 1, 1, 1], k=30)) for _ in range(80)]
    texts += [None, "", "unknown words", "the  THE\n"]
    documents_ = documents(spark, texts)
    rows = score_documents(documents_, f"{scratch}/model", F.col("doc_id") % 4 < 3).collect()
    tokens = [["end", *(text or "").lower().split(), "end"] for text in texts]
    learnt = [t for i, t in enumerate(tokens) if i % 4 < 3]
    count = Counter(word for t in learnt for word in t[1:])
    pairs = Counter(pair for t in learnt for pair in zip(t, t[1:]))
    follows = Counter(word for _, word in pairs)
    off, off_alone = discounted(pairs.values()), discounted(follows.values())

    def alone(word):
        left = sum(off_alone[min(n, 3)] for n in follows.values())
        return (follows[word] - off_alone[min(follows[word], 3)] + left / (len(count) + 1)) / len(pairs)

    def likely(before, word):
        after = [n for (first, _), n in pairs.items() if first == before]
        if not after:
            return alone(word)
        left = sum(off[min(n, 3)] for n in after)
        return (pairs[before, word] - off[min(pairs[before, word], 3)] + left * alone(word)) / sum(after)

    for before in ("end", "the", "never met"):
        assert sum(likely(before, word) for word in [*count, "never met"]) == pytest.approx(1)
    assert len(rows) == len(texts)
    for row in rows:
        words_ = tokens[row.doc_id]
        assert (row.n_tokens, row.train_tokens) == (len(words_) - 1, count.total())
        assert row.n_known == sum(word in count for word in words_[1:])
        assert row.score == pytest.approx(sum(math.log10(likely(*pair)) for pair in zip(words_, words_[1:])))
        base = sum(math.log10((count[word] + 1) / (count.total() + len(count) + 1)) for word in words_[1:])
        assert row.base_score == pytest.approx(base)
    again = score_documents(documents_, f"{scratch}/model").collect()
    assert {r.doc_id: r.score for r in again} == pytest.approx({r.doc_id: r.score for r in rows})


def cheapest_repair(kinds):
    """Cost and edits by trying all edits up to a length, cheapest first."""
    rows = [(kind.lower(), kind == "x", kind.isupper()) for kind in kinds]
    found, queue = {}, [(0, "", 0, "")]
    while queue:
        cost, edits, done, roles = heapq.heappop(queue)
        if done == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits
        # What can follow depends on the last role only.
        state = done, roles[-1:], len(roles) == 1
        if not re.fullmatch("s?(ua)*u?", roles) or found.setdefault(state, (cost, edits)) != (cost, edits):
            continue
        for role in "ua":
            heapq.heappush(queue, (cost + 3, edits + "I", done, roles + role))
        if done < len(rows):
            role, gone, cut = rows[done]
            heapq.heappush(queue, (cost + 4, edits + "D", done + 1, roles))
            if not gone:
                heapq.heappush(queue, (cost + 3 * cut, edits + "K", done + 1, roles + role))
                for other in "ua":
                    heapq.heappush(queue, (cost + 3 + 3 * cut, edits + "R", done + 1, roles + other))


def test_cheapest_edits_equal_a_search():
    chosen = random.Random(13)
    for length in [0, 1, 2, 3, 5, 8, 13, 40]:
        for _ in range(25):
            kinds = "".join(chosen.choices("suaoSUAOx", k=length))
            assert conversations.cheapest_edits(conversations.parsed(kinds)) == cheapest_repair(kinds)


def test_repaired_conversations(spark):
    # Made-up chat turns with deliberate faults.
    turns = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello."),
        (2, None, "system", "Be kind."), (2, 1, "user", "Why?"), (2, 1, "user", "Why?"), (2, 4, "user", "So"),
        (3, 7, None, None),
        *((4, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(301)),
    ]
    frame = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, place string")
    report, repaired = conversations.repair_conversations(frame.repartition(7))
    got = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert got[1] == (0, 0, 0, 0, 0, 0, "KK")
    assert got[2] == (2, 0, 1, 1, 2, 10, "KKDR")
    assert got[3] == (0, 1, 0, 0, 0, 4, "D")
    assert got[4] == (0, 0, 0, 0, 0, 3, "K" * 301 + "I")
    rows = sorted(tuple(r) for r in repaired.where("conv_id = 2").collect())
    assert rows == [(2, 0, "K", "system", "Be kind."), (2, 1, "K", "user", "Why?"), (2, 2, "R", "assistant", "So")]
    digests = {r.conv_id: r.sha256 for r in conversations.text_digests(repaired).collect()}
    lines = [f"{role}:{text}" for _, _, role, text in turns[6 + 1 :]] + ["assistant:"]
    assert digests[4] == hashlib.sha256("\n".join(lines).encode()).hexdigest() and 3 not in digests
    empty = conversations.repair_conversations(frame.limit(0))
    assert [df.count() for df in empty] == [0, 0]
