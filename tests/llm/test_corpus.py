"""Corpus operators against plain definitions, on small inputs with odd rows."""

from __future__ import annotations

import os
import random
import time
from collections import defaultdict
from hashlib import sha256

import pytest
import tiktoken
from pyspark.sql import functions as F

from clickflow.llm import bpe, fingerprints, mixing, quality, sharding, simhash, url_filter
from clickflow.llm.queries import SITE_RULES, word_count
from tests.llm.brute import ODD_TEXTS, base_counts, components
from tests.llm.brute import simhash as plain_simhash

DOCUMENT = "doc_id long, text string, source string, fingerprint string, size int"


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts with columns whose names are also names of results."""
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "clash", 7) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, DOCUMENT).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENT)


def test_quality_counts_and_verdicts(odd, empty):
    judged = odd.select("doc_id", quality.quality_verdict(F.col("text")).alias("v")).select("doc_id", "v.*")
    found = {r.doc_id: r for r in judged.collect()}
    for i, text in enumerate(ODD_TEXTS):
        assert tuple(found[i])[1:7] == base_counts(text), text
        assert not found[i].kept or not found[i].base_failed
    assert empty.select(quality.quality_verdict(F.col("text"))).count() == 0


def test_lines_are_judged_before_documents():
    rules = quality.LineRules()
    prose = "The committee met on Tuesday and agreed on the plan for the coming year."
    menu = "Home | About | Products | Contact | Login"
    kept = quality.judge(f"{menu}\n{prose}\nNobody had expected such a quick decision.", rules)
    assert kept[-2] and menu not in kept[-1] and prose in kept[-1]
    assert not quality.judge("\n".join([menu, menu.replace("Home", "Start"), "Short words only here."]), rules)[-2]


def test_url_rules(spark):
    urls = [
        None, "", "no scheme", "http://com", "http://com/", "https://Example.COM/en/a?x#y", "https://www.example.com/en/",
        "https://a.www.example.com/en/b", "http://x.net/es/1", "http://x.net/de/1", "http://x.org/en/", "http://notexample.com/en/1",
        "http://example.com/EN/1", "http://example.com?/en/", "http://a://b.net/es/", "http://example.com/en/漢/é#f",
    ]

    def plain(url):
        if url is None or "://" not in url:
            return "", "", None, "allow"
        rest = url.split("://", 1)[1]
        end = min((rest.find(c) for c in "/?#" if c in rest), default=len(rest))
        host, tail = rest[:end], rest[end:]
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
        path = tail[: min((tail.find(c) for c in "?#" if c in tail), default=len(tail))]
        fits = [(len(h + p), h + p, a) for a, h, p in SITE_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fits)[1:] if fits else (None, "allow")))

    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, host string")
    rules = url_filter.build_digest_array(spark, SITE_RULES)
    found = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages, rules, "page_id", "url").collect()}
    assert found == {i: plain(u) for i, u in enumerate(urls)}
    none = url_filter.build_digest_array(spark, [])
    assert {r.verdict for r in url_filter.judge_urls(pages, none, "page_id", "url").collect()} == {"allow"}


def test_colliding_digests_are_told_apart():
    import numpy as np

    keys = np.array([5, 5, 9], "<u8")
    entries = np.frombuffer(b"acom/bnet/aorg/", "u1")
    offsets = np.array([0, 5, 10, 15], "<u8")
    assert url_filter._stored(keys, offsets, entries, 0, b"net/") == b"b"
    assert url_filter._stored(keys, offsets, entries, 0, b"org/") is None


def test_bpe_equals_merging_by_rank(odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    own = bpe.encoder(path)
    known = tiktoken.Encoding("known", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    draw = random.Random(5)
    bits = ["a", "th", "e", " the", "in", "'s", "é", "ß", "漢", "😀", "12", "  ", "\n", "\x1c", "\x85", "\xa0", "==", "<|endoftext|>", ",", "'t", "²", "ª", "\u0301"]
    texts = ["".join(draw.choices(bits, k=draw.randrange(50))) for _ in range(500)] + ["ab" * 9000, "z" * 9000]
    for text in texts:
        assert own.encode(text) == known.encode_ordinary(text)
    ids = odd.select("doc_id", bpe.encode(F.col("text"), path).alias("ids"))
    for r in ids.select("doc_id", "ids", bpe.decode(F.col("ids"), path).alias("data")).collect():
        text = ODD_TEXTS[r.doc_id] or ""
        assert r.ids == known.encode_ordinary(text)
        assert bytes(r.data) == text.encode()
    checked = odd.select("doc_id", bpe.round_trip(F.col("text"), path).alias("r")).select("doc_id", "r.*")
    for r in checked.collect():
        text = ODD_TEXTS[r.doc_id] or ""
        ids = known.encode_ordinary(text)
        joined = ",".join(map(str, ids)).encode()
        assert r[1:] == (len(ids), sha256(joined).hexdigest(), sha256(text.encode()).hexdigest())


def test_very_long_words_take_linear_time():
    own = bpe.encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    word = "".join(random.Random(7).choices("etaoinshrdlu", k=500_000))
    started = time.process_time()
    assert own.decode(own.encode(word)) == word.encode()
    assert time.process_time() - started < 30


def test_mix_meets_targets(spark, odd, empty):
    draw = random.Random(1)
    rows = [(i, draw.choice(["a", "a", "a", "b", "c", None]), draw.randrange(0, 90)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, n int")
    mixed = mixing.mix(docs, "doc_id", "source", F.col("n")).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(3000))
    sizes, taken, target = defaultdict(int), defaultdict(int), {}
    for r in mixed:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    total, expected, full = sum(sizes.values()), {}, set()
    weight = dict(zip(["a", "b", "c", None], [1, 2, 3, 1], strict=True))
    while True:
        rest = total - sum(3 * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in sizes if s not in full)
        expected = {s: 3 * sizes[s] if s in full else rest * weight[s] / open_weight for s in sizes}
        above = {s for s in sizes if s not in full and expected[s] > 3 * sizes[s]}
        if not above:
            break
        full |= above
    for s in sizes:
        assert target[s] == pytest.approx(expected[s])
        assert abs(taken[s] - expected[s]) <= 90
    again = mixing.mix(docs.repartition(7), "doc_id", "source", F.col("n")).collect()
    assert {(r.doc_id, r.copies) for r in again} == {(r.doc_id, r.copies) for r in mixed}
    assert mixing.mix(odd, "doc_id", "source", word_count(F.col("text"))).count() == len(ODD_TEXTS)
    assert mixing.mix(empty, "doc_id", "source", F.lit(1)).count() == 0


def test_shards_are_even_and_gapless(spark, odd, empty):
    rows = [(i, "copy " * 30 if i % 3 == 0 else f"text {i} " * (1 + i % 40)) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    placed = sharding.shard(docs, "doc_id", "text").collect()
    sizes, slots = defaultdict(int), defaultdict(list)
    for r in placed:
        assert r["size"] == len(rows[r.doc_id][1]) + 1
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert sorted(sizes) == list(range(16))
    assert max(sizes.values()) - min(sizes.values()) < 0.05 * sum(sizes.values()) / 16
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    small = sharding.shard(odd, "doc_id", "text").collect()
    assert sorted(r.doc_id for r in small) == list(range(len(ODD_TEXTS)))
    assert sharding.shard(empty, "doc_id", "text").count() == 0


@pytest.mark.parametrize("longest_list", [1, 2_000])
def test_near_fingerprints_link_completely(spark, longest_list):
    draw = random.Random(longest_list)
    prints = []
    for _ in range(12):
        centre = draw.getrandbits(64)
        prints += [centre]
        for _ in range(15):
            prints.append(draw.choice(prints[-2:]) ^ sum({1 << draw.randrange(64) for _ in range(draw.choice([2, 3, 4]))}))
    prints = sorted(set(prints))
    signed = {p - (1 << 64) if p >> 63 else p: p for p in prints}
    links = simhash.near_links(spark.createDataFrame([(s,) for s in signed], "f long"), longest_list).collect()
    assert all((signed[r.a] ^ signed[r.b]).bit_count() <= 3 for r in links)
    found = {r.node: r.component for r in simhash.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {s: found.get(s, s) for s in signed} == components(signed)


def test_near_duplicate_groups(odd, empty):
    found = simhash.near_duplicate_groups(odd, "doc_id", "text").collect()
    prints = {i: plain_simhash(t) for i, t in enumerate(ODD_TEXTS)}
    assert {r.doc_id: r.fingerprint for r in found} == {i: f"{p:016x}" for i, p in prints.items()}
    assert {r.doc_id: r.component_id for r in found} == components(prints)
    assert simhash.near_duplicate_groups(empty, "doc_id", "text").count() == 0


def test_long_texts_without_full_stops_are_cut_by_content(spark):
    draw = random.Random(6)
    words = ["".join(draw.choices("etaoinshrdlu", k=draw.randrange(2, 9))) for _ in range(900)]
    han = "".join(chr(0x4E00 + draw.randrange(400)) for _ in range(4000))
    texts = [" ".join(draw.choices(words, k=1000)), "word " * 800, han, "。".join(han[i : i + 30] for i in range(0, 4000, 30)), "x" * 4000]
    edited = [(t, t[: len(t) * 3 // 4] + "new end " * 100, t[:40] + "put in" + t[40:]) for t in texts]
    prints = spark.createDataFrame(edited, "a string, b string, c string").select("a", *(fingerprints.fingerprint(F.col(c)).alias(f"print_{c}") for c in "abc"))
    near = [fingerprints.likeness(F.col("print_a"), F.col(f"print_{c}")) for c in "bc"]
    for row in prints.select("a", near[0].alias("end"), near[1].alias("start")).collect():
        # A text of one repeated word or letter has few distinct pieces, so each that differs counts for much.
        least = 0.5 if len(set(row.a)) > 9 else 0
        assert row.end > least and row.start > least, row


def test_sketches_give_back_what_differs(spark):
    draw = random.Random(8)
    # Keys as the operator makes them, of invented pieces of text.
    lines = ["".join(draw.choices("abcdefgh ", k=130)) + "." for _ in range(1500)]
    sizes = [(0, 0, 0), (0, 0, 1), (1, 0, 0), (5, 1, 2), (40, 3, 3), (40, 60, 0), (0, 9, 9), (300, 2, 5), (3, 700, 1), (600, 300, 400)]
    texts = []
    for shared, only_a, only_b in sizes:
        chosen = draw.sample(lines, shared + only_a + only_b)
        texts.append(("\n".join(chosen[: shared + only_a]), "\n".join(chosen[:shared] + chosen[shared + only_a :])))
    a, b = F.col("print_a"), F.col("print_b")
    prints = spark.createDataFrame(texts, "a string, b string").select(
        *(fingerprints.piece_keys(F.col(c)).alias(f"keys_{c}") for c in "ab"), *(fingerprints.fingerprint(F.col(c)).alias(f"print_{c}") for c in "ab")
    )
    rows = prints.select("*", fingerprints.differing_keys(a, b).alias("differing"), fingerprints.likeness(a, b).alias("near")).collect()
    for (shared, only_a, only_b), row in zip(sizes, rows):
        assert sorted(row.differing) == sorted(set(row.keys_a) ^ set(row.keys_b))
        assert len(row.differing) == only_a + only_b
        assert row.near == pytest.approx(shared / (shared + only_a + only_b) if shared + only_a + only_b else 1.0)


def test_peeling_succeeds_within_a_sketch_and_reports_when_it_does_not(spark):
    sets = spark.range(300).select("id", fingerprints.piece_keys(F.concat_ws("\n", F.transform(F.sequence(F.lit(1), F.lit(60)), lambda i: F.concat_ws("-", "id", i)))).alias("keys"))
    few = fingerprints.peeled(fingerprints.sketch(F.slice("keys", 1, 5), F.lit(4)))
    many = fingerprints.peeled(fingerprints.sketch(F.col("keys"), F.lit(4)))
    found = sets.select(F.array_sort(few).alias("few"), F.array_sort(F.slice("keys", 1, 5)).alias("put"), many.alias("many")).collect()
    assert all(r.few is None or r.few == r.put for r in found)
    assert sum(r.few is not None for r in found) > 290
    assert all(r.many is None for r in found)
