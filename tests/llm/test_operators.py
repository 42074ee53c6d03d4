"""Corpus operators on small made-up rows, against plain restatements and round trips.

The rows hold nulls, empty and long texts, ties, repeated rows and extra columns
whose names the operators use themselves.
"""

import collections
import itertools
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpdata.llm import (benchmark_leaks, html, mixing, near_copies, personal, quality, sharding, simple8b, tokens,
                          urls, warc)
from corpdata.llm.common import likely_among, scratch_path
from corpdata.sources.store import Warehouse

DOCS = "doc_id long, text string, source string, shard string, n string, id string"


def _text(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefg", k=rng.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    base = _text(1, 120)
    near = [" ".join("edit" if i == k * 7 else w for i, w in enumerate(base.split())) for k in range(12)]
    return [None, "", "  \n ", "one two", "One two", base, base, base.upper(), *near, _text(2, 30_000),
            "same words again and again " * 40, "line of five plain words\n" * 3 + _text(3, 40), "é ß 漢字 \U0001F600 x y z"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 5 == 0 else f"s{i % 3}", "x", "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCS)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_measures(docs, texts):
    for r in quality.rule_ledger(docs).collect():
        text, w = texts[r.doc_id] or "", _words(texts[r.doc_id])
        grams = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
        counts = collections.Counter(grams)
        covered = {i + k for i, g in enumerate(grams) if counts[g] > 1 for k in range(5)}
        lines = [x for x in text.split("\n") if _words(x)]
        assert (r.n_words, r.word_chars, r.n_dup_lines, r.n_repeat_words) == (
            len(w), sum(map(len, w)), len(lines) - len(set(lines)), len(covered))


def test_ablation_matches_policies_without_a_rule(docs):
    ledger = quality.rule_ledger(docs)
    kept = {r.rule: r.n_failed_alone for r in quality.ablation(ledger, quality.STANDARD).collect()}
    count = lambda rules: ledger.where(quality.Policy("", rules).keeps(F.col("failed"))).count()
    for rule in ("few_words", "repeated_windows"):
        rest = tuple(r for r in quality.RULES if r != rule)
        assert count(rest) - count(tuple(quality.RULES)) == kept.get(rule, 0)
    assert quality.keep_good(docs).columns == docs.columns


def test_shards_are_even_and_stay_put(spark, docs, empty):
    many = spark.range(3000).select(F.col("id").alias("doc_id"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("text"))
    warehouse = Warehouse(spark, scratch_path(spark, "test-shards"))
    first = sharding.shard_records(many, warehouse, 4).collect()
    sizes = collections.Counter()
    for r in first:
        sizes[r.shard] += r.size
    assert max(sizes.values()) - min(sizes.values()) < 60
    for s in range(4):
        assert sorted(r.slot for r in first if r.shard == s) == list(range(sum(r.shard == s for r in first)))
    before = {r.doc_id: r.shard for r in first}
    moved = sum(r.size for r in sharding.shard_records(many, warehouse, 5).collect() if before[r.doc_id] != r.shard)
    assert 0.15 < moved / sum(sizes.values()) < 0.25  # a fifth goes to the new shard
    assert sharding.shard_records(docs, Warehouse(spark, scratch_path(spark, "t")), 4).count() == docs.count()
    assert sharding.shard_records(empty, Warehouse(spark, scratch_path(spark, "t")), 4).count() == 0


def test_near_copies_match_all_pairs(docs, texts, empty):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for t in texts:
        w = _words((t or "").translate(lower))
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                x, y = sorted((group[a], group[b]))
                group = [x if g == y else g for g in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_copies.near_copy_groups(docs, 4, 85).collect()}
    assert found == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert near_copies.near_copy_groups(empty).count() == 0


@pytest.mark.parametrize("rounds", [0, 2])
def test_near_copies_in_many_fragments(spark, monkeypatch, rounds):
    monkeypatch.setattr(near_copies, "FRAGMENT_SHINGLES", 300)
    monkeypatch.setattr(near_copies, "STAR_ROUNDS", rounds)
    rng = random.Random(8)
    shared = _text(70, 40).split()
    texts = []
    for i in range(12):
        base = _text(80 + i, 60).split() + shared
        for _ in range(5):
            copy = list(base)
            for _ in range(rng.randint(0, 5)):
                copy[rng.randrange(len(copy))] = "edit" + str(rng.random())
            texts.append(" ".join(copy))
    sets = [{tuple(w[i:i + 4]) for i in range(len(w) - 3)} for w in map(_words, texts)]
    group = list(range(len(sets)))
    for a, b in ((a, b) for a in range(len(sets)) for b in range(a)):
        if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            x, y = sorted((group[a], group[b]))
            group = [x if g == y else g for g in group]
    assert 12 < len(set(group)) < 60
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    assert {r.doc_id: r.component_id for r in near_copies.near_copy_groups(docs, 4, 80).collect()} == dict(enumerate(group))


def test_more_fragments_make_no_more_pairs(spark, monkeypatch):
    passages = [_text(200 + i, 30) for i in range(10)]
    texts = [" ".join(some) for some in itertools.combinations(passages, 3)]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    checked, linked = [], near_copies.linked

    def counted(pairs, parts, percent):
        checked.append(pairs.count())
        return linked(pairs, parts, percent)

    monkeypatch.setattr(near_copies, "linked", counted)
    monkeypatch.setattr(near_copies, "STAR_ROUNDS", 0)
    for size in (1_000_000, 200):
        monkeypatch.setattr(near_copies, "FRAGMENT_SHINGLES", size)
        groups = near_copies.near_copy_groups(docs).collect()
        assert all(r.doc_id == r.component_id for r in groups)
    assert checked[0] == checked[1] < len(texts)


def test_a_fragment_takes_little_more_memory_than_its_shingles(monkeypatch):
    monkeypatch.setattr(near_copies, "PAIRS_AT_ONCE", 20_000)
    rng, docs, each = np.random.default_rng(4), 2_000, 200
    grams = np.sort(rng.integers(0, 2 ** 63, docs * each // 2)[rng.integers(0, docs * each // 2, (docs, each))], axis=1)
    ids = np.arange(docs)
    part = pa.table({"id": ids, "n": np.full(docs, each), "fragment": np.zeros(docs, np.int32),
                     "grams": pa.ListArray.from_arrays(np.arange(docs + 1, dtype=np.int32) * each, grams.ravel())})
    labels = pa.table({"id": ids, "component": ids, "own": rng.random(docs), "first": np.full(docs, each // 5),
                       "sketch": [bytes(near_copies.SKETCH_BITS // 8)] * docs})
    pairs = pa.table({"a": ids, "b": ids[::-1]})
    for step in (lambda: near_copies._common_shingles(part, pairs), lambda: near_copies._level_counts(part),
                 lambda: near_copies._pairs_in_fragment(part, labels, 80),
                 lambda: near_copies._best_partners(part, labels, 80)):
        tracemalloc.start()
        step()
        peak = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak < 4 * grams.nbytes


def test_few_other_rows_are_let_through_without_a_shuffle(spark):
    rows, wanted = spark.range(-20_000, 20_000), spark.range(-20_000, 20_000, 100)
    found = {r.id for r in likely_among(rows, "id", wanted, 400).collect()}
    assert found >= set(range(-20_000, 20_000, 100)) and len(found) < 4_000
    plan = likely_among(rows, "id", wanted, 400)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan.split("BroadcastExchange")[0]
    assert likely_among(rows, "id", wanted.limit(0), 0).isEmpty()


def test_near_copies_of_few_words(spark):
    for texts in (["x"], ["x", "X", "y"], ["a b c d e", "a b c d f"]):  # single shingles, wherever they lie in the order
        few = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
        first = {t.lower(): i for i, t in reversed([*enumerate(texts)])}
        found = {r.doc_id: r.component_id for r in near_copies.near_copy_groups(few).collect()}
        assert found == {i: first[t.lower()] for i, t in enumerate(texts)}


def test_simple8b_round_trip():
    rng = np.random.default_rng(3)
    for n in (0, 1, 127, 128, 129, 3000):
        for top in (2, 300, 50_000, 2 ** 63):
            values = rng.integers(0, top, n).astype(np.uint64)
            words, blocks = simple8b.encode(values)
            assert (simple8b.decode(words, blocks, n) == values).all()


def test_token_files_hold_what_the_tokenizer_gives(spark, docs, texts, empty):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(tokens.default_tokenizer())
    files = tokens.write_token_files(docs, scratch_path(spark, "test-tokens"), tokens.default_tokenizer(), ["doc_id"])
    at = 0
    for i, r in enumerate(sorted(tokens.decode_documents(files).collect())):
        ids = np.array(plain.encode(texts[i] or "", add_special_tokens=False).ids + [0], "<u4")
        assert tuple(r) == (i, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    none = tokens.write_token_files(empty, scratch_path(spark, "test-tokens"), tokens.default_tokenizer(), ["doc_id"])
    assert tokens.decode_documents(none).count() == 0


def test_mix_stays_within_a_block_of_its_targets():
    weights = {"a": 0.5, "b": 0.3, "c": 0.2}
    share = {s: round(100 * w) for s, w in weights.items()}
    order = sorted((slot, s) for s, slots in mixing.earliest_deadline_first(share).items() for slot in slots)
    seen = collections.Counter()
    for t, (slot, s) in enumerate(order, start=1):
        assert slot == t - 1
        seen[s] += 1
        assert all(abs(seen[x] - share[x] * t / 100) < 1 for x in share)


def test_mix_stays_within_a_block_of_exact_weights_in_long_runs():
    cases = [({i: 5000 for i in range(20)}, dict.fromkeys(range(20), 1.0)),
             ({0: 1, 1: 40_000, 2: 31_000, 3: 7}, {0: 1.0, 1: 40_000.0, 2: 31_000.0, 3: 7.0}),
             ({i: 30 for i in range(1500)}, {i: 30.0 + i % 2 for i in range(1500)}),
             ({0: 9000, 1: 20_000, 2: 500}, {0: 2 ** 0.5, 1: 1.0, 2: 0.3})]
    for blocks, weights in cases:
        found = mixing.schedule(blocks, weights)
        assert sorted(x for slots in found.values() for x in slots) == list(range(sum(blocks.values())))
        left, time, done = dict(blocks), 0.0, dict.fromkeys(blocks, 0.0)
        while left:  # from one source's end to the next, targets grow evenly
            total = sum(weights[s] for s in left)
            span = min((blocks[s] - done[s]) * total / weights[s] for s in left)
            for s in left:
                t = np.arange(np.ceil(time), np.floor(time + span) + 1)
                target = done[s] + (t - time) * weights[s] / total
                assert (abs(np.searchsorted(found[s], t) - target) < 1 + 1e-6).all()
                done[s] += span * weights[s] / total
            time += span
            left = {s: n for s, n in left.items() if n - done[s] > 1e-6}


def test_mix_keeps_every_document(docs, empty):
    found = mixing.mix_sources(docs, {"s1": 3.0, "s2": 1.0}, block_rows=2).collect()
    assert len({r.position for r in found}) == docs.count()
    laid = mixing.lay_out(docs)
    assert laid.columns == docs.columns and laid.count() == docs.count()
    assert mixing.mix_sources(empty).count() == 0


def test_url_rules(spark):
    cases = {None: None, "no scheme": None, "http://example.com": None, "http://A.Example.COM/en/x?y": "example.com/en/",
             "http://www.example.com/en/": "www.example.com/en/", "https://notexample.com/en/": "com/",
             "http://x.net/es/1#t": "net/es/", "http://net/fr/": "net/fr/", "http://x.net/de/": None}
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(cases)] * 200, "page_id long, url string")
    rules = spark.createDataFrame(urls.RULES, "host string, path string, verdict string")
    found = urls.apply_rules(pages, rules, "page_id", ranges=7).collect()
    assert len(found) == 200 * len(cases)
    assert {r.page_id: r.rule for r in found} == dict(enumerate(cases.values()))


def test_archive_round_trip(spark, tmp_path):
    pages = [(1, "http://a/ b", "<p>x</p>"), (2, None, "<p>x</p>"), (3, "u", None), (4, "u", ""), (5, "u", "é" * 2_000_000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    warc.write_bundles(warc.link_repeats(df), str(tmp_path / "w"), "2024-01-01T00:00:00Z")
    found = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in warc.read_bundles(spark, str(tmp_path / "w")).collect()}
    assert found == {1: (8, "response", None), 2: (8, "revisit", 1), 3: (0, "response", None), 4: (0, "revisit", 3),
                     5: (4_000_000, "response", None)}
    at = warc.record_index(spark, str(tmp_path / "w")).where("page_id = 1").first()
    with open(at.file.removeprefix("file:"), "rb") as stream:
        head, block = warc.read_record(stream, at.frame_start, at.frame_bytes, at.offset, at.bytes)
    assert head["WARC-Target-URI"] == "http://a/%20b" and block.endswith(b"<p>x</p>")


def test_page_text_by_markup_and_by_site(spark):
    page = ("<html><head><title>t</title></head><body><nav><a>Menu</a></nav><div class='cookie-notice'>Accept</div><article>"
            "<h1>Head &amp; line</h1><p>One<br>two <b>three<p>Four</p><div class='comments'><p>Nice!</p></div></article>"
            "<footer>End</footer>")
    assert html.main_text(page) == "Head & line\n\nOne two three\n\nFour"
    assert html.main_text(None) == html.main_text("<script>x</script>") == ""
    rows = [(i, f"http://h.org/{i}", f"<div class=top>Our site</div><div class=t><p>Story {i}<p>More {i}</div>"
             "<div class=z>All rights kept</div>") for i in range(20)] + [(20, None, None)]
    found = html.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {**{i: f"Story {i}\n\nMore {i}" for i in range(20)}, 20: ""}


def test_repeated_places_go_from_articles_and_stories_beside_them_stay(spark):
    rows = [(i, f"http://h.org/{i}", f"<main><div class=t><p>Story {i}</div><div class=z>Write to us</div></main>") for i in range(9)]
    rows += [(i, f"http://t.org/{i}", f"<article class=x>Teaser</article><div class=s>Story {i}</div>") for i in range(9, 18)]
    found = html.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Story {i}" for i in range(18)}


def test_boilerplate_goes_whatever_the_size_of_the_site(spark):
    rows = [(i, f"http://h.org/{i}", f"<div class=t>Story {i}</div>" + "<div class=z>All rights kept</div>" * (i < 10)) for i in range(1000)]
    found = html.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"Story {i}" for i in range(1000)}


def test_pseudonyms_keep_format_and_links(spark):
    # made-up personal data
    text = "card 4539 1488 0343 6467, not 4539148803436468; +1 (555) 010-9999, ann.b7@mail.example, 10.2.3.4, 31.12.1999, 1999-12-31"
    rows = [(1, text), (2, "again 4539 1488 0343 6467"), (3, "nothing here"), (4, None), (5, "99.99.2020 and 300.1.1.1")]
    found = {r.doc_id: r for r in personal.replace_personal(spark.createDataFrame(rows, "doc_id long, text string"), "k").collect()}
    new = found[1].text
    assert re.sub("[0-9]", "9", re.sub("[a-z]", "a", new.split("10.2")[0])).startswith("aaaa 9999 9999 9999 9999, aaa 9999148803436468"[:26])
    assert "4539148803436468" in new and "4539 1488 0343 6467" not in new and "ann.b7@" not in new and "010-9999" not in new
    card = re.search(r"card ([0-9 ]+),", new)[1]
    assert found[2].text == f"again {card}"
    digits = [int(c) for c in reversed(card.replace(" ", ""))]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert [found[i].text for i in (3, 4, 5)] == [r[1] for r in rows[2:]]
    assert found[1].n_replaced == 6


def test_pseudonyms_have_no_fixed_key(spark, tmp_path):
    # a made-up card number
    spark.createDataFrame([(1, "4539 1488 0343 6467")], "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    assert len({personal.document_pseudonyms(spark, str(tmp_path)).first().text for _ in range(2)}) == 2


def test_phone_numbers_end_before_other_numbers(spark):
    # made-up personal data
    phones = ["+1 (826) 555-4081", "+33 1 23 45 67 89", "+32 2 555 12 34", "+32 475 12 34 56", "+44 20 7946 0958", "+352 26 12 34"]
    after = ["", " 190.137.223.204", " 2024-05-06", " 31.12.1999"]
    counts = [" 2024", " 150 people"]  # only a known length tells these from a phone number's end
    rows = [(p, a, p + a) for p in phones for a in after + counts * (p != phones[-1])]
    df = spark.createDataFrame(rows, "phone string, after string, text string")
    found = df.select("phone", "after", F.regexp_extract_all("text", F.lit(personal.ANY), F.lit(0)).alias("found")).collect()
    assert {(r.phone, r.after): r.found for r in found} == {
        (p, a): [p] + [a.strip()] * (a in after[1:]) for p, a, _ in rows}
    new = {r.doc_id: r.text for r in personal.replace_personal(
        spark.createDataFrame([(1, phones[0]), (2, phones[0] + after[1])], "doc_id long, text string"), "k").collect()}
    assert new[2].startswith(new[1] + " ") and "190.137" not in new[2]


def test_number_permutation_is_one_to_one(spark):
    df = spark.range(271 * 270).select(personal.permute_number(F.col("id"), 271, 270, "k").alias("n"))
    assert tuple(df.agg(F.count_distinct("n"), F.min("n"), F.max("n")).first()) == (271 * 270, 0, 271 * 270 - 1)


def test_leaks_are_found_reworded_too(spark, empty):
    items = [_text(100 + i, 30) for i in range(20)]
    changed = items[3].split()
    changed[4] = changed[11] = "other"
    docs = [(i, _text(i, 400)) for i in range(60)]
    docs += [(100, _text(500, 90) + " " + items[0].upper() + " " + _text(501, 90)), (101, " ".join(changed)), (102, None), (103, "")]
    benchmark = spark.createDataFrame([*enumerate(items), (50, None), (51, "too short")], "item_id long, text string")
    found = benchmark_leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(100, 0), (101, 3)}
    assert benchmark_leaks.without_leaks(empty, benchmark).count() == 0


def test_rewording_is_found_in_the_latent_space(spark, monkeypatch):
    # made-up topics with two words for each thing; texts on a topic use either
    rng = random.Random(4)
    frame = "if the one with a was by its own and there when of all in this that for some".split()
    def told(topic, form):
        names = [f"{form or rng.choice('ab')}{chr(97 + topic)}{chr(97 + k)}" for k in range(12)]
        rng.shuffle(names)
        return names
    def item(names, answer):
        return " ".join(f"{w} {names[i // 2]}" if i % 2 else w for i, w in enumerate(frame)) + ". " + " ".join(frame[answer:answer + 4])
    items = [item(told(t, form), 2 * t + (form == "b")) for t in range(8) for form in "ab"]
    docs = [" ".join(x for _ in range(8) for x in (*told(t, ""), *rng.sample(frame, 12))) for t in range(8) for _ in range(30)]
    docs.append(item(told(2, "b"), 4))  # item 4, in the other words
    docs, items = (spark.createDataFrame([*enumerate(x)], s) for x, s in (
        (docs, "doc_id long, text string"), (items, "item_id long, text string")))
    def hits():
        return {(r.doc_id, r.item_id) for r in benchmark_leaks.find_leaks(docs, items).collect()}
    assert (240, 4) in hits()
    monkeypatch.setattr(benchmark_leaks, "LEAST_LATENT", 2.0)
    assert (240, 4) not in hits()


def test_short_items_are_found_word_for_word(spark):
    items = [(1, "Who won?"), (2, "blue"), (3, "one two three four"), (4, "Who won?"), (5, _text(3, 20))]
    docs = [(1, "So who WON, then"), (2, "who has won"), (3, "sky blue"), (4, " Blue! "), (5, "zero one two three four"), (6, None)]
    found = benchmark_leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.at_word) for r in found} == {(1, 1, 1), (1, 4, 1), (4, 2, 0), (5, 3, 1)}


def test_leaks_go_by_row_and_not_by_id(spark):
    item, clean = _text(100, 30), _text(5, 60)
    rows = [(None, item, 1), (None, clean, 2), (7, item, 3), (7, clean, 4)]
    left = benchmark_leaks.without_leaks(spark.createDataFrame(rows, "doc_id long, text string, _row long"),
                                         spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted(r._row for r in left.collect()) == [2, 4] and left.columns == ["doc_id", "text", "_row"]


def test_copies_of_many_items_are_found(spark):
    items = [_text(1000 + i, 38) for i in range(1000)]
    docs = [(i, _text(5000 + i, 40) + " " + t + " " + _text(9000 + i, 40)) for i, t in enumerate(items)]
    found = benchmark_leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame([*enumerate(items)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} >= {(i, i) for i in range(1000)}


def test_copies_of_long_and_short_items_are_found(spark):
    long, rare = _text(1, 2000), [_text(50 + i, 5) + f" z{i}" for i in range(20)]
    items = [long, _text(2, 400), *rare]
    docs = [(0, _text(3, 75) + " " + long + " " + _text(4, 90)), (1, _text(5, 7) + " " + items[1]), (2, " ".join(rare))]
    found = benchmark_leaks.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"),
                                       spark.createDataFrame([*enumerate(items)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found if r.share == 1} >= {(0, 0), (1, 1), *((2, i) for i in range(2, 22))}


def test_one_row_of_each_group_of_copies_stays(spark):
    import corpus_pipeline
    a, b, c = (_text(i, 60) for i in range(3))
    rows = [(7, a), (7, a), (3, a), (None, a), (None, b), (None, b), (5, c)]
    found = corpus_pipeline.keep_one_of_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(found.collect(), key=str) == sorted([(3, a), (None, b), (5, c)], key=lambda r: f"Row(doc_id={r[0]}, text={r[1]!r})")


def test_pipeline_stages_chain(spark, small_dir):
    import corpus_pipeline
    found = corpus_pipeline.run(spark, small_dir)
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    n = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).count()
    assert 0.5 * n < found.count() <= n
