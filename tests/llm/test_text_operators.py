"""Text operators against brute force, exact round trips and held-out labels, on small made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linkrank.llm import (decontaminate, jaccard_join, language, line_dedup, main_text, neighbours, pieces, repair,
                          sharding, token_files, warc)
from linkrank.session import new_folder

SCHEMA = "doc_id long, text string, row string, doc string, n int"
WORDS = [a + b for a in "ba ce di fo gu ka le mi no ru".split() for b in "lan mor tis ven sur pek".split()]


def made_up_text(rng, count):
    return "".join(rng.choice(WORDS) + rng.choice("    \n") for _ in range(count)).strip()


@pytest.fixture(scope="module")
def texts():
    """Random texts with copies, near copies and shared lines; null, empty, blank, short and very long ones."""
    rng = random.Random(5)
    found = [made_up_text(rng, rng.choice([3, 8, 40, 120])) for _ in range(60)]
    for text in found[:25]:
        words = text.split(" ")
        words[rng.randrange(len(words))] = "changed"
        found += [" ".join(words), text.upper(), text + "\n" + found[-1].split("\n")[0]]
    return found + [None, None, "", " \n\t", "one", "One", "x" * 70_000, made_up_text(rng, 6000), "é 　ß 😀  ▁ <s>"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with repeated and null keys, and columns named like those used inside operators."""
    rows = [(None if k == 7 else 3 if k == 4 else k, t, "r", None, k) for k, t in enumerate(texts)]
    folder = new_folder(spark, "test")
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(folder)
    return spark.read.parquet(folder)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("sharers", [600, 2])
def test_line_dedup_matches_pairwise_comparison(docs, empty, texts, monkeypatch, sharers):
    monkeypatch.setattr(line_dedup, "FEW_SHARERS", sharers)
    seen, expected = [], []
    for text in texts:
        kept = []
        for line in (text or "").split("\n"):
            own = set(line.lower().split(" ")) - {""}
            if not own:
                kept.append(line)
                continue
            if not any(5 * len(own & other) >= 4 * len(own | other) for other in seen):
                kept.append(line)
            seen.append(own)
        expected.append(None if text is None else "\n".join(kept))
    got = {r["n"]: r["kept_text"] for r in line_dedup.remove_repeated_lines(docs).select("doc.n", "kept_text").collect()}
    assert got == dict(enumerate(expected))
    assert line_dedup.remove_repeated_lines(empty).count() == 0


def test_near_duplicates_match_pairwise_comparison(docs, empty, texts):
    sets = []
    for text in texts:
        words = re.findall(r"[^ \t-\r]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    expected = [(k, len(s), group[k]) for k, s in enumerate(sets)]
    for limit in (jaccard_join.REGION_SHINGLES, 200):  # the second one divides large regions
        got = sorted(tuple(r) for r in jaccard_join.near_duplicates(docs, key="n", limit=limit).collect())
        assert got == expected
    assert jaccard_join.near_duplicates(empty).count() == 0


def test_near_duplicates_in_a_region_with_a_large_boundary(spark):
    rng = random.Random(8)
    template = [f"t{k}" for k in range(100)]
    # Made-up pages on one template: similarity 0.6 to each other, and each third has a near copy.
    pages = [template + [f"p{k}w{w}" for w in range(30)] for k in range(24)]
    copies = [(k, page[:-1] + [f"c{copy}"]) for k, page in enumerate(pages) if k % 3 == 0 for copy in range(1 + k)]
    rows = [(k, " ".join(page), k) for k, page in enumerate(pages)]
    rows += [(100 + at, " ".join(page), k) for at, (k, page) in enumerate(copies)]
    rng.shuffle(rows)
    table = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in jaccard_join.near_duplicates(table, limit=1000).collect()}
    assert got == {key: group for key, _, group in rows}


def test_a_region_compares_only_sets_that_can_match(monkeypatch):
    rng = np.random.default_rng(3)
    passages = rng.integers(0, 2**60, (20, 10)).astype(np.uint64)
    # Sets with a similarity of 0.2 by a shared passage, and a near copy of each tenth one.
    sets = [np.unique(np.append(passages[k % 20], rng.integers(0, 2**60, 20).astype(np.uint64))) for k in range(600)]
    sets += [own[1:] for own in sets[::10]]
    compared = []
    shared = jaccard_join.Region.shared
    monkeypatch.setattr(jaccard_join.Region, "shared", lambda region, one, others: (
        compared.append(len(others)), shared(region, one, others))[1])
    assert jaccard_join.join_region(sets) == [*range(600), *range(0, 600, 10)]
    assert sum(compared) < 2 * len(sets)


def test_contamination_matches_a_scan(spark, docs, empty, texts):
    long = next(t for t in texts[40:60] if t and len(t.split()) > 60).split()
    items = [(1, " ".join(long[5:25])), (2, "One"), (3, None), (None, " ".join(long[30:42])), (1, " ".join(long[5:25])), (4, "..")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    find = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "")
    windows = {}
    for item, text in items:
        words = find(lower(text))
        for k in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[k:k + 10]), set()).add(item)
    expected = []
    for text in texts:
        words, hit, found = find(lower(text)), set(), set()
        for window, own in windows.items():
            for k in range(len(words) - len(window) + 1):
                if tuple(words[k:k + len(window)]) == window:
                    hit |= set(range(k, k + len(window)))
                    found |= own
        expected.append((len(words), len(hit), sorted(str(x) for x in found if x is not None)))
    known = decontaminate.benchmark_windows(benchmark)
    for limit in (decontaminate.HASH_SET_LIMIT, 0):
        rows = decontaminate.items_hit(decontaminate.find_benchmark_text(docs, known, limit=limit), known, "n")
        assert {r["n"]: (r["n_words"], r["n_hit"], r["items"]) for r in rows.collect()} == dict(enumerate(expected))
    assert decontaminate.find_benchmark_text(empty, known).count() == 0
    none = decontaminate.benchmark_windows(benchmark.limit(0))
    assert decontaminate.find_benchmark_text(docs, none).where("n_hit > 0").count() == 0


def test_language_of_held_out_texts(spark, empty):
    rng = random.Random(1)
    spell = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(3, 9)))
    words = {lang: [spell() for _ in range(300)] for lang in ("aa", "bb", "cc")}
    rows = [(k, " ".join(rng.choices(words[lang], k=60)), lang) for k in range(120) for lang in words]
    table = spark.createDataFrame(rows, "k int, text string, lang string")
    learnt = language.learn_dictionaries(table.where("k < 80"))
    found = language.classify_languages(table.where("k >= 80"), learnt).select("doc.lang", "lang_pred", "rejected").collect()
    assert np.mean([r["lang"] == r["lang_pred"] and not r["rejected"] for r in found]) > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("12 ..",)], "text string")
    assert {tuple(r)[1:] for r in language.classify_languages(odd, learnt).collect()} == {("und", 0.0, True)}
    assert language.learn_dictionaries(table.limit(0)) == {}
    assert language.classify_languages(empty, learnt).count() == 0


def test_language_of_a_tied_text_is_told_by_all_its_words():
    class Sizes(language._Encoder):
        def __init__(self):
            self.by_lang = {"aa": None, "bb": None}

        def sizes(self, words):
            # The whole text ties; only its last words tell the languages apart.
            whole = len(words.split()) > 64
            return {"aa": 1000, "bb": 1000 if whole else 1000 - 500 * words.count(b"last")}

    assert Sizes().classify("word " * 200 + "last")[0] == "bb"


def test_pieces_equal_the_library(docs, texts):
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    for row in pieces.tokenize_documents(docs, model).select("doc.n", "ids", "decoded").collect():
        ids = library.encode(texts[row["n"]] or "")
        assert row["ids"] == ids and row["decoded"] == library.decode(ids)


def test_token_files_round_trip(spark, docs, empty, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    packed = {k: np.array(library.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for k, t in enumerate(texts)}
    folder = new_folder(spark, "tokens")
    files = token_files.write_token_files(docs, path, folder, key="n")
    rows = sorted(tuple(r) for r in token_files.read_token_files(spark, files, folder).collect())
    start = 0
    for (key, at, count, crc), (k, ids) in zip(rows, packed.items(), strict=True):
        assert (key, at, count, crc) == (k, start, len(ids), zlib.crc32(ids.tobytes()))
        start += count
    assert token_files.write_token_files(empty, path, new_folder(spark, "tokens")).count() == 0


def test_token_encoder_equals_the_library_on_odd_white_space():
    file = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    encoder, pick = token_files.TokenEncoder(file), random.Random(5)
    for _ in range(3000):
        text = "".join(pick.choices("    \n\t\r\u00a0\u3000\x1c\x85aaabb1,'s\u00e9\u4e2d", k=pick.randrange(14)))
        ids = encoder.library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids, repr(text)


def test_grammar_decodes_any_span():
    rng = np.random.default_rng(2)
    tokens = rng.choice(30, 5000, p=np.arange(1, 31)[::-1] / 465).astype(np.uint32)
    cuts = np.array([0, 1, 700, 5000])
    grammar = repair.Grammar.from_bytes(repair.compress(tokens, np.arange(3), cuts).to_bytes())
    assert len(grammar.rules) and (grammar.expand(grammar.symbols) == tokens).all()
    for doc, start, stop in ((0, 0, None), (1, 5, 9), (2, 100, 2000), (2, 4299, 4300), (1, 9, 9)):
        assert (grammar.tokens(doc, start, stop) == tokens[cuts[doc]:cuts[doc + 1]][start:stop]).all()


def test_grammar_leaves_no_frequent_pair():
    rng = np.random.default_rng(3)
    passage = rng.integers(0, 30_000, 4000)
    tokens = np.concatenate([passage, rng.integers(0, 30_000, 50)] * 20).astype(np.uint32)
    symbols = repair.compress(tokens, np.arange(1), np.array([0, len(tokens)])).symbols.astype(np.uint64)
    pairs, uses = np.unique(symbols[:-1] << np.uint64(32) | symbols[1:], return_counts=True)
    assert uses.max() < repair.MIN_USES


def test_shards_are_even_and_without_gaps(docs, empty, texts, monkeypatch):
    monkeypatch.setattr(sharding, "BUCKET_BYTES", 20_000)
    rows = sharding.shuffle_into_shards(docs, 7).select("doc.n", "shard", "slot").collect()
    assert sorted(r["n"] for r in rows) == list(range(len(texts)))
    slots = [sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(7)]
    assert all(s == list(range(len(s))) for s in slots) and len({len(s) for s in slots}) <= 2
    order = [r["n"] for r in sorted(rows, key=lambda r: (r["shard"], r["slot"]))]
    assert sum(a < b for a, b in zip(order, order[1:])) < 0.7 * len(order)
    assert sharding.shuffle_into_shards(empty, 7).count() == 0


def test_main_text_keeps_the_article_only():
    page = """<html><head><title>T</title></head><body><nav><a href=x>Home</a></nav><div class="cookie-notice">We use
    cookies</div><article><h1>Head &amp; line</h1><p>First, with <a href=y>a link</a> and<br>more.<p>Second &lt;one&gt;.
    <aside>Related</aside><ul><li>Item</ul></article><div id="comments"><p>Nice, really nice, so nice, I say.</p></div>
    <form><p>Sign, up, here</p></form><footer>&copy; us</footer></body></html>"""
    assert main_text.extract_text(page) == "Head & line\n\nFirst, with a link and more.\n\nSecond <one>.\n\nItem"
    assert main_text.extract_text(None) == main_text.extract_text("<p> </p>") == ""
    assert main_text.extract_text("plain &eacute; text") == "plain é text"


def test_main_text_inside_a_wrapper_named_like_a_sidebar():
    story = "<p>A long story, told in full.</p><p>It goes on, and ends.</p>"
    text = "A long story, told in full.\n\nIt goes on, and ends."
    for page in (f'<div class="content-sidebar-wrap">{story}<div class="ad">Buy</div></div>',
                 f'<main><div class="has-sidebar"><article>{story}</article></div></main>',
                 f'<article>{story}</article><div class="comments"><article>{"<p>I, too, liked it.</p>" * 9}</article></div>'):
        assert main_text.extract_text(page) == text


def test_archives_round_trip(spark):
    pages = [(5, "http://a/ b", "same"), (2, None, "same"), (9, "http://c", None), (None, "u", ""), (7, "é\n", "own\r\n\r\n"),
             (2, "again", "same"), (8, "big", "x" * 200_000)]
    folder = new_folder(spark, "warc")
    index = warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    rows = warc.read_records(index, folder).collect()
    kinds = sorted((r["page_id"] or 0, r["record_type"], r["refers_to"], r["payload_bytes"]) for r in rows)
    assert kinds == [(0, "revisit", 9, 0), (2, "response", None, 4), (2, "response", None, 4), (5, "revisit", 2, 4),
                     (7, "response", None, 7), (8, "response", None, 200_000), (9, "response", None, 0)]
    assert {bytes(r["payload"]) for r in rows if r["page_id"] == 7} == {b"own\r\n\r\n"}
    assert all(r["payload_digest"] == warc.payload_digest(bytes(r["payload"])) for r in rows if r["payload"] is not None)


def test_nearest_vectors_are_found(spark):
    rng = np.random.default_rng(4)
    vectors = {k: rng.normal(size=8).tolist() for k in range(300)} | {k: [1.0] * 8 for k in range(300, 320)}
    odd = [(900, None), (950, [0.0] * 8), (1000, [float("nan")] * 8), (1050, [None] * 8), (None, [1.0] * 8), (0, vectors[0])]
    table = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    rows = neighbours.nearest(table, lambda k: k % 50 == 0, 5).collect()
    unit = {k: np.array(v) / np.linalg.norm(v) for k, v in vectors.items()}
    hits = 0
    for query in range(0, 320, 50):
        expected = sorted((k for k in vectors if k != query), key=lambda k: (-round(float(unit[k] @ unit[query]), 12), k))[:5]
        hits += len(set(expected) & {r["vec_id"] for r in rows if r["query_id"] == query})
    assert {r["query_id"] for r in rows} == set(range(0, 320, 50)) and hits >= 0.9 * 35
    assert [r["vec_id"] for r in sorted(rows, key=lambda r: r["rank"]) if r["query_id"] == 300] == [301, 302, 303, 304, 305]
    assert neighbours.nearest(table.limit(0), lambda k: k % 50 == 0, 5).count() == 0


def test_walk_goes_on_until_nothing_is_new(spark):
    # A line of vectors that leads, one link after another, from the far side to the query's own side.
    angles = [0.0] + [np.pi - 0.1 * k for k in range(1, 31)]
    codes = spark.createDataFrame([(k, [float(np.cos(x)), float(np.sin(x))]) for k, x in enumerate(angles)],
                                  "id long, code array<double>")
    links = spark.createDataFrame([(k, k + 1) for k in range(30)], "a long, b long")
    found = neighbours._walk(codes.where("id = 0"), links, codes, 3).collect()
    assert {r["id"] for r in found} >= {30, 29, 28}


def test_nearest_among_many_near_copies(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=16) + 1e-5 * rng.normal(size=(400, 16))
    table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    rows = neighbours.nearest(table, lambda k: k % 50 == 0, 5).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 400, 50):
        far = ((unit - unit[query]) ** 2).sum(1)
        hits += len(set(np.argsort(far)[1:6].tolist()) & {r["vec_id"] for r in rows if r["query_id"] == query})
    assert hits >= 0.9 * 40


def test_digest_of_texts_is_stable():
    own = next(jaccard_join.shingle_sets(["a b c d e f"]))
    assert len(own) == 2 and jaccard_join.set_key(own) == int.from_bytes(
        hashlib.blake2b(own.tobytes(), digest_size=8).digest(), "little", signed=True)


def test_results_hold_when_cores_come_and_go(spark, scratch):
    """Files are cut by the cores there are; rows must keep their numbers between jobs all the same."""
    rows = [(k, f"shared line number {k % 40} of this table\nown line {k} {k * k} {k * 7}", None, None, k) for k in range(4000)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(scratch)
    spark.conf.unset("spark.sql.files.minPartitionNum")
    spark.conf.set("spark.sql.files.openCostInBytes", 1)
    try:
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", 2)
        found = line_dedup.remove_repeated_lines(spark.read.parquet(scratch))
        before = found.orderBy("doc.n").select("doc.n", "kept_text").collect()
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", 7)
        again = found.select("*").orderBy("doc.n").select("doc.n", "kept_text").collect()
    finally:
        for name in ("sql.leafNodeDefaultParallelism", "sql.files.openCostInBytes", "sql.files.minPartitionNum"):
            spark.conf.unset(f"spark.{name}")
    assert before == again and sum("shared" in r.kept_text for r in again) == 40
