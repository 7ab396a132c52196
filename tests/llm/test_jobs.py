"""The text jobs and the pipeline's stages over a small folder of tables, made up for the test, with odd rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

import corpus_pipeline
from linkrank.llm import jobs
from linkrank.session import new_folder

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
GERMAN = "der die und nicht ist ein wird auch nach wenn über zwischen haus straße jahr".split()
ENGLISH = "the and of that with from house street year which would there about between people".split()


def _text(chance, words, count):
    return "".join(chance.choice(words) + chance.choice(("", chance.choice(words))) + chance.choice("     \n") for _ in range(count)).strip()


@pytest.fixture(scope="module")
def documents():
    chance = random.Random(8)
    made = [(_text(chance, words, 60 + k % 50), lang) for k in range(40) for words, lang in ((GERMAN, "de"), (ENGLISH, "en"))]
    passage = " ".join(f"item{k}" for k in range(14))
    made += [(made[0][0], "de"), (made[1][0] + " more", None), (f"{made[2][0]}\n{passage}", "de"), (passage.upper(), None)]
    made += [(None, "en"), ("", None), (" \n", None), ("1 2 3", "en"), (_text(chance, ENGLISH, 20_000), "en"), ("short test", "en")]
    return {k: row for k, row in enumerate(made)}


@pytest.fixture(scope="module")
def tables(spark, documents):
    folder = new_folder(spark, "test")
    rows = [(k, text, lang, "made up", None if text is None else len(text)) for k, (text, lang) in documents.items()]
    spark.createDataFrame(rows, DOCUMENTS).coalesce(1).write.parquet(f"{folder}/documents.parquet")
    items = [("b", " ".join(f"Item{k}" for k in range(12))), ("a", "item3 " + " ".join(f"item{k}" for k in range(4, 13))),
             ("c", "Short, test!"), ("d", None), ("e", "")]
    spark.createDataFrame(items, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    pages = [(1, "http://a.example/", "<p>one</p>"), (2, "http://b.example/", "<p>one</p>"), (3, None, None), (4, "x", ""), (5, "y", "é" * 70_000)]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return folder


def _rows(table, key="doc_id"):
    return {row[key]: row for row in table.collect()}


def test_contamination_counts_words_and_names_items(spark, tables, documents):
    found = _rows(jobs.find_contamination(spark, tables))
    assert {k for k, row in found.items() if row.contaminated} == {82, 83, 89}
    digest = lambda items: hashlib.sha256(items.encode()).hexdigest()
    assert (found[83].n_words, found[83].n_hit, found[83].n_items, found[83].items_sha256) == (14, 13, 2, digest("a,b"))
    assert (found[89].n_hit, found[89].items_sha256) == (2, digest("c"))
    assert (found[84].n_words, found[84].n_hit, found[84].items_sha256) == (0, 0, digest(""))
    assert all(row.n_words == len(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (documents[k][0] or "").lower())) for k, row in found.items())


def test_token_files_hold_the_ids_of_the_tokenizer(spark, tables, documents):
    found, start = _rows(jobs.store_tokens(spark, tables)), 0
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for k, (text, _) in documents.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(found[k]) == (k, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_shards_hold_every_document_once(spark, tables, documents):
    found = _rows(jobs.shuffle_documents(spark, tables))
    assert found.keys() == documents.keys()
    slots = {}
    for k, row in found.items():
        data = (documents[k][0] or "").encode()
        assert (row["size"], row.text_crc32, row.law, row.grown_shard) == (len(data) + 1, zlib.crc32(data), "rows", None)
        slots.setdefault(row.shard, []).append(row.slot)
    assert all(sorted(own) == list(range(len(own))) for own in slots.values())
    assert len(slots) == 8 and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_piece_digests_match_the_library(spark, tables, documents):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for k, row in _rows(jobs.encode_documents(spark, tables)).items():
        ids = library.encode(documents[k][0] or "")
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in (",".join(map(str, ids)), library.decode(ids))]
        assert tuple(row) == (k, len(ids), *digests)


def test_near_duplicates_are_grouped(spark, tables, documents):
    found = _rows(jobs.group_near_duplicates(spark, tables))
    assert found[80].component_id == 0 and found[81].component_id == 1
    assert {k for k, row in found.items() if row.component_id != k} == {80, 81, 82} - ({82} if found[82].component_id == 82 else set())
    assert [found[k].n_shingles for k in (84, 85, 86, 87)] == [0, 0, 0, 1]


def test_languages_are_predicted_from_texts(spark, tables, documents):
    found = _rows(jobs.predict_languages(spark, tables))
    assert all(row.held_out == (zlib.crc32(str(k).encode()) % 3 == 1) and 0 <= row.score <= 1 for k, row in found.items())
    assert [found[k].lang_pred for k in (84, 85, 86, 87)] == ["und"] * 4
    assert sum(found[k].lang_pred == documents[k][1] for k in range(80)) >= 78


def test_archived_pages_read_back(spark, tables):
    found = _rows(jobs.archive_pages(spark, tables), "page_id")
    digest = lambda text: base64.b32encode(hashlib.sha1(text.encode()).digest()).decode()
    assert [tuple(found[k])[1:] for k in range(1, 6)] == [
        (10, digest("<p>one</p>"), "response", None), (10, digest("<p>one</p>"), "revisit", 1),
        (0, digest(""), "response", None), (0, digest(""), "revisit", 3), (140_000, digest("é" * 70_000), "response", None)]


def test_pipeline_stages_keep_clean_documents(spark, tables, documents):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    ids = lambda table: {row.doc_id for row in table.select("doc_id").collect()}
    run = lambda name: stages[name](spark, docs, tables)
    for name in list(stages)[:-1]:
        assert run(name).schema == docs.schema
    assert ids(run("languages")) >= set(range(80)) and not ids(run("languages")) & {84, 85, 86, 87}
    assert {80, 81} & ids(run("near duplicates")) == set() and ids(run("near duplicates")) >= {*range(80), 84, 85, 86}
    assert ids(run("contamination")) == documents.keys() - {82, 83, 89}
    assert ids(run("repeated lines")) >= {0, 1, 84, 85, 86} and 80 not in ids(run("repeated lines"))
    assert ids(run("tokens")) == documents.keys()
    nothing = docs.limit(0)
    assert all(stage(spark, nothing, tables).count() == 0 for stage in stages.values())
