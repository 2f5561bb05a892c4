"""The queries and the pipeline over a folder of small tables, with their results worked out plainly. All contents are made up."""

from __future__ import annotations

import hashlib
import tempfile
import zlib

import numpy as np
import pytest

import corpus_pipeline
from cinesync.llm import queries
from tests.llm.conftest import sentence
from tests.llm.test_ranked_search import plain_ranking

PASSAGE = sentence(40, 900)
GOOD = {n: f"{sentence(90, n)}. And so home {sentence(90, 500 + n)}." for n in range(60)}
JUNK = {100 + n: f"$$$ {n} >>> " * 40 + "CLICK" for n in range(60)}
OTHERS = {200: GOOD[0], 201: GOOD[1], 202: GOOD[2] + " " + PASSAGE, 203: None, 204: "", 205: "123 456"}
TEXTS = GOOD | JUNK | OTHERS


def sha256(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def root(spark) -> str:
    folder = tempfile.mkdtemp(prefix="small-corpus-")
    chance = np.random.default_rng(1)
    vectors = [(n, chance.normal(size=8).tolist()) for n in range(20)]
    vectors += [(30, [2 * x for x in vectors[3][1]]), (31, None), (32, [0.0] * 8)]
    tables = {
        "documents": ([(n, t, "en", ["a", "b"][n % 2], None) for n, t in TEXTS.items()],
                      "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(n, int(n in GOOD), 0) for n in [*GOOD, *JUNK]], "doc_id long, quality int, toxic int"),
        "benchmark": ([(1, PASSAGE), (2, "home")], "item_id long, text string"),
        "pages": ([(n, f"u{n}", f"<body><nav>menu</nav><article><p>{GOOD[n]}</p></article></body>") for n in range(9)],
                  "page_id long, url string, html string"),
        "embeddings": (vectors, "vec_id long, embedding array<float>"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_encoded_documents(spark, root):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(queries.tokenizer_path())
    ids = {n: plain.encode(t or "", add_special_tokens=False).ids for n, t in TEXTS.items()}
    got = {r.doc_id: tuple(r[1:]) for r in queries.encoded_documents(spark, root).collect()}
    assert got == {n: (len(i), sha256(np.array(i, "<u4").tobytes()), sha256((TEXTS[n] or "").encode())) for n, i in ids.items()}
    taken = {}
    for r in queries.packed_documents(spark, root).collect():
        whole = [*ids[r.doc_id], 0]
        part = np.array(whole[r.start : r.start + r.length], "<u4").tobytes()
        assert (r.doc_tokens, r.ids_crc32) == (len(whole), zlib.crc32(part)) and 0 <= r.offset < 1024
        taken[r.doc_id] = taken.get(r.doc_id, 0) + r.length
    assert taken == {n: len(i) + 1 for n, i in ids.items()}


def test_benchmark_queries(spark, root):
    found = {r.doc_id: r for r in queries.benchmark_overlap(spark, root).collect()}
    assert found.keys() == TEXTS.keys()
    assert found[202].items_sha256 == sha256(b"1,2") and found[202].n_hit == 40 + 1 and found[202].contaminated
    assert found[5].items_sha256 == sha256(b"2") and found[5].n_hit == 1 and found[203].items_sha256 == sha256(b"")
    ranked = sorted(map(tuple, queries.benchmark_search(spark, root, 5).collect()), key=repr)
    assert ranked == plain_ranking(list(TEXTS.items()), [(1, PASSAGE), (2, "home")], 5)


def test_pages_and_archives(spark, root):
    assert {r.page_id: (r.text, r.n_chars) for r in queries.page_texts(spark, root).collect()} == {n: (GOOD[n], len(GOOD[n])) for n in range(9)}
    assert {(r.page_id, r.record_type, r.refers_to) for r in queries.archived_pages(spark, root).collect()} == {
        (n, "response", None) for n in range(9)}


def test_shards_groups_and_languages(spark, root):
    shards = queries.document_shards(spark, root).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in shards} == {
        n: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for n, t in TEXTS.items()}
    assert {(r.law, r.grown_shard) for r in shards} == {("bytes", None)}
    for shard in {r.shard for r in shards}:
        assert sorted(r.slot for r in shards if r.shard == shard) == list(range(sum(r.shard == shard for r in shards)))
    groups = {r.doc_id: r.component_id for r in queries.document_groups(spark, root).collect()}
    assert (groups[200], groups[201], groups[204]) == (0, 1, 203) and groups[5] == 5
    spoken = {r.doc_id: (r.held_out, r.lang_pred) for r in queries.document_languages(spark, root).collect()}
    assert spoken == {n: (zlib.crc32(str(n).encode()) % 5 == 0, "en" if t and any(c.isalpha() for c in t) else "und") for n, t in TEXTS.items()}


def test_vector_groups(spark, root):
    got = {r.vec_id: tuple(r[1:]) for r in queries.vector_groups(spark, root).collect()}
    assert got == {n: (int(n in (3, 30)), 3 if n == 30 else n, n != 30) for n in [*range(20), 30, 31, 32]}


def test_the_pipeline_keeps_one_clean_copy_of_each_good_text(spark, root):
    kept = {r.doc_id: len(r.ids) for r in corpus_pipeline.run(spark, root).collect()}
    assert kept.keys() == GOOD.keys() and all(kept.values())
