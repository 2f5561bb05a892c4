"""Encoding, near copies, benchmark passages, language and quality against plain versions of each."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cinesync.llm.bpe import ChunkEncoder, decode_ids, encode_documents, read_tokenizer, vocabulary
from cinesync.operators.components import connected_components
from cinesync.llm.decontamination import hit_words, is_contaminated, phrases_of, search_texts, with_benchmark_hits
from cinesync.llm.language import UNDETERMINED, language_predictor, training_rows
from cinesync.llm.quality import with_quality
from cinesync.llm.simhash import covering_masks, fingerprint_links, keep_one_of_each, near_duplicates, signed
from tests.llm.conftest import sentence


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_ids_equal_those_of_the_tokenizer_and_decode_to_the_text(documents, texts, tokenizer_file):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer_file)
    for dictionary_bytes in (0, 1 << 20):
        encoded = encode_documents(documents, tokenizer_file, chunk_bytes=256, dictionary_bytes=dictionary_bytes)
        got = encoded.select("doc_id", "ids", decode_ids(F.col("ids"), tokenizer_file).alias("text")).collect()
        want = Counter((i, np.array(plain.encode(t or "", add_special_tokens=False).ids, dtype="<u4").tobytes(), t or "")
                       for i, t in texts)
        assert Counter((r.doc_id, bytes(r.ids), r.text) for r in got) == want


def test_words_are_split_as_the_tokenizer_splits_them(tokenizer_file):
    """Every character between others, random mixes of odd ones, and runs too long for a quick split."""
    encoder = vocabulary(read_tokenizer(tokenizer_file))
    assert encoder.ranked
    chance, odd = random.Random(1), "ab \n\t'.,1é中\u3000\xa0\x85\x1csStT re"
    mixes = ["".join(chance.choices(odd, k=chance.randint(0, 30))) for _ in range(20_000)]
    around = [f"a{c}b {c}1 {c}{c} {c}.  {c}\n" for c in map(chr, range(0x3100))]
    runs = ["\n" * 120_000 + "x", " " * 120_000, "a" * 120_000, "." * 120_000]
    texts = [*mixes, *around, *runs]
    for text, plain in zip(texts, encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)):
        assert encoder.encode(text) == np.array(plain.ids, dtype="<u4").tobytes()


def test_ids_of_documents_may_be_text(spark, tokenizer_file):
    rows = spark.createDataFrame([("a", sentence(900, 6)), ("7", sentence(900, 6)), (None, "x")], "doc_id string, text string")
    assert {r.doc_id: len(r.ids) > 0 for r in encode_documents(rows, tokenizer_file).collect()} == {"a": True, "7": True, None: True}


def test_encoding_an_empty_table_gives_no_rows(no_documents, tokenizer_file):
    assert encode_documents(no_documents, tokenizer_file).count() == 0


def test_known_chunks_are_not_encoded_again(tokenizer_file):
    encoder = ChunkEncoder(read_tokenizer(tokenizer_file), chunk_bytes=256)
    first = encoder.encode([sentence(900, 6).encode()])
    known = dict(encoder.chunks)
    assert len(known) > 5
    assert encoder.encode([sentence(900, 6).encode()]) == first and encoder.chunks == known


def plain_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes: list[int], linked) -> dict[int, int]:
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if linked(a, b) and label[a] > label[b]:
                    label[a], changed = label[b], True
    return label


def test_near_copies_equal_a_comparison_of_all_pairs(documents, texts):
    prints = [plain_fingerprint(t or "") for _, t in texts]
    group = plain_components(sorted(set(prints)), lambda a, b: (a ^ b).bit_count() <= 2)
    smallest = {}
    for (i, _), p in zip(texts, prints):
        smallest[group[p]] = min((x for x in (i, smallest.get(group[p])) if x is not None), default=None)
    got = Counter(tuple(r) for r in near_duplicates(documents).collect())
    assert got == Counter((i, f"{p:016x}", smallest[group[p]]) for (i, _), p in zip(texts, prints))


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_links_join_all_fingerprints_within_the_radius(spark, radius):
    chance = random.Random(radius)
    prints = set()
    for _ in range(12):
        value = chance.getrandbits(64)
        for _ in range(9):
            prints.add(value)
            for _ in range(chance.randint(1, radius + 1)):
                value ^= 1 << chance.randrange(64)
    want = plain_components(sorted(map(signed, prints)), lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= radius)
    table = spark.createDataFrame([(signed(p),) for p in prints], "a long")
    got = {r.node: r.component for r in connected_components(fingerprint_links(table, radius)).collect()}
    assert {p: got.get(p, p) for p in want} == want


def test_some_mask_hides_any_two_bits():
    masks = covering_masks(2)
    assert all(any(not m & (1 << i | 1 << j) for m in masks) for i in range(64) for j in range(i))


def test_components_of_a_chain_a_star_and_repeated_links(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(101, 100), (7, 7), (None, 3), (200, 200)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "x long, y long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}


def test_one_document_of_each_group_stays_with_all_columns(documents):
    kept = keep_one_of_each(documents)
    ids = Counter(r.doc_id for r in kept.collect())
    assert kept.columns == documents.columns
    assert ids[1] == 1 and ids[2] == 0 and ids[9] == 1 and ids[None] == 2
    assert sum(ids[i] for i in (4, 5, 6)) == 1  # no words at all: one group


def plain_hits(text: str | None, items: list[tuple[int, str | None]], window: int) -> tuple[int, int, list[int]]:
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    words, hit, found = split(text), set(), set()
    for item, passage in items:
        own = split(passage)
        size = min(window, len(own))
        phrases = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)} if own else set()
        for at in range(len(words) - size + 1):
            if tuple(words[at : at + size]) in phrases:
                hit.update(range(at, at + size))
                found.add(item)
    return len(words), len(hit), sorted(found)


def test_phrase_search_equals_a_scan_of_every_position():
    chance = random.Random(0)
    for _ in range(25):
        items = [(i, " ".join(chance.choices(["a", "B", "É", "c1"], k=chance.randint(0, 6)))) for i in range(5)]
        texts = [" ".join(chance.choices(["a", "b", "É", "c1", "zz"], k=chance.randint(0, 60))) for _ in range(15)] + [None, "", "a " * 70]
        got = [(n, sum(b - a for a, b in spans), found) for n, spans, found in search_texts(texts, phrases_of(items, 4))]
        assert got == [plain_hits(t, items, 4) for t in texts]


@pytest.mark.parametrize("part_bytes", [8 << 20, 300])
def test_benchmark_passages_in_documents(spark, documents, texts, no_documents, part_bytes):
    items = [(1, sentence(120, 1)[50:200]), (2, None), (None, "the the"), (3, "!!!"), (4, sentence(1, 5)), (4, sentence(1, 5)),
             *[(10 + n, " ".join(sentence(120, 1).split()[5 * n : 5 * n + 20])) for n in range(20)]]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    hits = F.col("benchmark_hits")
    got = with_benchmark_hits(documents, benchmark, part_bytes=part_bytes).select(
        "doc_id", hits["n_words"], hit_words(hits), hits["items"], is_contaminated(hits)).collect()
    usable = [(i, t) for i, t in items if i is not None]
    plain = [(i, *plain_hits(t, usable, 13)) for i, t in texts]
    assert sorted(map(repr, map(tuple, got))) == sorted(repr((i, n, h, f, h > 0 and 20 * h >= n)) for i, n, h, f in plain)
    assert with_benchmark_hits(no_documents, benchmark).count() == 0
    assert with_benchmark_hits(documents, benchmark.limit(0)).where(is_contaminated(hits)).count() == 0


def test_languages_of_held_out_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.pmod("doc_id", F.lit(5)) == 0
    predict = language_predictor(docs, ~held_out)
    right, total = docs.where(held_out & F.col("lang").isNotNull()).select(
        F.avg((predict("text")["lang_pred"] == F.col("lang")).cast("int")), F.count("*")).first()
    assert total > 150 and right > 0.97


def test_copies_do_not_crowd_out_the_other_texts_of_a_language(spark):
    rows = [("en", sentence(5, i)) for i in range(300)] + [("de", sentence(5, 300 + i)) for i in range(40)]
    docs = spark.createDataFrame(rows + [("de", sentence(5, 999))] * 3000, "lang string, text string")
    drawn = training_rows(docs, F.lit(True), "text", "lang", 50, 200)
    assert len(drawn) == len(set(drawn)) and Counter(lang for lang, _ in drawn)["de"] == 41


def test_every_labelled_language_is_learnt(spark):
    cyrillic = str.maketrans("abcdefghij", "абвгдежзик")
    rows = [(f"l{i % 210}", sentence(9, i)) for i in range(210 * 22)] + [("rare", sentence(9, i).translate(cyrillic)) for i in range(5)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    drawn = Counter(lang for lang, _ in training_rows(docs, F.lit(True), "text", "lang", 600, 900))
    assert len(drawn) == 211 and 600 < drawn.total() < 1300
    unseen = spark.createDataFrame([(sentence(9, 9000 + i).translate(cyrillic),) for i in range(20)], "text string")
    predict = language_predictor(docs, F.lit(True))
    assert {r[0] for r in unseen.select(predict("text")["lang_pred"]).collect()} == {"rare"}


def test_texts_without_letters_have_no_language(documents, texts, no_documents):
    predict = language_predictor(documents, F.lit(True))
    got = documents.select("text", predict("text").alias("p")).select("text", "p.*").collect()
    assert len(got) == len(texts)
    for row in got:
        wordless = not any(c.isalpha() for c in row.text or "")
        assert (row.lang_pred == UNDETERMINED) == wordless and 0 <= row.score <= 1
        assert not (wordless and row.accepted)
    untaught = language_predictor(no_documents, F.lit(True))
    assert {r[0] for r in documents.select(untaught("text")["lang_pred"]).collect()} == {UNDETERMINED}


def test_quality_of_held_out_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    scored = with_quality(docs, labels.where("doc_id % 2 = 0"), F.col("source"), F.col("lang"))
    counts = {(r.quality, r.good): r["count"] for r in scored.select("doc_id", "quality.good").join(
        labels.where("doc_id % 2 = 1"), "doc_id").groupBy("quality", "good").count().collect()}
    assert counts.get((1, False), 0) <= 0.02 * counts[1, True] and counts.get((0, True), 0) <= 0.1 * counts[0, False]


def test_quality_keeps_odd_rows_and_shrinks_sparse_sites(spark, documents, texts, no_documents):
    labels = spark.createDataFrame([(1, 1), (9, 1), (10, 0), (7, 0), (7, 0), (None, 1), (3, None)], "doc_id long, quality int")
    scored = with_quality(documents, labels, F.col("source"), F.col("lang"))
    assert scored.count() == len(texts) and set(scored.columns) == set(documents.columns)
    assert all(0 < r.score < 1 for r in scored.select("quality.score").collect())
    for docs, own in ((documents, labels.limit(0)), (no_documents, labels)):
        assert with_quality(docs, own, F.col("source"), F.col("lang")).count() == docs.count()


def test_a_site_with_few_documents_stays_near_the_whole():
    from pyspark.sql import SparkSession

    from cinesync.llm.quality import site_posteriors

    rows = [("good", "x", 4.0)] * 300 + [("bad", "x", -4.0)] * 300 + [("new", "x", -4.0)]
    table = SparkSession.getActiveSession().createDataFrame(rows, "host string, path string, evidence double")
    shift = {r.host: r["shift"] for r in site_posteriors(table).collect()}
    assert shift["bad"] < shift["new"] < 0 < shift["good"]


def test_texts_stay_in_place_where_sites_and_copies_are_few(spark, capsys):
    rows = [(n, " ".join(f"w{n % 30 * 100 + i}" for i in range(40)), "site", "en") for n in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(n, n % 2) for n in range(40)], "doc_id long, quality int")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = keep_one_of_each(docs)
        for result in (kept, with_quality(docs, labels, F.col("source"), F.col("lang"))):
            result.explain()
            assert "SortMergeJoin" not in capsys.readouterr().out
        assert sorted(row.doc_id for row in kept.collect()) == list(range(30))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
