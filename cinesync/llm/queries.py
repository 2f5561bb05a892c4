"""Each operator applied to its whole table; jobs of (spark, root), where root holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesync.llm.bpe import decode_ids, encode_documents
from cinesync.llm.decontamination import hit_words, is_contaminated, with_benchmark_hits
from cinesync.llm.embedding_links import near_duplicate_vectors
from cinesync.llm.html_text import extract_main_text
from cinesync.llm.language import language_predictor
from cinesync.llm.packing import pack_documents
from cinesync.llm.quality import with_quality
from cinesync.llm.ranked_search import rank_documents
from cinesync.llm.sharding import shard_documents
from cinesync.llm.simhash import near_duplicates
from cinesync.llm.warc import page_of, read_archives, sha1_base32, write_archives
from cinesync.session import new_work_dir

TOKENIZER = "byte_bpe_50k.json"
SHARDS = 8


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def encoded_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Encode all documents and decode the ids again; digests let either side be compared elsewhere."""
    path = tokenizer or tokenizer_path()
    encoded = encode_documents(table(spark, root, "documents"), path)
    return encoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(decode_ids(F.col("ids"), path), 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of all pages."""
    return extract_main_text(table(spark, root, "pages").select("page_id", "url", "html")).withColumn(
        "n_chars", F.length("text").cast("long"))


def document_site() -> tuple[Column, Column]:
    """Documents carry no URL: their source stands for the host, its part in one language for the path."""
    return F.col("source"), F.col("lang")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The quality of all documents from their text and their source's record."""
    scored = with_quality(table(spark, root, "documents"), table(spark, root, "labels"), *document_site())
    return scored.select("doc_id", "source", "lang", "quality.*")


def vector_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_duplicate_vectors(table(spark, root, "embeddings"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in eight shards of near equal bytes."""
    return shard_documents(table(spark, root, "documents"), SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document consists of benchmark passages, and of which items."""
    hits = F.col("benchmark_hits")
    names = F.array_join(F.array_sort(F.transform(hits["items"], lambda i: i.cast("string"))), ",")
    return with_benchmark_hits(table(spark, root, "documents").select("doc_id", "text"), table(spark, root, "benchmark")).select(
        "doc_id", hits["n_words"].alias("n_words"), hit_words(hits).alias("n_hit"), F.size(hits["items"]).cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"), is_contaminated(hits).alias("contaminated"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of all documents, learnt from four fifths of them; the rest allows a fair test."""
    docs = table(spark, root, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    predict = language_predictor(docs, ~held_out)
    return docs.select("doc_id", held_out.alias("held_out"), predict("text").alias("found")).select("doc_id", "held_out", "found.*")


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents by fingerprints of three-word shingles."""
    return near_duplicates(table(spark, root, "documents"), shingle_words=3, radius=2)


def archived_pages(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write all pages into web archives and read these back."""
    path = out or new_work_dir(spark, "archives")
    write_archives(table(spark, root, "pages"), path)
    records = read_archives(spark, path)
    return records.select(
        page_of(F.col("record_id")).alias("page_id"), F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(sha1_base32(F.col("payload")), "payload_digest").alias("payload_digest"), "record_type",
        page_of(F.col("refers_to")).alias("refers_to"))


def packed_documents(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Pack all documents into training sequences; one row per piece, with where it comes from and where it went."""
    packed = pack_documents(table(spark, root, "documents"), tokenizer or tokenizer_path())
    before = F.aggregate(F.slice("pieces", 1, F.col("at")), F.lit(0).cast("long"), lambda total, piece: total + piece["length"])
    ids = F.expr("substring(ids, cast(4 * offset + 1 as int), cast(4 * piece.length as int))")
    return (packed.select("*", F.posexplode("pieces").alias("at", "piece")).withColumn("offset", before).select(
        F.col("piece.document").alias("doc_id"), "piece.start", "piece.length", F.crc32(ids).alias("ids_crc32"),
        F.col("piece.tokens").alias("doc_tokens"), "sequence_id", "offset"))


def benchmark_search(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The documents that resemble each benchmark item most."""
    return rank_documents(table(spark, root, "documents"), table(spark, root, "benchmark"), k)
