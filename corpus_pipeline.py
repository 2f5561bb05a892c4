"""From raw documents to token ids: drop poor text, undetermined languages, copies and benchmark passages, then encode.

Each stage takes what the one before it kept, decides on whole documents and passes their
columns on unchanged; the last one returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesync.llm.bpe import encode_documents
from cinesync.llm.decontamination import is_contaminated, with_benchmark_hits
from cinesync.llm.language import language_predictor
from cinesync.llm.quality import with_quality
from cinesync.llm.queries import document_site, table, tokenizer_path
from cinesync.llm.simhash import keep_one_of_each
from cinesync.session import new_work_dir


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents of good quality, by their text and their source's record."""
    return with_quality(docs, table(spark, sf_dir, "labels"), *document_site()).where("quality.good").select(docs.columns)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language can be told; what their language column says stays as it is."""
    return docs.where(language_predictor(docs, F.lit(True))("text")["accepted"])


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies."""
    return keep_one_of_each(docs, shingle_words=3, radius=2)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that benchmark passages do not make up a twentieth of."""
    found = with_benchmark_hits(docs, table(spark, sf_dir, "benchmark"))
    return found.where(~is_contaminated(F.col("benchmark_hits"))).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The ids of each document, packed as little-endian unsigned 32-bit integers."""
    return encode_documents(docs, tokenizer_path())


STAGES = [
    ("quality", good_quality),
    ("language", known_language),
    ("near copies", without_copies),
    ("benchmarks", without_benchmarks),
    ("encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``, each written as Parquet for the next one."""
    docs = table(spark, sf_dir, "documents")
    path = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
