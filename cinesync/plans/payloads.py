"""Jobs over the exported document bodies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinesync import schemas
from cinesync.operators import payloads
from cinesync.sources.catalogue import read_table


def document_schema_check(spark: SparkSession, root: str) -> DataFrame:
    """Exported bodies that are not JSON objects or carry fields the schema does not know."""
    return payloads.schema_problems(read_table(spark, root, "doc_payloads"))


def load_document_payloads(spark: SparkSession, root: str) -> DataFrame:
    """Exported bodies read into the typed document schema; only bodies that fit are kept."""
    typed = payloads.typed_documents(read_table(spark, root, "doc_payloads"))
    return typed.where("fits").select("doc_id", "written_at", *[F.col(c) for c in schemas.DOCUMENT_FIELDS])
