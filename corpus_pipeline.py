"""From raw documents to packed training sequences, one saved step after another.

``STAGES`` lists (name, function) in order. A function takes a session, the
documents that the step before kept, and the folder of corpus tables; ``run``
applies all of them to ``documents.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.mixing import mixed_documents
from quotelake.llm.packing import pack_documents
from quotelake.llm.pseudonyms import pseudonymized
from quotelake.llm.queries import PSEUDONYM_KEY, tokenizer_file
from quotelake.llm.repetition import repetition
from quotelake.llm.simhash import near_duplicates
from quotelake.session import saved


def drop_repetitive(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the repetition rules. Null and empty texts do not."""
    return docs.where(repetition("text")["kept"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near-duplicates: one with the smallest id.

    Rows are told apart by a number of their own, so ids may repeat or be
    missing; a row without an id stays only if none in its group has one. Null
    and empty texts are alike.
    """
    # Saved, since the numbers would change if they were computed again.
    numbered = saved(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("number")), "numbered-documents")
    row = F.struct(F.col("doc.doc_id").isNull().alias("unnamed"), "doc.doc_id", "number")
    groups = near_duplicates(numbered.select(row.alias("row"), "doc.text"), "row")
    single = groups.where(F.col("doc_id") == F.col("component_id")).select(F.col("doc_id.number").alias("of"))
    return numbered.join(single, F.col("number") == F.col("of"), "left_semi").select("doc.*")


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with pseudonyms for personal data. Null and empty texts stay
    as they are."""
    safe = docs.withColumn("text", pseudonymized("text", PSEUDONYM_KEY)["text"])
    return safe.withColumn("n_chars", F.char_length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them.

    Null and empty texts count no words and are drawn like others of their source.
    """
    return mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents and their places in training sequences. Null and empty
    texts are one piece, which holds only the end mark."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", drop_repetitive),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", hide_personal_data),
    ("source mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Packed sequences of the documents in ``folder``, every step saved."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
