"""The corpus operators applied to a folder of corpus tables.

Each function takes a session and a folder holding ``documents.parquet`` (and,
where named, ``embeddings``, ``pages``), reads the whole table and returns one
row per document, vector, page or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm.extraction import extracted_text
from quotelake.llm.language import fit_text_model, identify_languages
from quotelake.llm.mixing import mix_sources
from quotelake.llm.packing import pack_documents
from quotelake.llm.pseudonyms import pseudonymized
from quotelake.llm.repetition import repetition
from quotelake.llm.simhash import near_duplicates
from quotelake.llm.substrings import remove_repeats
from quotelake.llm.tokens import token_count
from quotelake.llm.vectors import near_duplicate_vectors

CONTEXT_TOKENS = 4096
# Stands in for a deployment's own secret, which callers pass to the operator.
PSEUDONYM_KEY = b"replace with a secret of your own"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts and verdict for every document."""
    docs = _table(spark, folder, "documents")
    return docs.select("doc_id", repetition("text").alias("found")).select("doc_id", "found.*")


def piece_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context."""
    docs = _table(spark, folder, "documents")
    tokens = token_count("text", tokenizer_file("piece_bpe_32k.model"))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return docs.select("doc_id", size.alias("n_bytes"), tokens.alias("n_tokens")).withColumn(
        "over_limit", F.col("n_tokens") > CONTEXT_TOKENS
    )


def pseudonymized_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms."""
    docs = _table(spark, folder, "documents")
    return docs.select("doc_id", pseudonymized("text", PSEUDONYM_KEY).alias("found")).select("doc_id", "found.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix with weighted sources takes."""
    return mix_sources(_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    return pack_documents(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash of every document and the group of near-duplicates it is in."""
    return near_duplicates(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many lie in passages that occur earlier in
    the corpus, and a digest of the words that remain."""
    found = remove_repeats(_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"), "repeats")


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links of every embedding at a cosine of 0.9, and the group it is in."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"))


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every page; the text model learns from labelled documents."""
    model = fit_text_model(_table(spark, folder, "documents"))
    return identify_languages(_table(spark, folder, "pages"), model)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page without what surrounds it, and its length."""
    pages = _table(spark, folder, "pages").select("page_id", "url", extracted_text("html").alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def run_digests(found: DataFrame) -> DataFrame:
    """Per document, the longest of the periodic runs in ``found``, and digests.

    Of runs equally long the first counts, then that of the shorter period.
    """
    runs = F.col("found.runs")
    order = F.transform(runs, lambda r: F.struct((-r["length"]).alias("longest"), r["start"].alias("start"), r["period"].alias("period")))
    longest = F.array_min(order)
    length = -longest["longest"]
    lines = F.transform(runs, lambda r: F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")))
    return found.select(
        "doc_id",
        F.size(runs).cast("long").alias("n_runs"),
        longest["start"].alias("start"),
        length.alias("length"),
        longest["period"].alias("period"),
        F.floor(length * 1000 / longest["period"]).alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda line: F.concat(line, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("found.collapsed", 256).alias("collapsed_sha256"),
    )
