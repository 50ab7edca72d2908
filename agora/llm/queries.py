"""Runnable jobs over the document tables: each takes a session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from agora.llm import collocations, decontamination, exact_dedup, language_id, lexical_search, line_dedup, near_dedup, packing, secret_scan, substring_dedup, token_counts, toxicity


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root}/documents.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat the text of another one."""
    return exact_dedup.exact_duplicates(documents(spark, root))


def token_lengths(spark: SparkSession, root: str) -> DataFrame:
    """How many tokens each document has, to plan context lengths and budgets."""
    return token_counts.count_tokens(documents(spark, root), tokenizer_file("byte_bpe_50k.json"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each part of each document lies in the training sequences, with a checksum of its tokens."""
    pieces = packing.pack_documents(documents(spark, root), tokenizer_file("word_bpe_49k.json"))
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("tokens") / 4).cast("long").alias("length"),
        F.crc32("tokens").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from three quarters of the labelled ones."""
    docs = documents(spark, root)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.learn_language_model(docs.where(~held_out))
    found = language_id.predict_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def toxic_documents(spark: SparkSession, root: str) -> DataFrame:
    """How severely toxic each document is, learned from the labelled ones."""
    docs = documents(spark, root)
    model = toxicity.learn_severity(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return docs.select("doc_id", toxicity.severity(model).alias("found")).select("doc_id", "found.severity", "found.toxic")


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    return decontamination.find_benchmark_items(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are near copies of each other, by sets of four-word shingles."""
    return near_dedup.near_duplicates(documents(spark, root), shingle_words=4)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats earlier text, with a checksum of the words that stay."""
    found = substring_dedup.remove_repeated_passages(documents(spark, root))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """How many lines of each document repeat an earlier run of lines, with a checksum of what stays."""
    found = line_dedup.remove_repeated_lines(documents(spark, root))
    return found.select("doc_id", "n_lines", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def leaked_secrets(spark: SparkSession, root: str) -> DataFrame:
    """How many credentials each document holds, and where they stand."""
    base = secret_scan.KINDS[:3]
    found = documents(spark, root).select("doc_id", secret_scan.secret_spans(F.col("text")).alias("found"))
    as_text = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(of_kind(kind).alias(f"n_{kind}") for kind in base),
        F.sha2(as_text(F.filter("found", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        as_text(F.col("found")).alias("spans"),
    )


def common_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The words that stand together most firmly in each language."""
    return collocations.collocations(documents(spark, root))


def benchmark_rankings(spark: SparkSession, root: str) -> DataFrame:
    """The documents whose words match each benchmark item best."""
    return lexical_search.rank_documents(documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))
