"""The text operators applied to a folder of tables: one function of (spark, folder) per job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from uriage.llm import (
    bpe,
    chat,
    decontamination,
    filter_audit,
    fingerprints,
    lines,
    near_dedup,
    quality,
    scoring,
    secrets,
    substrings,
    toxicity,
)
from uriage.sources.tables import read_table

#: The byte-level vocabulary file, in the folder that ``TOKENIZER_DIR`` names.
VOCABULARY = "byte_bpe_50k.json"


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies of which, at a shingle similarity of 0.85."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"), percent=85)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the text decoded from them."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    decoded = bpe.decode(bpe.encode(read_table(spark, folder, "documents"), path), path)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents, from a model that never saw the labels of the held-out fifth."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = read_table(spark, folder, "documents")
    model = toxicity.learn(documents, read_table(spark, folder, "labels").filter(~held_out))
    return toxicity.score(documents.select("doc_id", "text"), model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How well each document goes with the corpus: summed and mean log-probabilities of its words."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return scoring.score(documents, scoring.train(documents)).drop("text")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how they tell edited texts from unrelated ones."""
    return fingerprints.fingerprint_with_edits(read_table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the benchmark items that it holds, also edited ones."""
    found = decontamination.find_leaks(
        read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark")
    )
    items = F.array_sort(F.array_distinct("leaks.item_id"))
    return found.select("doc_id", (F.size("leaks") > 0).alias("contaminated"), items.alias("item_ids"), "leaks")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand earlier in the corpus, and a digest of the others."""
    return substrings.remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each document stand earlier in the corpus, where, and a digest of what is left."""
    return lines.remove_similar_lines(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_removed", "source_ids", F.sha2(F.coalesce("kept_text", F.lit("")), 256).alias("kept_sha256")
    )


def credentials_in_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many credentials each document holds and where, with weak candidates next to their complements."""
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return secrets.find_secrets(read_table(spark, folder, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(secrets.listed(F.col("base")), 256).alias("base_sha256"),
        secrets.listed(F.array_sort(F.concat("base", "linked"))).alias("spans"),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and describes what can be read back: their turns and the text under the loss mask."""
    found = chat.conversations(chat.format_turns(turns))
    turn = chat.read_back(F.col("formatted"))
    lines = F.array_join(F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (
        found.select("conv_id", "formatted", turn.alias("_turns"), chat.masked_text(F.col("formatted"), F.col("spans")).alias("_loss"))
        .select(
            "conv_id",
            F.size("_turns").cast("long").alias("n_turns"),
            F.sha2(lines, 256).alias("turns_sha256"),
            F.length("_loss").cast("long").alias("loss_chars"),
            F.sha2("_loss", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five common filters removes of each source, at every step of every order."""
    flagged = filter_audit.flag_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return filter_audit.filter_interactions(flagged, "ABCDE", {"good": "good_lost", "toxic": "toxic_lost"})


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The measures of every document, and whether it passes the quality rules."""
    return quality.judge_documents(read_table(spark, folder, "documents"))
