"""Training-data jobs over stored tables: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loginwatch.llm import (
    fill_in_middle, filter_audit, language_model, line_dedup, near_duplicates, packing, personal_data, phrase_index, quality, token_files,
)
from loginwatch.llm.rows import joined_sha256
from loginwatch.sources.materialize import new_folder
from loginwatch.sources.tables import table_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which benchmark items occur in each document, and how many of its words they cover."""
    found = phrase_index.contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("bigint").alias("n_items"),
        joined_sha256(F.col("item_ids")).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each document keeps once lines found in ten or more documents are gone."""
    kept = line_dedup.drop_repeated_lines(_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word sequences, directly or through others."""
    found = near_duplicates.near_duplicates(_table(spark, data_dir, "documents"), words=4, percent=85)
    return found.select("doc_id", F.col("n_ngrams").alias("n_shingles"), "component_id")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where personal data and secrets stand in each document."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))

    def written(spans) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = ["email", "ip", "card", "phone"]
    exact = F.filter("spans", lambda s: s["kind"].isin(base))
    return found.select("doc_id", *map(count, base), F.sha2(written(exact).cast("binary"), 256).alias("base_sha256"),
                        written(F.col("spans")).alias("spans"), count("secret"), F.size("spans").cast("bigint").alias("n_spans"))


def length_bucketed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training batches of all documents with the least padding."""
    return packing.pack(_table(spark, data_dir, "documents"))


def token_file_index(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files, read them back, and tell where each document stands.

    ``tokenizer`` is a tokenizer file; by default the word-level one in the folder TOKENIZER_DIR.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    blocks = token_files.write_token_files(_table(spark, data_dir, "documents"), new_folder(spark, "token-files"), tokenizer, end_id=1)
    return token_files.read_token_files(
        blocks, (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def held_out() -> Column:
    """Whether a document is kept from training: a third of all, by the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of each document, learned from the labelled documents that are not held out."""
    docs, labels = _table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "labels")
    scored = quality.score_quality(docs, quality.fit(docs, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove in each source, by the order in which they are applied."""
    return filter_audit.filter_interactions(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of each document under a language model of four fifths of them, chosen by the checksum of the id."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    model = language_model.train(docs.where(~held))
    return language_model.score_texts(docs, model).select(
        "doc_id", held.alias("held_out"), F.col("lm_tokens").alias("n_tokens"), F.col("lm_known").alias("n_known"),
        F.lit(model.n_tokens).cast("bigint").alias("train_tokens"), F.col("lm_base").alias("base_score"), F.col("lm_score").alias("score"))


def fill_in_middle_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document is cut into a fill-in-the-middle example, with digests of the example and of the text rebuilt from it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    restored = fill_in_middle.restore(F.col("fim_text"), F.col("fim_form"))
    return fill_in_middle.rearrange(docs, unit="line", seed=7).select(
        "doc_id", F.col("fim_units").alias("n"), F.col("fim_form").alias("form"), F.col("fim_prefix").alias("prefix_chars"), F.col("fim_middle").alias("middle_chars"),
        F.sha2(F.col("fim_text").cast("binary"), 256).alias("output_sha256"), F.sha2(restored.cast("binary"), 256).alias("restored_sha256"))
