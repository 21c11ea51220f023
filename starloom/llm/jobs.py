"""Ready-made jobs: each runs one operator over the whole tables in a folder and returns a DataFrame.

Where an operator returns texts, ids or spans, the job adds digests of them, so that results can be compared cheaply.
Tokenizer files are looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import attention_lm, chat, decontaminate, hamming_search, jaccard_join, language, licenses, packing, simhash, token_files, toxicity
from starloom.runtime import new_work_dir


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _remainder(divisor: int) -> F.Column:
    """Splits documents into folds by a checksum of their id."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and the smallest doc_id among its near copies."""
    groups = simhash.simhash_groups(_table(spark, folder, "documents"), shingle=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in passages that benchmark items hold as well, and of how many items."""
    found = decontaminate.contamination(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=10)
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"), "contaminated", "item_ids",
    )


def formatted_chats(spark: SparkSession, folder: str) -> DataFrame:
    """The logged conversations as texts, without those that only begin a longer one."""
    return chat.format_chats(_table(spark, folder, "conversations"))


def nearest_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest rows, by sign bits of the embeddings, of every hundredth row."""
    vectors = _table(spark, folder, "embeddings")
    codes = vectors.select(F.col("vec_id").alias("id"), hamming_search.sign_codes(vectors).alias("code"))
    return hamming_search.nearest(codes, codes.where("id % 100 = 0"), k=10)


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files, read them back, and give each document's place, length and checksum."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, folder, "documents"), path, _tokenizer("byte_bpe_50k.json"), end_id=2)
    docs = token_files.read_token_files(spark, path)
    return docs.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity of every document, learned from labelled ones outside the held-out quarter."""
    docs, held_out = _table(spark, folder, "documents"), _remainder(4) == 2
    scores = toxicity.train(docs, _table(spark, folder, "labels"), among=~held_out).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of every document, learned from those outside the held-out fifth."""
    docs, held_out = _table(spark, folder, "documents"), _remainder(5) == 1
    scores = attention_lm.score_texts(docs, docs.where(~held_out), _tokenizer("byte_bpe_50k.json"))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document, or piece of a long one, lies in training sequences of 4096 tokens."""
    pieces = packing.token_pieces(_table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), 4096, end_id=1)
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), 4096)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its family."""
    return licenses.find_licenses(_table(spark, folder, "documents"), licenses.train_license_model(spark))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from documents outside the held-out third."""
    docs, held_out = _table(spark, folder, "documents"), _remainder(3) == 1
    found = language.learn_languages(docs, among=~held_out).identify(docs)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the smallest doc_id among those with almost the same three-word shingles."""
    return jaccard_join.jaccard_groups(_table(spark, folder, "documents"), words=3, percent=90)
