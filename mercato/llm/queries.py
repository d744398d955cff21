"""Jobs that apply the operators of this package to the tables of a source folder.

Every job takes ``(spark, root)``, reads whole tables and returns a DataFrame. Tokenizer
files are looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.llm import (fill_in_middle, language, packing, page_text, personal_data, phrases, secret_scan, spans, subword_codec,
                         token_counts, toxicity)
from mercato.llm.near_duplicates import near_duplicates
from mercato.llm.nearest_neighbours import nearest_neighbours
from mercato.llm.vector_duplicates import vector_duplicates
from mercato.sources.bronze import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    found = personal_data.find_personal_data(read_table(spark, root, "documents"))
    return spans.digest(found, list(personal_data.BASE_KINDS))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract_text(read_table(spark, root, "pages"))


def subword_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded into SentencePiece ids and decoded again."""
    return subword_codec.check_round_trip(read_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every document."""
    return token_counts.count_tokens(read_table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document."""
    return spans.digest(secret_scan.find_secrets(read_table(spark, root, "documents")), list(secret_scan.BASE))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The chance that each document is toxic."""
    return toxicity.score_toxicity(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, root, "documents")).drop("text_key")


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return nearest_neighbours(read_table(spark, root, "embeddings"), F.col("vec_id") % 100 == 0)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"), keep_ids=False)


def embedding_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all vectors within their labels."""
    return vector_duplicates(read_table(spark, root, "embeddings"))


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2000 most telling phrases of each language."""
    return phrases.mine_phrases(read_table(spark, root, "documents"))


def fill_in_middle_digests(spark: SparkSession, root: str) -> DataFrame:
    """How every document is rearranged, with checksums of the result and of the text rebuilt from it."""
    cut = fill_in_middle.fill_in_middle(read_table(spark, root, "documents"))
    back = cut.withColumn("restored", fill_in_middle.restored(F.col("output"), F.col("form")))
    return back.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2("restored", 256).alias("restored_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document."""
    return language.identify_languages(read_table(spark, root, "documents"))
