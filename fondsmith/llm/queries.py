"""Queries that run each operator over a full corpus table with its production parameters.

The corpus directory contains the `documents`, `labels`, `pages` and `embeddings` Parquet tables.
Where an operator's output is large, the query returns checksums that can be compared across runs.
"""

import hashlib
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fondsmith.llm.bpe import decode_ids, encode_texts
from fondsmith.llm.embedding_dedup import cluster_embeddings
from fondsmith.llm.exact_dedup import mark_copies
from fondsmith.llm.html_text import extract_text
from fondsmith.llm.language import LanguageModel, fit_languages, identify_languages
from fondsmith.llm.near_dedup import Similarity, cluster_near_copies
from fondsmith.llm.packing import pack_documents
from fondsmith.llm.quality import QualityModel, fit_quality, score_quality
from fondsmith.llm.token_files import read_token_files, write_token_files
from fondsmith.llm.toxicity import fit_toxicity, score_toxicity
from fondsmith.llm.training import is_held_out
from fondsmith.llm.vocabulary import ID_TYPE, Vocabulary
from fondsmith.operators.execution import get_checkpoint_dir

TRAINING_VOCABULARY = "byte_bpe_50k.json"
MULTILINGUAL_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7

# (number of folds, index of the held-out fold) for each classifier.
_LANGUAGE_FOLD = (5, 0)
_QUALITY_FOLD = (5, 0)
_TOXICITY_FOLD = (3, 1)

# DuckDB SQL equivalent of `exact_copies`.
EXACT_DUPLICATES_SQL = r"""
WITH digests AS (
    SELECT doc_id, length(coalesce(text, '')) AS code_points,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g')) AS text_sha256
    FROM documents
), groups AS (
    SELECT *, count(*) OVER (PARTITION BY text_sha256) AS group_size,
           first_value(doc_id) OVER (
               PARTITION BY text_sha256 ORDER BY code_points DESC, doc_id) AS keep_id
    FROM digests
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, text_sha256 FROM groups
"""


def read_corpus_table(
    spark: SparkSession, corpus_dir: str, table_name: str
) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir}/{table_name}.parquet")


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train the language identification model, excluding the held-out fold."""
    return fit_languages(docs.filter(~is_held_out(*_LANGUAGE_FOLD)))


def train_quality_model(docs: DataFrame, corpus_dir: str) -> QualityModel:
    """Train the quality model on the corpus labels, excluding the held-out fold."""
    labels = read_corpus_table(docs.sparkSession, corpus_dir, "labels")
    return fit_quality(docs, labels.filter(~is_held_out(*_QUALITY_FOLD)))


def explode_pieces(sequences_df: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its token `ids` and their checksum."""
    bytes_per_id = ID_TYPE.itemsize
    piece_ids = F.expr(
        f"substring(ids, int(offset * {bytes_per_id} + 1), int(length * {bytes_per_id}))"
    )
    return sequences_df.select("sequence_id", "ids", F.inline("pieces")).select(
        "doc_id",
        "start",
        "length",
        F.crc32(piece_ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        piece_ids.alias("ids"),
    )


def exact_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    marked_df = mark_copies(read_corpus_table(spark, corpus_dir, "documents"))
    return marked_df.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the positions of each document's tokens in packed 1024-token training sequences."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    return explode_pieces(
        pack_documents(docs, Vocabulary.load(TRAINING_VOCABULARY))
    ).drop("ids")


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, holding out a fifth of labels."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    scored_df = score_quality(docs, train_quality_model(docs, corpus_dir))
    return _apply_threshold(scored_df, is_held_out(*_QUALITY_FOLD), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's probability of being toxic, holding out a third of labels."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    held_out = is_held_out(*_TOXICITY_FOLD)
    model = fit_toxicity(
        docs, read_corpus_table(spark, corpus_dir, "labels").filter(~held_out)
    )
    return _apply_threshold(score_toxicity(docs, model), held_out, TOXICITY_THRESHOLD)


def stored_tokens(
    spark: SparkSession, corpus_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as bit-packed token files and read back a summary per document."""
    path = output_dir or f"{get_checkpoint_dir(spark)}/tokens-{uuid.uuid4().hex}"
    docs = read_corpus_table(spark, corpus_dir, "documents")
    write_token_files(docs, Vocabulary.load(TRAINING_VOCABULARY), path)
    return (
        read_token_files(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def document_languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language and flag ambiguity, holding out a fifth of documents."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    return identify_languages(docs, train_language_model(docs)).select(
        "doc_id",
        is_held_out(*_LANGUAGE_FOLD).alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
        "language.ambiguous",
    )


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract the title and formatted visible text of each web page."""
    pages_df = extract_text(read_corpus_table(spark, corpus_dir, "pages"))
    return pages_df.select("page_id", "url", "page.title", "page.text")


def token_round_trips(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Encode and decode each document with the multilingual vocabulary, and hash both results."""

    @F.arrow_udf("string")
    def ids_sha256(id_lists: pa.Array) -> pa.Array:
        id_arrays = id_lists.to_numpy(zero_copy_only=False)
        return pa.array(
            [hashlib.sha256(ids.astype(ID_TYPE)).hexdigest() for ids in id_arrays]
        )

    vocabulary = Vocabulary.load(MULTILINGUAL_VOCABULARY)
    encoded_df = encode_texts(
        read_corpus_table(spark, corpus_dir, "documents"), vocabulary
    ).select(
        "doc_id",
        "tokens.ids",
        F.coalesce(F.try_element_at("tokens.ends", F.lit(-1)), F.lit(0)).alias(
            "chars_covered"
        ),
    )
    return decode_ids(encoded_df, vocabulary).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        ids_sha256("ids").alias("ids_sha256"),
        F.sha2("decoded.bytes", 256).alias("decoded_sha256"),
        "chars_covered",
    )


def embedding_clusters(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster embeddings within each label, linking pairs with cosine similarity >= 0.93."""
    embeddings_df = read_corpus_table(spark, corpus_dir, "embeddings")
    return cluster_embeddings(embeddings_df, label_col="label", threshold=0.93)


def near_copies(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with word bigram Jaccard similarity >= 0.8."""
    docs = read_corpus_table(spark, corpus_dir, "documents")
    return cluster_near_copies(docs, similarity=Similarity(words=2, threshold=0.8))


def _apply_threshold(
    scored_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_df.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
