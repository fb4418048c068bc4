"""Queries that run each operator on the tables in a folder, using production settings.

The folder holds `documents.parquet` (doc_id, text, lang), `labels.parquet` (doc_id, quality, toxic)
and `embeddings.parquet` (vec_id, embedding). The classifiers exclude one fold of the documents
from training and mark it `held_out`, so that their results can be audited.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    trim,
)

from orderloom.errors import ConfigurationError
from orderloom.filesystem import join_path, escape_glob
from orderloom.llm import piece_lattice
from orderloom.llm.embedding_dedup import find_near_duplicate_vectors
from orderloom.llm.language import LanguageModel, fit_languages
from orderloom.llm.neighbours import find_nearest_neighbours
from orderloom.llm.packing import pack_documents
from orderloom.llm.piece_model import PieceModel
from orderloom.llm.quality import fit_quality
from orderloom.llm.simhash import find_near_duplicate_groups
from orderloom.llm.substring_dedup import remove_repeated_passages
from orderloom.llm.token_counts import count_tokens
from orderloom.llm.toxicity import ToxicityModel, fit_toxicity
from orderloom.llm.training import assign_fold

PIECE_MODEL = "piece_bpe_32k.model"
PACKING_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

TOXICITY_THRESHOLD = 0.7
QUALITY_THRESHOLD = 0.3

# (number of folds, index of the held-out fold)
_TOXICITY_FOLD = (3, 1)
_QUALITY_FOLD = (5, 0)
_LANGUAGE_FOLD = (4, 2)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(join_path(folder, f"{name}.parquet")))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    folder = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ConfigurationError("Pass tokenizer_dir or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def _is_held_out(num_folds: int, held_out_fold: int) -> Column:
    return assign_fold(num_folds).eqNullSafe(held_out_fold).alias("held_out")


def _to_predictions(scored: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out, "score", predicted)


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    labels = read_table(spark, folder, "labels").filter(~_is_held_out(*_TOXICITY_FOLD))
    return fit_toxicity(read_table(spark, folder, "documents"), labels)


def train_language_model(spark: SparkSession, folder: str) -> LanguageModel:
    return fit_languages(
        read_table(spark, folder, "documents").filter(~_is_held_out(*_LANGUAGE_FOLD))
    )


def build_training_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build checksummed sequences of up to 2048 token ids. Each is one chunk, so `offset` is 0."""
    tokenizer_path = get_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return pack_documents(documents, tokenizer_path, END_OF_DOCUMENT_ID).select(
        *("doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", lit(0).cast("long").alias("offset"), "batch", "ids"),
    )


def sentencepiece_round_trip(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document with SentencePiece and flag whether it decodes to the original text."""
    model = PieceModel.load(get_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    encoded = piece_lattice.encode(read_table(spark, folder, "documents"), model)
    return encoded.withColumn("n_tokens", size("ids").cast("long"))


def document_token_counts(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the SentencePiece tokens and pre-tokens in each document."""
    model = PieceModel.load(get_tokenizer_path(PIECE_MODEL, tokenizer_dir))
    token_counts = count_tokens(read_table(spark, folder, "documents"), model)
    return token_counts.select("doc_id", "n_tokens", "n_pre_tokens")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the five nearest neighbours of each vector whose id is divisible by 50."""
    embeddings = read_table(spark, folder, "embeddings")
    result = find_nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 50 == 0)
    )
    return result.neighbours.withColumn("audited_recall", lit(result.recall))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each vector's edges at cosine similarity >= 0.9, duplicate group and keep flag."""
    result = find_near_duplicate_vectors(read_table(spark, folder, "embeddings"))
    return result.groups.withColumn("audited_recall", lit(result.recall))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words removed as duplicates of earlier documents, and hash the remaining text."""
    deduped = remove_repeated_passages(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    text = trim(regexp_replace("text", r"[\t-\r ]{2,}|[\t-\r]", " "))
    return deduped.select(
        "doc_id", "n_words", "n_removed", sha2(text, 256).alias("kept_sha256")
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity probability and predicted label at a 0.7 threshold."""
    scored = train_toxicity_model(spark, folder).score(
        read_table(spark, folder, "documents")
    )
    return _to_predictions(scored, _is_held_out(*_TOXICITY_FOLD), TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's probability of good quality and predicted label at a 0.3 threshold."""
    documents = read_table(spark, folder, "documents")
    held_out = _is_held_out(*_QUALITY_FOLD)
    model = fit_quality(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    return _to_predictions(model.score(documents), held_out, QUALITY_THRESHOLD)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and flag low-margin predictions as rejected."""
    scored = train_language_model(spark, folder).identify(
        read_table(spark, folder, "documents")
    )
    return scored.select(
        "doc_id", _is_held_out(*_LANGUAGE_FOLD), "lang_pred", "score", "rejected"
    )


def packed_sequences(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the training sequences."""
    return build_training_sequences(
        read_table(spark, folder, "documents"), tokenizer_dir
    ).drop("ids")
