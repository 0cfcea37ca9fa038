"""Jobs that run the corpus operators with production settings on a directory of tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import chat, language, mixing, pieces, quality
from tillroll.llm.columns import word_count
from tillroll.llm.extraction import extract_main_text
from tillroll.llm.jaccard_join import JaccardJoin
from tillroll.llm.licences import with_licences
from tillroll.llm.neighbours import NeighbourIndex
from tillroll.llm.sharding import write_shards
from tillroll.sources.tables import table_path
from tillroll.storage.scratch import materialize, output_or_scratch

MIX_RECIPE = mixing.MixRecipe(
    mixing.round_robin_weights([5, 2, 1]), scale=1.5, max_epochs=2
)
PIECE_MODEL_FILE = "piece_bpe_32k.model"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read the given columns of a table, or all columns if none are specified."""
    return spark.read.parquet(table_path(data_dir, name)).select(*columns or "*")


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text so that models do not train on menus and adverts."""
    return extract_main_text(
        read_corpus_table(spark, data_dir, "pages", "page_id", "url", "html")
    )


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences each document declares, to determine its eligibility for training."""
    documents = read_corpus_table(spark, data_dir, "documents", "doc_id", "text")
    return with_licences(documents).drop("text")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster and count each document's near duplicates (five-word shingles, Jaccard >= 0.8)."""
    documents = read_corpus_table(spark, data_dir, "documents", "doc_id", "text")
    return JaccardJoin(documents).classes_with_link_counts()


def shard_documents(
    spark: SparkSession,
    data_dir: str,
    output_path: str | None = None,
    max_bytes: int = 16 * 2**20,
) -> DataFrame:
    """Write documents to shards sized for a data loader and return their shard assignments."""
    documents = read_corpus_table(spark, data_dir, "documents")
    sharded = write_shards(documents, output_or_scratch(spark, output_path), max_bytes)
    return sharded.select("doc_id", "n_bytes", "shard", "shard_depth", "shard_bytes")


def format_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as chat template segments, with the loss applied to assistant text."""
    return chat.format_conversations(
        read_corpus_table(spark, data_dir, "conversations")
    )


def allot_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the ``MIX_RECIPE`` training mix."""
    documents = read_corpus_table(spark, data_dir, "documents")
    sizes = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    allocations = mixing.with_allocations(sizes, MIX_RECIPE, F.col("size"))
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "offset"
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. A quarter is held out of training, to measure accuracy."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = read_corpus_table(
        spark, data_dir, "documents", "doc_id", "text", "lang"
    )
    documents = documents.withColumn("held_out", held_out.eqNullSafe(True))
    identifier = language.train_identifier(documents.filter(~F.col("held_out")))
    return language.with_language(documents, identifier, drop=["text", "lang"])


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document against the quality rules, treating its source as the host."""
    documents = read_corpus_table(
        spark, data_dir, "documents", "doc_id", "source", "text"
    )
    evaluated = quality.with_verdicts(quality.with_signals(documents).drop("text"))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    result_cols = [
        "base_failed",
        "kept",
        "failed",
        "host_failure_rate",
        "host_rejected",
    ]
    return evaluated.select("doc_id", *metric_cols, *result_cols)


def find_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours, among all embeddings, for each ID divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return NeighbourIndex(embeddings, k=20).search(
        embeddings.filter(F.col("vec_id") % 20 == 0)
    )


def encode_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Tokenize each document with 10% BPE dropout and check that it round-trips."""
    documents = read_corpus_table(spark, data_dir, "documents", "doc_id", "text")
    return pieces.with_piece_ids(
        documents, load_production_codec(model_path), drop=["text"]
    )


def load_production_codec(model_path: str | None = None) -> pieces.PieceCodec:
    """Load the codec at ``model_path``, defaulting to ``PIECE_MODEL_FILE`` in ``TOKENIZER_DIR``."""
    return pieces.load_codec(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )
