"""Pipeline that turns raw documents into token IDs for a training mix.

Each stage consumes the full output of the previous one. All stages except the last preserve the
input schema, so a stage can be skipped or run independently.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import jobs, language, mixing, pieces, quality
from tillroll.llm.jaccard_join import JaccardJoin
from tillroll.storage.scratch import Workspace

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule or come from a source where most documents fail."""
    return quality.drop_low_quality_documents(docs)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop unidentified documents."""
    _set_default_arrow_batch_size(spark)
    return language.drop_unidentified(docs, language.train_identifier(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest ID per cluster."""
    return JaccardJoin(docs).one_per_class()


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target size, with one row per sampled copy."""
    mixed_df = mixing.mix_documents(docs, jobs.MIX_RECIPE)
    return mixed_df.withColumn("n_chars", F.length("text").cast("bigint"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token IDs, using 10% BPE dropout."""
    _set_default_arrow_batch_size(spark)
    return pieces.with_piece_ids(docs, jobs.load_production_codec(), drop=["text"])


STAGES = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each intermediate result."""
    *intermediate_stages, (_, final_stage) = STAGES
    docs = jobs.read_corpus_table(spark, sf_dir, "documents")
    workspace = Workspace()
    for _, stage in intermediate_stages:
        docs = workspace.store(stage(spark, docs, sf_dir))
        workspace.release(keep_last=1)
    return final_stage(spark, docs, sf_dir)


def _set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches of documents to 8 MB unless the session already sets a size.

    Each task holds several copies of a batch off-heap, where executor memory is limited.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "8m")
