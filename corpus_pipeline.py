"""Pipeline that converts raw documents into token IDs for training.

Each stage takes ``(spark, docs, sf_dir)``, processes the full output of the previous stage, and
fits any model on that same input. ``sf_dir`` is the directory containing the ``documents``,
``labels`` and ``benchmark`` tables. Every stage except the last filters ``docs`` without changing
its columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import decontamination, language, near_duplicates, pieces, quality
from tillwise.llm.batches import filter_documents
from tillwise.llm.files import tokenizer_file
from tillwise.llm.queries import PIECE_MODEL, fit_languages, fit_quality, read
from tillwise.workspace import resolve_output_dir

# Minimum fraction of n-grams matching a language's filter. Known languages score well above this.
MIN_LANGUAGE_SCORE = 0.3


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Keep all if there are no labels."""
    model = fit_quality(docs, read(spark, sf_dir, "labels"))
    return filter_documents(
        docs, lambda texts: quality.score(texts, model), F.col("predicted") == 1
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``."""
    filters = fit_languages(docs)
    is_known_language = F.col("score") >= MIN_LANGUAGE_SCORE
    return filter_documents(
        docs, lambda texts: language.identify(texts, filters), is_known_language
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest ID in each cluster."""
    return near_duplicates.deduplicate(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece IDs and flag whether the encoding round-trips."""
    return pieces.encode(docs, tokenizer_file(PIECE_MODEL)).drop("text")


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each output to Parquet for the next to read."""
    output_root = resolve_output_dir(spark, output_dir)
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_root}/{name}")
        docs = spark.read.parquet(f"{output_root}/{name}")
    return docs
