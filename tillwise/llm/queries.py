"""Queries that run each operator on its full input table, given ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import (
    decontamination,
    language,
    main_text,
    pieces,
    quality,
    sharding,
    token_files,
    top_k,
    warc,
)
from tillwise.llm.files import tokenizer_file
from tillwise.sources.tables import table_path
from tillwise.workspace import resolve_output_dir

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"
SHARDS = 256


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def fit_languages(docs: DataFrame) -> language.LanguageFilters:
    """Train the language identifier on a 75% training split of ``docs``."""
    return language.fit(docs.filter(_assign_fold(4) != 2))


def fit_quality(docs: DataFrame, labels: DataFrame) -> quality.QualityModel:
    """Train a classifier for ``labels.quality`` on an 80% training split of ``docs``."""
    training_labels = labels.filter(_assign_fold(5) != 0)
    return quality.fit(
        docs, training_labels.select("doc_id", F.col("quality").alias("label"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag documents held out of training."""
    docs = read(spark, data_dir, "documents")
    predictions = language.identify(docs, fit_languages(docs))
    held_out = _assign_fold(4).eqNullSafe(2).alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def token_file_contents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as encoded token ids, then read back a summary of each document."""
    output_path = resolve_output_dir(spark, output_dir)
    token_files.write(
        read(spark, data_dir, "documents"), output_path, tokenizer_file(BYTE_VOCABULARY)
    )
    return token_files.read(spark, output_path, with_ids=False)


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination in each document and report the highest-coverage item."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    top_overlap = F.get("overlaps", 0)
    return decontamination.with_overlaps(docs, benchmark).select(
        "doc_id",
        top_overlap.isNotNull().alias("contaminated"),
        F.size("overlaps").alias("n_items"),
        top_overlap["item_id"].alias("item_id"),
        F.coalesce(top_overlap["coverage"], F.lit(0.0)).alias("coverage"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing the site template and other boilerplate."""
    extracted_df = main_text.extract(read(spark, data_dir, "pages"))
    return extracted_df.select("page_id", "url", "text", "n_chars")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag documents whose labels were held out of training."""
    docs = read(spark, data_dir, "documents")
    scored_df = quality.score(docs, fit_quality(docs, read(spark, data_dir, "labels")))
    return scored_df.select(
        "doc_id", _assign_fold(5).eqNullSafe(0).alias("held_out"), "score", "predicted"
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, return the top 5 other embeddings by quantized inner product."""
    embeddings = read(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", top_k.quantize(F.col("embedding")).alias("vector")
    )
    return top_k.search(vectors, F.col("vec_id") % 50 == 0, k=5)


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    encoded_df = pieces.encode(
        read(spark, data_dir, "documents"), tokenizer_file(PIECE_MODEL)
    )
    return encoded_df.select("doc_id", "ids", "n_tokens", "round_trip")


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the pages as WARC, then look up every URL and return the record metadata."""
    pages = read(spark, data_dir, "pages")
    output_path = resolve_output_dir(spark, output_dir)
    warc.write(pages, output_path)
    return warc.fetch(pages, output_path, with_html=False).drop("url")


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents sharded by ``doc_id``, then read them back."""
    docs = read(spark, data_dir, "documents")
    output_path = resolve_output_dir(spark, output_dir)
    sharded_df = sharding.assign_shards(
        docs, ["doc_id"], sharding.make_shard_names(SHARDS)
    )
    sharding.write(sharded_df, output_path)
    return spark.read.schema(sharded_df.schema).parquet(output_path)


def _assign_fold(num_folds: int) -> Column:
    """Hash ``doc_id`` to a fold. Null ids get a null fold: neither training nor holdout."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
