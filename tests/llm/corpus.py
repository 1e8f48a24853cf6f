"""Helpers for building small test tables for the corpus operators. All text is synthetic."""

import random
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tillwise.sizing import create_small_dataframe

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\n",
    "12 345 !?",
    "a",
    "  two  spaces   three" + " " * 37 + "many ",
    "it's we'll <|endoftext|>  <|endoftext|> <s> <0x41>",
    "naïve ﬁancé İstanbul ß é     x \x00 \x1f \x85 é é",
    "漢字かな交じり文 🙂👩‍👩‍👧 עברית 𐍈",
    "x" * 5000,
]


def words(rng: random.Random, count: int, letters: str = "abcdefghij") -> list[str]:
    """Generate ``count`` random words from the characters in ``letters``."""
    return ["".join(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(count)]


def prose(rng: random.Random, count: int, letters: str = "abcdefghij") -> str:
    return " ".join(words(rng, count, letters))


def create_documents_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return create_small_dataframe(spark, enumerate(texts), "doc_id bigint, text string")


def write_tables(spark: SparkSession, output_dir: Path, **tables: list[tuple]) -> str:
    """Write each table as Parquet and return the output directory."""
    for name, rows in tables.items():
        create_small_dataframe(spark, rows, SCHEMAS[name]).write.parquet(
            f"{output_dir}/{name}.parquet"
        )
    return str(output_dir)


def collect_ordered_by_id(
    df: DataFrame, column: str, id_column: str = "doc_id"
) -> list:
    """Collect the values of ``column``, ordered by ``id_column``."""
    return [row[column] for row in sorted(df.collect(), key=lambda row: row[id_column])]
