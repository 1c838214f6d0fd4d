"""Corpus preprocessing pipeline: filter toxic text, deduplicate, decontaminate, mask PII and tokenize.

Each stage reads the previous stage's output, and all but the last preserve the input columns. Null and empty
texts pass all filters and produce no tokens; long texts are not truncated. Duplicate rows are reduced to one,
and ties between near-duplicates are broken by the smallest id. Empty input produces empty output. Extra columns
pass through unless their names collide with a column added by the last stage.

Run it with ``spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, when

from hashmark.llm.bpe import Tokenizer, encode_with_checksum
from hashmark.llm.decontamination import drop_contaminated
from hashmark.llm.frames import read_table, temp_column_name
from hashmark.llm.near_duplicates import drop_near_duplicates
from hashmark.llm.pii import mask_pii, train_from_patterns
from hashmark.llm.queries import train_toxicity_chain
from hashmark.llm.toxicity import drop_toxic
from hashmark.scratch import new_scratch_path
from hashmark.session import build_session


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the corpus labels."""
    return drop_toxic(docs, train_toxicity_chain(docs, sf_dir), reject=["toxic"])


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, linked by a five-word shingle similarity of at least 0.8."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or all of a shorter item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars`` for the modified texts."""
    original_text_col = temp_column_name()
    masked_df = mask_pii(
        docs.withColumn(original_text_col, col("text")), train_from_patterns(docs)
    )
    n_chars = when(col("text") != col(original_text_col), length("text")).otherwise(
        col("n_chars")
    )
    return masked_df.withColumn("n_chars", n_chars).drop(original_text_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and add a token count, a checksum and a round-trip flag."""
    column_exprs = {
        "n_tokens": "bigint(size(token_ids))",
        "round_trip": "decoded_sha256 = sha2(nvl(text, ''), 256)",
    }
    encoded_df = encode_with_checksum(docs, Tokenizer.load())
    return encoded_df.withColumns(
        {name: expr(sql) for name, sql in column_exprs.items()}
    ).drop("text")


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", mask_personal_data),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus folder's documents, materializing each result in shared scratch storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with the Parquet tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
