"""Queries that run the corpus operators with production settings on the tables in a corpus directory.

Large outputs are reported as counts and digests, so that two runs or two corpora are easy to compare.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from hashmark.llm import bpe
from hashmark.llm.arrays import map_texts
from hashmark.llm.decontamination import find_contamination
from hashmark.llm.frames import read_table
from hashmark.llm.minhash import MinHash
from hashmark.llm.near_duplicates import near_duplicate_groups
from hashmark.llm.pii import find_pii, train_from_patterns
from hashmark.llm.pii_patterns import KINDS
from hashmark.llm.repeats import remove_repeats
from hashmark.llm.sharding import assign_shards, assign_slots
from hashmark.llm.threshold_search import quantize, top_inner_products
from hashmark.llm.toxicity import ClassifierChain, score_toxicity, train_chain
from hashmark.llm.url_filter import Rule, apply_rules, classify_urls, train_url_model
from hashmark.scratch import materialize
from hashmark.session import pickle_module_by_value

pickle_module_by_value(__name__)

CATEGORIES = ("junk", "toxic")
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
NEAR_DUPLICATE_THRESHOLD = 0.85
VECTOR_SCALE = 256
QUERY_STRIDE = 50
NUM_NEIGHBORS = 5
NUM_SHARDS = 16


def train_toxicity_chain(docs: DataFrame, data_dir: str) -> ClassifierChain:
    """Train a classifier chain on the labeled categories of the corpus: junk (low quality), then toxic."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return train_chain(
        docs, labels.selectExpr("doc_id", "1 - quality AS junk", "toxic"), CATEGORIES
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity flag and per-category probabilities."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity_chain(docs, data_dir)).selectExpr(
        "doc_id",
        "scores.toxic > 0.5 AS toxic",
        "scores.toxic AS toxic_probability",
        "scores.junk AS junk_probability",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to a tree model trained on rule-labeled URLs."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(
        pages, URL_RULES, train_url_model(apply_rules(pages, URL_RULES))
    ).drop("url")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbors by quantized inner product for every fiftieth vector."""
    vectors = read_table(spark, data_dir, "embeddings").withColumn(
        "embedding", quantize("embedding", VECTOR_SCALE)
    )
    return top_inner_products(
        vectors.where(col("vec_id") % QUERY_STRIDE == 0), vectors, NUM_NEIGHBORS
    )


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum, shard and slot, plus its shard assignment if one shard were added."""
    entries = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "zeroifnull(octet_length(text)) + 1L AS size",
        "crc32(nvl(text, '')) AS text_crc32",
        "'key' AS law",
    )
    sharded = assign_shards(
        assign_shards(entries, "doc_id", NUM_SHARDS),
        "doc_id",
        NUM_SHARDS + 1,
        "grown_shard",
    )
    return assign_slots(materialize(sharded), "doc_id").select(
        *entries.columns, "shard", "slot", "grown_shard"
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHash(NEAR_DUPLICATE_THRESHOLD)
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    return bpe.encode_with_checksum(
        read_table(spark, data_dir, "documents"), bpe.Tokenizer.load()
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        map_texts(_hash_token_ids, "token_ids", "string").alias("ids_sha256"),
        "decoded_sha256",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, with a count and digest of the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(hit_words)) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "size(hit_words) > 0 AS contaminated",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's PII: counts and a digest of the pattern matches, and all spans serialized as text."""
    docs = read_table(spark, data_dir, "documents")
    spans_template = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    return find_pii(docs, train_from_patterns(docs)).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(pattern_spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in KINDS
        ),
        f"sha2({spans_template.format('pattern_spans')}, 256) AS base_sha256",
        f"{spans_template.format('spans')} AS spans",
        "bigint(size(model_spans)) AS n_model_spans",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is removed as long duplicate substrings, with a digest of the remaining text."""
    return remove_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        "bigint(zeroifnull(octet_length(text))) AS n_bytes",
        "aggregate(removed, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def _hash_token_ids(lists: pa.Array) -> pa.Array:
    return pa.array(
        [
            hashlib.sha256(ids.values.to_numpy().astype("<u4")).hexdigest()
            for ids in lists
        ],
        pa.string(),
    )
