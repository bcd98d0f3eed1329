"""Queries that run each operator on a full corpus directory with production settings and report per-row results."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, size

from starloft.llm.corpus import Holdout, read_corpus
from starloft.llm.decontamination import find_contamination, flag_contaminated
from starloft.llm.jaccard_join import cluster_near_duplicates
from starloft.llm.language import identify_languages, train_language_model
from starloft.llm.packing import chunk_documents, assign_chunks
from starloft.llm.quality_classifier import score_quality, train_quality_model
from starloft.llm.quality_rules import apply_quality_rules, build_language_references
from starloft.llm.repeated_spans import remove_repeated_spans
from starloft.llm.sharding import assign_shards, write_shards
from starloft.llm.tokens import tokenize
from starloft.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from starloft.llm.url_filter import Rule, classify_urls
from starloft.sources.scratch import materialize, new_scratch_path

LANGUAGE_HOLDOUT = QUALITY_HOLDOUT = Holdout(folds=4, fold=2)
TOXICITY_HOLDOUT = Holdout(folds=5, fold=0)
QUALITY_THRESHOLD, TOXICITY_THRESHOLD = 0.7, 0.5

TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT = 1
SHARDS = [f"shard-{index:03d}" for index in range(64)]

URL_RULES = [
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language and language spans, excluding `held_out` documents from training."""
    docs = read_corpus(spark, data_dir)
    model = train_language_model(docs.where(~LANGUAGE_HOLDOUT.holds()))
    return identify_languages(
        docs.select("doc_id", LANGUAGE_HOLDOUT.holds(), "text"), model
    ).drop("text")


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, excluding `held_out` labels from training."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    labels = QUALITY_HOLDOUT.training_labels(
        read_corpus(spark, data_dir, "labels"), "quality"
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_quality(docs, train_quality_model(docs, labels))
    return scored.select("doc_id", QUALITY_HOLDOUT.holds(), "score", predicted)


def train_corpus_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus labels, excluding the holdout set."""
    labels = TOXICITY_HOLDOUT.training_labels(
        read_corpus(spark, data_dir, "labels"), "toxic"
    )
    return train_toxicity_model(read_corpus(spark, data_dir), labels)


def document_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and number of matched clauses."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(docs, train_corpus_toxicity_model(spark, data_dir))
    return scored.select(
        "doc_id",
        TOXICITY_HOLDOUT.holds(),
        "score",
        predicted,
        size("clauses").alias("n_clauses"),
    )


def document_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count metrics, distances to the nearest corpus language profile, and `kept` flag."""
    docs = read_corpus(spark, data_dir)
    return apply_quality_rules(
        docs.select("doc_id", "text"), build_language_references(docs)
    ).drop("text")


def compute_chunk_digests(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each chunk's position in the packed 2048-token sequences, with a checksum in place of its token IDs.

    `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks, plan = chunk_documents(tokenize(docs, tokenizer_file, END_OF_DOCUMENT))
    digests = chunks.select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return assign_chunks(materialize(digests), plan)


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Run `compute_chunk_digests` on the full corpus."""
    return compute_chunk_digests(read_corpus(spark, data_dir), tokenizer_dir)


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages seen earlier in the corpus and return each document's text and removed character count."""
    cleaned = remove_repeated_spans(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    removed_chars = "aggregate(removed, 0L, (total, range) -> total + range.end - range.start) AS removed_chars"
    return cleaned.selectExpr(
        "doc_id", "size(removed) > 0 AS has_repeats", removed_chars, "text"
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains benchmark items and report the item with the highest coverage."""
    docs = read_corpus(spark, data_dir).select("doc_id", "text")
    return flag_contaminated(
        docs, find_contamination(docs, read_corpus(spark, data_dir, "benchmark"))
    ).drop("text")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking pairs whose five-word shingles have a Jaccard similarity of at least 0.8."""
    return cluster_near_duplicates(read_corpus(spark, data_dir))


def classify_pages(pages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Classify each page using `URL_RULES` and a URL blocklist."""
    return classify_urls(pages.select("page_id", "url"), blocklist, URL_RULES).drop(
        "url"
    )


def document_shards(
    spark: SparkSession, data_dir: str, shard_dir: str | None = None
) -> DataFrame:
    """Write all documents to `SHARDS` and read each document's shard assignment back from the output.

    If `shard_dir` is omitted, the files are written to a scratch path that lasts only as long as the application.
    """
    written_docs = write_shards(
        assign_shards(read_corpus(spark, data_dir), SHARDS),
        shard_dir or new_scratch_path(spark),
    )
    return written_docs.select(
        "doc_id", "slot", "shard", crc32("text").alias("text_crc32")
    )
