"""Ready-to-run jobs over tables of documents and web pages.

Each takes the session and the folder that holds the tables as ``<name>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starfreight.llm.decontamination import find_passages
from starfreight.llm.licenses import find_licenses
from starfreight.llm.manifest import folded_root, leaf_digest, prove
from starfreight.llm.near_duplicates import near_duplicates
from starfreight.llm.page_text import extract_text
from starfreight.llm.personal_data import BASE_KINDS as PERSONAL_KINDS, find_personal_data
from starfreight.llm.pieces import encode_documents
from starfreight.llm.quality import judge_quality
from starfreight.llm.ranked_search import rank_documents
from starfreight.llm.secret_scan import BASE_KINDS as SECRET_KINDS, find_secrets
from starfreight.llm.sharding import assign_shards
from starfreight.llm.toxicity import score_toxicity
from starfreight.llm.url_filter import Rule, judge_urls

URL_RULES = [Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"),
             Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/")]
SHARD_BYTES = 16 * 1024 * 1024
# A document that scores at least this much counts as toxic.
TOXIC_SCORE = 0.7
PIECE_MODEL = "piece_bpe_32k.model"


def _table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _digest(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    """Counts and a digest of the spans of ``kinds``, and all spans as text."""
    def of(*chosen: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*chosen))

    base = of(*kinds)
    return found.select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in kinds],
        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("spans")).alias("spans"))


def benchmark_passages(spark: SparkSession, source: str) -> DataFrame:
    """Documents that hold benchmark items, with the place and edit distance of each."""
    return find_passages(_table(spark, source, "documents"), _table(spark, source, "benchmark"))


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return judge_urls(_table(spark, source, "pages"), URL_RULES)


def secrets(spark: SparkSession, source: str) -> DataFrame:
    """Passwords, keys and tokens in each document."""
    return _digest(find_secrets(_table(spark, source, "documents")), SECRET_KINDS)


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """The group of near copies of each document, on three-word shingles of similarity 0.85."""
    return near_duplicates(_table(spark, source, "documents"), shingle_words=3, percent=85)


def license_notices(spark: SparkSession, source: str) -> DataFrame:
    """Licence notices in each document."""
    return find_licenses(_table(spark, source, "documents"))


def personal_data(spark: SparkSession, source: str) -> DataFrame:
    """E-mail addresses, network addresses, card, phone and account numbers in each document."""
    return _digest(find_personal_data(_table(spark, source, "documents")), PERSONAL_KINDS)


def page_texts(spark: SparkSession, source: str) -> DataFrame:
    """The main text of each web page."""
    return extract_text(_table(spark, source, "pages"))


def document_quality(spark: SparkSession, source: str) -> DataFrame:
    """Statistics and the quality verdict of each document."""
    return judge_quality(_table(spark, source, "documents"), _table(spark, source, "labels"))


def piece_digests(spark: SparkSession, source: str, tokenizers: str | None = None) -> DataFrame:
    """Token counts and digests of each document's ids and decoded text.

    ``tokenizers`` is the folder of the model; by default, environment variable TOKENIZER_DIR.
    """
    model = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    coded = encode_documents(_table(spark, source, "documents"), model)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_shards(spark: SparkSession, source: str) -> DataFrame:
    """The shard of each document, for shards of at most 16 MB of text."""
    sized = _table(spark, source, "documents").select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).alias("n_bytes"))
    return assign_shards(sized, "doc_id", "n_bytes", SHARD_BYTES)


def document_proofs(spark: SparkSession, source: str) -> DataFrame:
    """The Merkle proof of each document, and whether a copy of the table still matches the root.

    In the copy to be examined, the texts of about half of the documents have lost their
    line breaks; the proofs tell which.
    """
    documents = _table(spark, source, "documents")
    changed = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0, F.replace("text", F.lit("\n"), F.lit("")))

    def leaf(text: Column) -> Column:
        return leaf_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    rows = documents.select("doc_id", "source", leaf(F.col("text")).alias("leaf"),
                            leaf(F.coalesce(changed, F.col("text"))).alias("seen"))
    proved = prove(rows, "source", "doc_id", "leaf").select(
        "row.*", "subroot", "root", "proof", folded_root(F.col("row.seen"), F.col("proof")).alias("folded_root"))
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), "")
    return proved.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def documents_of_items(spark: SparkSession, source: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return rank_documents(_table(spark, source, "documents"), _table(spark, source, "benchmark"))


def _held_out(doc_id: Column) -> Column:
    """About a third of all documents, whose labels no model learns from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, source: str) -> DataFrame:
    """How likely each document is toxic; the labels of held-out documents are left for measuring."""
    labels = _table(spark, source, "labels").where(~_held_out(F.col("doc_id")))
    return score_toxicity(_table(spark, source, "documents"), labels).select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"))
