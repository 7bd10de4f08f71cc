"""Entry points that run each operator with production settings, given a Spark session and a data directory.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding),
each stored as ``<name>.parquet``.
"""

from dataclasses import dataclass
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import toxicity
from shelfcast.llm.decontamination import find_leaks, find_too_short_items
from shelfcast.llm.fertility import (
    BASE_COUNT_COLUMNS,
    METRIC_COLUMNS,
    apply_quality_rules,
)
from shelfcast.llm.merkle import Manifest
from shelfcast.llm.mixing import compute_mixing_rates, resample_documents
from shelfcast.llm.quality import QualityModel
from shelfcast.llm.secret_scan import SecretScanner
from shelfcast.llm.sharding import shuffle_into_shards
from shelfcast.llm.simhash import near_duplicate_groups
from shelfcast.llm.starter_findings import generate_synthetic_findings
from shelfcast.llm.substrings import remove_repeats
from shelfcast.llm.token_counts import count_tokens
from shelfcast.llm.url_rules import ALLOW, BLOCK, apply_url_rules, create_rule_table
from shelfcast.llm.vocabularies import resolve_vocabulary_path
from shelfcast.llm.whitening import FitList, Whitening
from shelfcast.sources.results import write_reports
from shelfcast.sources.tables import read_table
from shelfcast.workspace import new_scratch_path

__all__ = [
    "token_counts",
    "quality_verdicts",
    "url_verdicts",
    "quality_scores",
    "simhash_groups",
    "substring_dedup",
    "source_mixture",
    "secret_findings",
    "toxicity_scores",
    "benchmark_contamination",
    "shard_assignments",
    "dataset_manifest",
    "whitened_embeddings",
]

COUNTING_TOKENIZER = "byte_bpe_50k.json"
FERTILITY_VOCABULARIES = ("piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken")
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)

# DuckDB reference queries that define the exact expected results over views of the input tables.
BASE_QUALITY_COUNTS_SQL = (
    files(__package__) / "sql" / "base_quality_counts.sql"
).read_text()
URL_VERDICTS_SQL = (files(__package__) / "sql" / "url_verdicts.sql").read_text()
SUBSTRING_DEDUP_SQL = (files(__package__) / "sql" / "substring_dedup.sql").read_text()


@dataclass(frozen=True)
class LabelSplit:
    """A train/test split for one ``labels`` column. Folds are assigned by CRC-32 of the id, and one is held out."""

    column: str
    n_folds: int
    held_out_fold: int

    def held_out(self) -> Column:
        """Return whether a document is in the held-out fold."""
        return (F.crc32(F.col("doc_id").cast("string")) % self.n_folds).eqNullSafe(
            self.held_out_fold
        )

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return ``doc_id`` and ``label`` for documents outside the held-out fold."""
        labels = read_table(spark, data_dir, "labels")
        return labels.filter(~self.held_out()).select(
            "doc_id", F.col(self.column).alias("label")
        )

    def report(self, scores: DataFrame, threshold: float) -> DataFrame:
        """Add the held-out flag and predicted label to each score."""
        predicted = (F.col("score") >= threshold).cast("int")
        return scores.select(
            "doc_id",
            self.held_out().alias("held_out"),
            "score",
            predicted.alias("predicted"),
        )


QUALITY_SPLIT = LabelSplit("quality", n_folds=4, held_out_fold=2)
TOXICITY_SPLIT = LabelSplit("toxic", n_folds=5, held_out_fold=0)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table."""
    return read_table(spark, data_dir, "documents")


def load_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load benchmark items, using the last sentence as the ``answer`` and the preceding text as the ``question``."""
    question = F.coalesce(
        F.nullif(F.regexp_extract("text", r"(?s)^(.*[.?!])\s+\S", 1), F.lit("")), "text"
    )
    answer = F.substr("text", F.length(question) + 1)
    items = read_table(spark, data_dir, "benchmark")
    return items.select("item_id", question.alias("question"), answer.alias("answer"))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train the toxicity model on the labelled documents in ``data_dir``, excluding the held-out fold."""
    return toxicity.ToxicityModel.fit(
        documents(spark, data_dir), TOXICITY_SPLIT.training_labels(spark, data_dir)
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    tokenizer_dir: str = "",
    token_limit: int = 1024
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the ``token_limit`` context length."""
    counts = count_tokens(
        documents(spark, data_dir),
        resolve_vocabulary_path(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > token_limit)


def quality_verdicts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str = ""
) -> DataFrame:
    """Apply length, repetition and token fertility rules to each document, reporting the first vocabulary's metrics."""
    paths = [
        resolve_vocabulary_path(name, tokenizer_dir) for name in FERTILITY_VOCABULARIES
    ]
    metrics = [F.col(name)[0].alias(name) for name in METRIC_COLUMNS]
    reasons = F.array_join("out_of_band", ",").alias("out_of_band")
    rule_results = apply_quality_rules(documents(spark, data_dir), paths)
    return rule_results.select(
        "doc_id",
        *BASE_COUNT_COLUMNS,
        "base_failed",
        "kept",
        "script",
        *metrics,
        reasons
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its longest match in ``URL_RULES``. Unmatched pages are allowed."""
    return apply_url_rules(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def quality_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.7
) -> DataFrame:
    """Train the quality classifier on the training labels and score every document."""
    docs = documents(spark, data_dir)
    model = QualityModel.fit(docs, QUALITY_SPLIT.training_labels(spark, data_dir))
    return QUALITY_SPLIT.report(model.score(docs), threshold)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20 or more words, keeping the first, and hash each document's remaining words."""
    normalized_text = F.trim(
        F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    deduplicated = remove_repeats(documents(spark, data_dir))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def source_mixture(
    spark: SparkSession, data_dir: str, *, exponent: float = 0.5, seed: int = 0
) -> DataFrame:
    """Sample a shuffled corpus of the same expected size, weighting each source by ``size ** exponent``."""
    docs = documents(spark, data_dir)
    return resample_documents(docs, compute_mixing_rates(docs, exponent=exponent), seed)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each candidate credential with its offset and classification, replacing the value with its digest."""
    findings = SecretScanner.fit(generate_synthetic_findings(spark)).scan(
        documents(spark, data_dir), path="source"
    )
    redacted_columns = F.length("candidate").alias("length"), F.sha2(
        "candidate", 256
    ).alias("value_sha256")
    return findings.select("doc_id", "start", *redacted_columns, "score", "is_secret")


def toxicity_scores(
    spark: SparkSession, data_dir: str, *, threshold: float = toxicity.THRESHOLD
) -> DataFrame:
    """Train the toxicity classifier on the training labels and score every document."""
    return TOXICITY_SPLIT.report(
        train_toxicity_model(spark, data_dir).score(documents(spark, data_dir)),
        threshold,
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the benchmark ``item_ids`` found in each document, with details of the best match.

    Ties are broken by the lowest item id. Items too short to check are written to a report.
    """
    items = load_benchmark_items(spark, data_dir)
    write_reports(
        out_dir or new_scratch_path(spark, "contamination"),
        unchecked_items=find_too_short_items(items),
    )
    ranked_leaks = F.transform(
        "leaks", lambda leak: F.struct(-leak["bm25_share"], leak.alias("leak"))
    )
    matches = find_leaks(documents(spark, data_dir), items).withColumn(
        "best", F.array_min(ranked_leaks)["leak"]
    )
    summary_exprs = "size(leaks) > 0 AS contaminated", "size(leaks) AS n_items"
    return matches.selectExpr(
        "doc_id", *summary_exprs, "best.*", "leaks.item_id AS item_ids"
    )


def shard_assignments(
    spark: SparkSession, data_dir: str, *, n_shards: int = 24, seed: int = 0
) -> DataFrame:
    """Shuffle documents into shards of equal row count and return each document's shard, slot, size and checksum.

    A document's size is its text length in bytes plus eight bytes for the id.
    """
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(documents(spark, data_dir), n_shards, seed).select(
        "doc_id",
        (F.octet_length(text).cast("bigint") + 8).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def dataset_manifest(
    spark: SparkSession, data_dir: str, *, copy_dir: str = ""
) -> DataFrame:
    """Generate a Merkle proof per document and verify the documents in ``copy_dir``, if given, against the root."""
    return Manifest.build(documents(spark, data_dir)).proofs(
        documents(spark, copy_dir) if copy_dir else None
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, *, n_components: int = 16
) -> DataFrame:
    """Project every valid embedding onto the top principal components, each scaled to unit variance."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return (
        Whitening.fit(FitList.of(embeddings), n_components)
        .transform(embeddings)
        .select("vec_id", "whitened")
    )
