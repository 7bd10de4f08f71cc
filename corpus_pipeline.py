"""Five-stage pipeline that turns raw documents into a shuffled training mixture.

Each stage takes a SparkSession, the previous stage's output and the input table directory.
Its output is materialized to Parquet, so losing an executor never recomputes an earlier stage.
All stages process texts without truncation, pass extra columns through, and return no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import queries
from shelfcast.llm.decontamination import drop_contaminated
from shelfcast.llm.mixing import compute_mixing_rates, resample_documents
from shelfcast.llm.secret_scan import REDACTED, SecretScanner
from shelfcast.llm.simhash import drop_near_duplicates
from shelfcast.llm.starter_findings import generate_synthetic_findings
from shelfcast.sources.results import write_table
from shelfcast.workspace import new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``.

    Null text is treated as empty, duplicate rows are kept or dropped together, and empty input returns no rows.
    """
    return queries.train_toxicity_model(spark, sf_dir).drop_toxic(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster (3-word shingles, linked at Hamming distance <= 2).

    Texts with no words form one cluster, duplicate rows are kept once, and rows with a null id are dropped.
    Empty input returns no rows.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item from ``sf_dir``.

    Null and empty texts are kept, duplicate rows are kept or dropped together, and empty input returns no rows.
    """
    return drop_contaminated(docs, queries.load_benchmark_items(spark, sf_dir))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a redaction marker and recompute ``n_chars`` if the column exists.

    All rows are kept, including duplicates. Null text stays null, and empty input returns no rows.
    """
    redacted_df = SecretScanner.fit(generate_synthetic_findings(spark)).redact(
        docs, "source" if "source" in docs.columns else None
    )
    if "n_chars" not in docs.columns:
        return redacted_df
    n_chars = F.when(F.col("text").contains(REDACTED), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and shuffle documents so each source's share is proportional to the square root of its size.

    A null source is its own group, and null text is treated as empty. Duplicate rows get identical, adjacent
    copies. Existing ``copy`` and ``shuffle_key`` columns are overwritten, and empty input returns no rows.
    """
    return resample_documents(docs, compute_mixing_rates(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_contaminated),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix_sources),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output to ``<out_dir>/<stage name>``."""
    out_dir = out_dir or new_scratch_path(spark, "corpus")
    docs = queries.documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{out_dir}/{name}")
    return docs
