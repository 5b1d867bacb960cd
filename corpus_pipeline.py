"""Convert raw documents to token IDs for training: filter, deduplicate, decontaminate, redact and encode.

Each stage takes the Spark session, the output of the previous stage, and the directory containing the corpus tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from tallygrid.llm import bpe, decontamination, jaccard_join, pii, quality
from tallygrid.llm.pii_examples import generate_annotated_sentences
from tallygrid.llm.tables import read_table, read_trusted_ids
from tallygrid.plans.workspace import create_scratch_dir, temporary_checkpoints
from tallygrid.sources.parquet import write_parquet


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the rows that pass the quality rules, unchanged.

    Rows with null or empty text are dropped. Duplicate rows are either all kept or all dropped.
    """
    likelihood_ratios = quality.fit_likelihood_ratios(
        docs, read_trusted_ids(spark, sf_dir)
    )
    return quality.drop_low_quality(docs, likelihood_ratios)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster. Rows with no words or no ID are all kept."""
    return jaccard_join.drop_near_duplicates(docs)


def filter_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the rows that contain no benchmark item, unchanged. Rows with null or empty text are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. All rows are kept, and null text stays null."""
    return pii.redact_pii(
        docs, pii.fit_pii_model(generate_annotated_sentences(spark))
    ).withColumn("n_chars", length("text").cast("bigint"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the ``token_ids`` and ``n_tokens`` columns. Null text produces no tokens."""
    return bpe.encode(docs, bpe.Vocabulary.load()).withColumn(
        "n_tokens", size("token_ids").cast("bigint")
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_duplicates", deduplicate_documents),
    ("decontamination", filter_contaminated),
    ("pii_redaction", redact_documents),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run the pipeline on the ``documents`` table. Each stage writes Parquet under ``folder`` for the next to read.

    If ``folder`` is omitted, output goes to a shared scratch directory that lasts until the application ends.
    """
    folder = folder or create_scratch_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_checkpoints():
            docs = write_parquet(stage(spark, docs, sf_dir), f"{folder}/{name}")
    return docs
