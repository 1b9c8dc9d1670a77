"""Text and feature enrichment of ledger rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinlens.functions.text import clean_description, sanitize
from coinlens.sources.tables import Tables


def sanitize_text(ledger: DataFrame, max_length: int = 255) -> DataFrame:
    """Descriptions ready for storage: null to empty, tags stripped, trimmed, cut."""
    return ledger.select("id", sanitize(F.col("description"), max_length).alias("description"))


def clean_descriptions(ledger: DataFrame) -> DataFrame:
    """Normalised descriptions: lower case, letters, digits and single spaces."""
    return ledger.select("id", clean_description(F.col("description")).alias("description_clean"))


def training_set(ledger: DataFrame) -> DataFrame:
    """Labelled expense descriptions: both description and category present."""
    return ledger.filter(
        (F.col("amount") < 0) & F.col("description").isNotNull() & F.col("category").isNotNull()
    ).select("id", "description", "category")


def run_sanitize_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return sanitize_text(Tables(spark, base_dir).ledger)


def run_clean_descriptions(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_descriptions(Tables(spark, base_dir).ledger)


def run_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    return training_set(Tables(spark, base_dir).ledger)


SANITIZE_TEXT_SQL = r"""
SELECT id, substring(regexp_replace(regexp_replace(coalesce(description, ''), '</?[A-Za-z][^<>]*>', '', 'g'),
                                    '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'), 1, 255) AS description
FROM ledger
"""

CLEAN_DESCRIPTIONS_SQL = r"""
WITH c AS (
  SELECT id, trim(regexp_replace(regexp_replace(lower(description), '[^\p{L}\p{N}\s]', '', 'g'), '\s+', ' ', 'g'))
    AS d FROM ledger)
SELECT id, CASE WHEN d IS NULL OR d = '' THEN 'Unknown' ELSE d END AS description_clean FROM c
"""

TRAINING_SET_SQL = """
SELECT id, description, category FROM ledger
WHERE amount < 0 AND description IS NOT NULL AND category IS NOT NULL
"""
