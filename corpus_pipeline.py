"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the full output of the previous one, and all but the last preserve the input
schema, regardless of column names. Rows with a null or duplicate id are evaluated on their text
like any other row, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.jobs import Corpus, build_packing_layout
from tillhouse.llm.quality_rules import drop_low_quality
from tillhouse.llm.secret_scan import redact_secrets
from tillhouse.llm.simhash_dedup import drop_near_duplicates
from tillhouse.sources.scratch import Scratch


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by quality rules calibrated on the corpus labels. Null and empty texts are dropped."""
    return drop_low_quality(docs, Corpus(spark, sf_dir)["labels"])


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row (lowest id) per near-duplicate group. Texts without words form one group."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, Corpus(spark, sf_dir)["benchmark"])


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping rows. Null and empty texts are left unchanged."""
    return redact_secrets(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each piece a sequence and offset. A null or empty text becomes one EOS token."""
    return build_packing_layout(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in a corpus directory, saving each result as Parquet."""
    docs = Corpus(spark, sf_dir)["documents"]
    with Scratch(spark) as scratch:
        for _, stage in STAGES:
            docs = scratch.save(stage(spark, docs, sf_dir))
        return Scratch(spark).save(docs)
