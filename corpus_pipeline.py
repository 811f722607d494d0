"""Convert raw documents to training tokens: filter by quality, deduplicate, decontaminate, sanitise, encode.

Quality filtering runs first so that a good document is never dropped as a duplicate of a low-quality one.
Personal data is sanitised after all text comparisons and before encoding.
"""

from pyspark.sql import DataFrame, SparkSession

from thermogate.llm.decontamination import drop_contaminated
from thermogate.llm.jobs import fit_quality_model, read_corpus_table
from thermogate.llm.near_duplicates import drop_near_duplicates
from thermogate.llm.personal_data import sanitise
from thermogate.llm.pieces import encode_texts, load_vocabulary
from thermogate.llm.quality import drop_low_quality
from thermogate.sources.storage import materialize, scratch


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the quality classifier. If no rows are labelled, all are kept."""
    return drop_low_quality(docs, fit_quality_model(spark, docs, sf_dir))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest ID per cluster. Rows with a null ID are kept."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows contaminated by a benchmark item. Rows with null or empty text are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask personal identifiers and the terms that reveal them, and update ``n_chars``. All rows are kept."""
    return sanitise(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the text column with token ``ids`` and ``n_tokens``. Null and empty texts produce no tokens."""
    return encode_texts(
        docs, load_vocabulary(), carry=[name for name in docs.columns if name != "text"]
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_copy),
    ("decontamination", keep_uncontaminated),
    ("personal_data", mask_personal_data),
    ("encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to shared storage as Parquet and reading it back.

    Only the final table is retained, because intermediate tables still contain personal data.
    """
    *intermediate_stages, (final_name, final_stage) = STAGES
    docs = read_corpus_table(spark, sf_dir, "documents")
    with scratch(spark) as checkpoint:
        for _, stage in intermediate_stages:
            docs = checkpoint(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir), final_name)
