"""Jobs that run each corpus operator on the full tables in a data directory, using production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermogate.llm import quality, warc
from thermogate.llm.decontamination import find_contamination
from thermogate.llm.embedding_duplicates import cluster_embedding_duplicates
from thermogate.llm.identifiers import IDENTIFIER_DETECTORS
from thermogate.llm.language_id import identify_languages, train_language_classifier
from thermogate.llm.licenses import scan_licenses
from thermogate.llm.likelihood import score_likelihood
from thermogate.llm.near_duplicates import cluster_near_duplicates
from thermogate.llm.personal_data import REVEALING_TERM, find_personal_data
from thermogate.llm.pieces import encode_texts, load_vocabulary
from thermogate.sources.storage import new_scratch_path
from thermogate.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def held_out(n_folds: int) -> Column:
    """Return a predicate for the one of ``n_folds`` folds excluded from training. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(2)


def fit_quality_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> quality.QualityModel:
    """Train a quality model on ``documents``, excluding held-out labels."""
    return quality.train_quality_model(
        documents, read_corpus_table(spark, data_dir, "labels").filter(~held_out(4))
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses declared in each document."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality score and predicted label, holding out a quarter for evaluation."""
    documents = read_corpus_table(spark, data_dir, "documents")
    scores = quality.score_quality(
        documents, fit_quality_model(spark, documents, data_dir)
    )
    predicted = (F.col("score") >= quality.ACCEPTANCE_THRESHOLD).cast("int")
    return scores.select(
        "doc_id", held_out(4).alias("held_out"), "score", predicted.alias("predicted")
    )


def piece_encoding(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode each document as token ids and check whether they decode to the original text."""
    return encode_texts(
        read_corpus_table(spark, data_dir, "documents"),
        load_vocabulary(model_path),
        verify=True,
    )


def likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under the unigram baseline and context tree model, holding out a seventh."""
    scores = score_likelihood(
        read_corpus_table(spark, data_dir, "documents"), learn_from=~held_out(7)
    )
    count_cols = ("n_tokens", "n_known", "train_tokens")
    return scores.selectExpr(
        "doc_id",
        "NOT training AS held_out",
        *count_cols,
        "base_score",
        "score",
        "bits_per_byte",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's spans of identifiers and terms that reveal them, without the matched text."""

    def filter_spans(kind: str) -> Column:
        return F.filter("spans", lambda span: span["kind"] == kind)

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    identifier_spans = F.filter("spans", lambda span: span["kind"] != REVEALING_TERM)
    return find_personal_data(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(detector.kind)).cast("long").alias(f"n_{detector.kind}")
            for detector in IDENTIFIER_DETECTORS
        ),
        F.sha2(format_spans(identifier_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vector's link count and connected component among vectors with the same label."""
    return cluster_embedding_duplicates(
        read_corpus_table(spark, data_dir, "embeddings")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items that contaminate each document."""
    return find_contamination(
        *(
            read_corpus_table(spark, data_dir, name)
            for name in ("documents", "benchmark")
        )
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the pages to a WARC archive, read it back, and return each page's record metadata."""
    archive_path = out_dir or new_scratch_path(spark, "warc")
    warc.write_archive(read_corpus_table(spark, data_dir, "pages"), archive_path)
    records = warc.resolve_revisits(
        warc.scan_archive(spark, archive_path, payloads=False)
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter for evaluation."""
    documents = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        documents, train_language_classifier(documents.filter(~held_out(4)))
    )
    return predictions.select(
        "doc_id", held_out(4).alias("held_out"), "lang_pred", "score"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_corpus_table(spark, data_dir, "documents"))
