"""Information-theoretic sanitisation of personal data (PII), using only Spark built-in functions.

Masking an identifier is not enough if it can be inferred from context. Following Sánchez and Batet,
"C-sanitized" (2016), an entity c has information content IC(c) = -log p(c), of which a term t discloses
PMI(c; t) = log p(c | t) - log p(c). Both are estimated from document frequencies over the whole
corpus. A term that exceeds the disclosure threshold is replaced by its generalisation, or redacted
if the generalisation also exceeds it.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermogate.execution import lookup, split_by_bloom_filter, sparse_lookup
from thermogate.functions.columns import alias_columns
from thermogate.llm.identifiers import IDENTIFIER_DETECTORS, Detector
from thermogate.llm.spans import (
    evaluate_once,
    find_matches,
    covered_offsets,
    replace_spans,
)
from thermogate.llm.tasks import column, exclude_columns
from thermogate.sources.storage import PersistFn, materialize, scratch

REVEALING_TERM = "term"
REMOVED = "[REMOVED]"

_WORD_CHARACTERS = r"\p{L}\p{M}\p{N}"


def stem(term: Column) -> Column:
    """Generalise a term to its first three characters plus a wildcard, which requires no taxonomy."""
    return F.concat(F.substring(term, 1, 3), F.lit("*"))


@dataclass(frozen=True)
class DisclosurePolicy:
    """The entities to protect and the disclosure thresholds for terms.

    A term co-occurs with an entity if a document contains both, at any distance. It is revealing if
    they co-occur in at least ``min_texts`` distinct texts and it discloses at least ``max_disclosure``
    of the entity's information content; 1 means the term never occurs without the entity. A revealing
    term is sanitised throughout every document in which it co-occurs with that entity.
    """

    detectors: Sequence[Detector] = IDENTIFIER_DETECTORS
    min_texts: int = 1
    max_disclosure: float = 0.9
    generalise: Callable[[Column], Column] = stem


def _make_span(
    match: Column, rank: int, kind: str, replacement: Column, value: Column
) -> Column:
    """Build a span struct that sorts by start offset, then by detector order."""
    fields = {
        "start": match["start"],
        "rank": F.lit(rank),
        "end": match["end"],
        "kind": F.lit(kind),
    }
    return F.struct(*alias_columns(**fields, replacement=replacement, value=value))


def _detect_entities(text: Column, detectors: Sequence[Detector]) -> Column:
    def run_detector(rank: int, detector: Detector) -> Column:
        valid = F.filter(
            find_matches(text, detector.pattern),
            lambda match: detector.is_valid(match["value"]),
        )
        mask = F.lit(f"[{detector.kind.upper()}]")
        spans = F.transform(
            valid,
            lambda match: _make_span(
                match, rank, detector.kind, mask, detector.identity(match["value"])
            ),
        )
        return F.when(text.rlike(detector.cue), spans).otherwise(F.array())

    passes_prefilter = reduce(
        lambda a, b: a | b,
        map(text.rlike, dict.fromkeys(detector.cue for detector in detectors)),
    )
    spans = F.sort_array(
        F.concat(
            *(run_detector(rank, detector) for rank, detector in enumerate(detectors))
        )
    )
    return F.when(passes_prefilter, spans).otherwise(F.array())


def _entity_and_term_spans(text: Column, entities: Column, rank: int) -> Column:
    """Return entity and term spans as one sorted array, excluding words that start inside an entity."""
    words = find_matches(text, f"[{_WORD_CHARACTERS}]+")
    terms = F.transform(
        words,
        lambda word: _make_span(
            word, rank, REVEALING_TERM, F.lit(REMOVED), F.lower(word["value"])
        ),
    )

    def drop_covered_terms(spans: Column) -> Column:
        def filter_spans(covered: Column) -> Column:
            return F.filter(
                spans,
                lambda span, i: (span["rank"] < rank) | (span["start"] >= covered[i]),
            )

        return evaluate_once(covered_offsets(spans), filter_spans)

    return evaluate_once(F.sort_array(F.concat(entities, terms)), drop_covered_terms)


def _entity_occurrences(
    pii_texts: DataFrame, policy: DisclosurePolicy, keep: PersistFn
) -> DataFrame:
    """Return one row per text ``key`` and ``entity``, with the entity's document frequency in ``with_entity``.

    Entities that occur in exactly the same texts are disclosed by the same terms, so only one is
    retained. A long list of addresses is therefore joined to its terms once, not once per address.
    """
    spans = F.filter("spans", lambda span: span["kind"] != REVEALING_TERM)
    hashes = F.array_distinct(
        F.transform(spans, lambda span: F.xxhash64(span["kind"], span["value"]))
    )
    mentions = keep(
        pii_texts.select("key", "copies", F.explode(hashes).alias("entity"))
    )
    aggregates = alias_columns(
        with_entity="sum(copies)",
        n_texts="count(*)",
        texts="sum(CAST(xxhash64(key) AS DECIMAL(28,0)))",
    )
    entities = (
        mentions.groupBy("entity")
        .agg(*aggregates)
        .filter(F.col("n_texts") >= policy.min_texts)
    )
    entities = (
        entities.groupBy("texts", "with_entity")
        .agg(F.min("entity").alias("entity"))
        .drop("texts")
    )
    return keep(
        lookup(
            mentions.drop("copies"),
            keep(entities),
            ["entity"],
            "inner",
            spread_by=["key"],
        )
    )


def _terms_with_generalisations(policy: DisclosurePolicy) -> Column:
    """Return the distinct union of ``terms`` and their generalisations."""
    return F.array_union(
        "terms", F.transform("terms", lambda term: policy.generalise(term))
    )


def _document_frequencies(
    texts: DataFrame, target_terms: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Count the corpus documents containing each target ``clue`` (the hash of a term or generalisation)."""
    terms = F.array_remove(
        F.array_distinct(F.split(F.lower("text"), f"[^{_WORD_CHARACTERS}]+")), ""
    )
    exploded = texts.select(terms.alias("terms")).select(
        F.explode(_terms_with_generalisations(policy)).alias("clue")
    )
    candidates, _ = split_by_bloom_filter(
        exploded.select(F.xxhash64("clue").alias("clue")), target_terms, ["clue"]
    )
    return candidates.groupBy("clue").agg(F.count("*").alias("with_clue"))


def _exceeds_disclosure_threshold(
    cooccurrences: Column, n_documents: int, policy: DisclosurePolicy
) -> Column:
    """Check whether a term exceeds the threshold, given an entity in ``cooccurrences`` of its ``with_clue`` documents."""
    information_content = -F.log(F.col("with_entity") / n_documents)
    pmi = F.log(cooccurrences / F.col("with_clue")) + information_content
    return (pmi > 0) & (pmi >= policy.max_disclosure * information_content)


def _find_candidate_terms(
    texts: DataFrame,
    pii_texts: DataFrame,
    n_documents: int,
    policy: DisclosurePolicy,
    keep: PersistFn,
) -> DataFrame:
    """Return one row per text, entity and term (``clue``) that is rare enough to reveal that entity.

    A term is pruned only if it would stay below the threshold even if it occurred in all of the entity's documents.
    A term's most frequent co-occurring entity is the easiest to reveal, so it is used to prune before the join.
    """
    occurrences = _entity_occurrences(pii_texts, policy, keep)
    may_disclose = _exceeds_disclosure_threshold(
        F.col("with_entity"), n_documents, policy
    )
    max_entity_freq = F.max("with_entity").alias("with_entity")
    terms = F.array_distinct(
        F.filter("spans", lambda span: span["kind"] == REVEALING_TERM)["value"]
    )
    terms = pii_texts.select("key", "copies", terms.alias("terms")).join(
        occurrences.groupBy("key").agg(max_entity_freq), "key"
    )
    text_terms = terms.select(
        "key",
        "copies",
        "with_entity",
        F.explode(_terms_with_generalisations(policy)).alias("clue"),
    )
    text_terms = keep(text_terms.withColumn("clue", F.xxhash64("clue")))
    target_terms = keep(text_terms.groupBy("clue").agg(max_entity_freq))
    frequencies = _document_frequencies(texts, target_terms, policy).join(
        target_terms, "clue"
    )
    rare_terms = keep(frequencies.filter(may_disclose).drop("with_entity"))
    candidates = sparse_lookup(
        text_terms, rare_terms, ["clue"], "inner", spread_by=["key"]
    ).filter(may_disclose)
    pairs = lookup(
        candidates.drop("with_entity"),
        occurrences,
        ["key"],
        "inner",
        spread_by=["clue"],
    )
    return keep(
        pairs.filter(
            _exceeds_disclosure_threshold(F.col("with_entity"), n_documents, policy)
        )
    )


def _find_revealing_terms(
    texts: DataFrame, pii_texts: DataFrame, policy: DisclosurePolicy, keep: PersistFn
) -> DataFrame:
    """For each text ``key`` and term (``clue``), return the ``entities`` in that text that the term reveals."""
    n_documents = max(texts.count(), 1)
    candidates = _find_candidate_terms(texts, pii_texts, n_documents, policy, keep)
    pairs = candidates.groupBy("entity", "clue", "with_entity", "with_clue")
    pairs = pairs.agg(F.sum("copies").alias("together"), F.count("*").alias("n_texts"))
    is_revealing = (
        F.col("n_texts") >= policy.min_texts
    ) & _exceeds_disclosure_threshold(F.col("together"), n_documents, policy)
    pairs = keep(pairs.filter(is_revealing).select("entity", "clue"))
    matched = sparse_lookup(
        candidates, pairs, ["entity", "clue"], "left_semi", spread_by=["key"]
    )
    return keep(
        matched.groupBy("key", "clue").agg(F.collect_list("entity").alias("entities"))
    )


def _term_spans(
    texts: DataFrame, entities: Column, policy: DisclosurePolicy
) -> DataFrame:
    """Return the spans of revealing terms by text ``key``. Only the result stays persisted after the call."""
    rank = len(policy.detectors)
    pii_texts = (
        texts.filter(F.size(entities) > 0)
        .groupBy("text")
        .agg(F.count("*").alias("copies"))
    )
    spans = _entity_and_term_spans(F.col("text"), entities, rank)
    with scratch(texts.sparkSession) as keep:
        pii_texts = keep(
            pii_texts.select(
                F.sha1("text").alias("key"), "copies", spans.alias("spans")
            )
        )
        revealing = _find_revealing_terms(texts, pii_texts, policy, keep)

        words = split_by_bloom_filter(pii_texts, revealing, ["key"])[0].select(
            "key", F.explode("spans").alias("word")
        )
        words = words.filter(F.col("word.rank") == rank).withColumn(
            "clue", F.xxhash64("word.value")
        )
        generalised = policy.generalise(F.col("word.value"))
        join_kwargs = {"on": ["key", "clue"], "spread_by": ["key"], "salts": 1}
        matched = sparse_lookup(
            words, revealing, how="inner", **join_kwargs
        ).withColumn("clue", F.xxhash64(generalised))
        joined = lookup(
            matched,
            revealing.withColumnRenamed("entities", "still_revealed"),
            how="left",
            **join_kwargs,
        )
        replacement = F.when(
            F.arrays_overlap("entities", "still_revealed"), REMOVED
        ).otherwise(generalised)
        span = _make_span(F.col("word"), rank, REVEALING_TERM, replacement, F.lit(""))
        return materialize(
            joined.groupBy("key").agg(F.collect_list(span).alias("terms")),
            "revealing-terms",
        )


def find_personal_data(
    documents: DataFrame,
    policy: DisclosurePolicy = DisclosurePolicy(),
    carry: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``carry`` columns, PII ``spans`` and ``sanitised`` text for every row, including duplicates.

    Each span has ``kind``, ``start``, ``end`` and ``replacement``. Spans use code point offsets, may
    overlap, and are sorted by start, then by detector, with revealing terms last. Texts without
    entities, including null and empty ones, have no spans and pass through unchanged with no shuffle.
    A computed column overrides a ``carry`` column of the same name.
    """
    text = F.col("text")
    carry_columns = exclude_columns(carry, ["spans", "sanitised"])
    entities = _detect_entities(text, policy.detectors)
    rows = documents.select(
        F.struct(*map(column, carry_columns)).alias("carried"),
        "text",
        entities.alias("spans"),
    )
    clean_rows = rows.filter("size(spans) = 0").withColumn("spans", F.array())
    pii_rows = rows.filter("size(spans) > 0").withColumn("key", F.sha1("text"))
    terms = _term_spans(documents.select("text"), entities, policy)
    pii_rows = lookup(pii_rows, terms, ["key"], "left", spread_by=["string(carried)"])
    all_spans = F.sort_array(F.concat("spans", F.coalesce("terms", F.array()))).alias(
        "spans"
    )
    annotated = pii_rows.select("carried", "text", all_spans).union(clean_rows)
    output_spans = F.transform("spans", lambda span: span.dropFields("rank", "value"))
    return annotated.select(
        "carried.*",
        output_spans.alias("spans"),
        replace_spans(text, F.col("spans")).alias("sanitised"),
    )


def sanitise(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """Replace ``text`` with the sanitised text from ``find_personal_data``, preserving all rows and columns.

    If an ``n_chars`` column exists, it is updated for each text that changed.
    """
    other_columns = F.struct(
        *map(column, exclude_columns(documents.columns, ["text"]))
    ).alias("others")
    result = find_personal_data(
        documents.select(other_columns, "text"), policy, ["others"]
    )
    if "n_chars" in documents.columns:
        length = F.when(F.size("spans") > 0, F.length("sanitised")).otherwise(
            F.col("others.n_chars")
        )
        result = result.withColumn(
            "others", F.col("others").withField("n_chars", length)
        )
    return result.select("others.*", F.col("sanitised").alias("text")).select(
        *map(column, documents.columns)
    )
