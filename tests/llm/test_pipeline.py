"""The corpus in these tests, including its email address and benchmark item, is synthetic."""

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    random_text,
    words,
)
from tests.support import collect_dicts
from thermogate.llm import decontamination
from thermogate.llm.latent_space import hashes_to_terms
from thermogate.llm.pieces import load_vocabulary
from thermogate.llm.words import tokenize_alphanumeric
from thermogate.sources.storage import scratch

BENCHMARK_ITEM = random_text(30, 9000)
CLEAN_TEXTS = {doc_id: random_text(120, doc_id) for doc_id in range(100)}
LOW_QUALITY_TEXTS = {
    doc_id: "### ".join(words(120, doc_id)) for doc_id in range(100, 140)
}
INJECTED_TEXTS = {
    200: CLEAN_TEXTS[5],
    201: f"{CLEAN_TEXTS[6]} kalo",
    202: f"{random_text(70, 202)} {BENCHMARK_ITEM} {random_text(70, 302)}",
    203: f"{random_text(100, 203)} ka nobody@example.org ka",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_TEXTS | LOW_QUALITY_TEXTS | INJECTED_TEXTS
    tables = {
        "documents": documents(spark, list(texts.values()), list(texts)),
        "labels": spark.createDataFrame(
            [(n, int(n in CLEAN_TEXTS)) for n in CLEAN_TEXTS | LOW_QUALITY_TEXTS],
            "doc_id long, quality int",
        ),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, folder):
    actual = collect_by_id(corpus_pipeline.run(spark, folder))
    texts = dict(
        zip(
            actual,
            load_vocabulary()
            .decode(pa.array([row["ids"] for row in actual.values()]))
            .to_pylist(),
        )
    )
    assert all(actual[doc_id]["n_chars"] == len(text) for doc_id, text in texts.items())
    assert texts.pop(203).endswith(" ka [EMAIL] ka") and texts == CLEAN_TEXTS


@pytest.mark.parametrize("texts", [[], [*EDGE_CASE_TEXTS, "x"]])
def test_stages_pass_through_edge_case_rows_and_extra_columns(spark, folder, texts):
    docs_df = documents(
        spark, texts, [None, *range(1000, 1007), 1002][: len(texts)], clashing=True
    )
    input_dtypes = docs_df.dtypes
    with scratch(spark) as materialize:
        for _, stage in corpus_pipeline.STAGES:
            assert docs_df.dtypes == input_dtypes
            docs_df = materialize(stage(spark, docs_df, folder))
        actual = collect_dicts(docs_df)
    expected_ids = [None, 1000, *range(1002, 1007)] if texts else []
    assert sorted((row["doc_id"] for row in actual), key=str) == sorted(
        expected_ids, key=str
    )


def test_decontamination_fits_projection_on_all_input_texts(spark, folder, monkeypatch):
    fitted, fit = [], decontamination.fit_projection
    monkeypatch.setattr(
        decontamination,
        "fit_projection",
        lambda *args: fitted.append(fit(*args)) or fitted[-1],
    )
    topics = [f"topic{i}" for i in range(40)]
    docs_df = documents(
        spark, [f"{topic} " * 50_000 for topic in topics] + [BENCHMARK_ITEM]
    )
    uncontaminated_df = corpus_pipeline.keep_uncontaminated(spark, docs_df, folder)
    assert sorted(collect_by_id(uncontaminated_df.select("doc_id"))) == list(
        range(len(topics))
    )
    vectors = fitted[0][hashes_to_terms(tokenize_alphanumeric(pa.array(topics)).hashes)]
    assert (np.linalg.norm(vectors, axis=1) > 1).sum() == len(topics)
