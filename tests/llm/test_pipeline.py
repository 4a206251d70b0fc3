"""End-to-end pipeline tests on sample data with injected records, and on edge cases."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from starloom.llm.documents import read_table, materialize
from starloom.session import create_local_dataframe
from tests.llm.support import documents, edge_case_rows
from tests.support import as_multiset


def run_pipeline_stages(spark, docs, data_dir):
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        results[name] = docs = materialize(stage(spark, docs, data_dir), name)
    return results


def test_each_stage_processes_previous_stage_output(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    high_quality_doc = (
        docs.join(labels.filter("quality = 1"), "doc_id")
        .filter("n_chars > 3000")
        .orderBy("doc_id")
        .first()
    )
    # Synthetic records: a new clean document, an exact duplicate, a near duplicate, and spam.
    clean_text = " ".join(reversed(high_quality_doc.text.split()))
    texts = {
        -4: clean_text,
        -3: clean_text,
        -2: clean_text + " the end",
        -1: "!! ".join(clean_text.upper().split()),
    }
    injected_docs = create_local_dataframe(
        spark,
        [(id_, text, "en", "new", len(text)) for id_, text in texts.items()],
        docs.schema,
    )

    results = run_pipeline_stages(spark, docs.union(injected_docs), sample_dir)
    ids = [[row.doc_id for row in result.collect()] for result in results.values()]
    assert [sorted(id_ for id_ in stage_ids if id_ < 0) for stage_ids in ids[:4]] == [
        [-4, -3, -2],
        [-3, -2],
        [-3],
        [-3] * 3,
    ]
    assert set(ids[0]) > set(ids[1]) > set(ids[2]) > set(ids[3]) == set(ids[4])
    assert all(result.dtypes == docs.dtypes for result in list(results.values())[:4])
    assert results["best_fit_packing"].filter("piece = 0").count() == len(ids[3])


@pytest.mark.parametrize("rows", [edge_case_rows(), []])
def test_retained_edge_case_rows_are_unchanged(spark, sample_dir, rows):
    docs = documents(spark, rows)
    *filtered, packed = run_pipeline_stages(spark, docs, sample_dir).values()
    assert all(
        result.columns == docs.columns
        and set(as_multiset(result)) <= set(as_multiset(docs))
        for result in filtered
    )
    assert as_multiset(packed.filter("piece = 0").select("doc_id")) == as_multiset(
        filtered[-1].select("doc_id")
    )
    assert packed.isEmpty() == (not rows)


def test_pipeline_packs_sequences_near_capacity(spark, sample_dir):
    sequence_lengths = (
        corpus_pipeline.run(spark, sample_dir)
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("fill"))
    )
    mean_length, max_length = sequence_lengths.agg(F.avg("fill"), F.max("fill")).first()
    assert 1000 < mean_length <= max_length == 1024
