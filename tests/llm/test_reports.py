"""Integration tests for the reports and the corpus pipeline on the input tables."""

import hashlib
import zlib
from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpora import awkward_rows, documents
from threadmill.llm import queries, queries_sql
from threadmill.llm.tokenizing import ID_TYPE, resolve_tokenizer_path
from threadmill.sources.tables import table_path


@pytest.fixture(scope="module")
def given(data_dir):
    return pq.read_table(table_path(data_dir, "documents"))


@pytest.fixture(scope="module")
def texts(given):
    return {row["doc_id"]: row["text"] or "" for row in given.to_pylist()}


@pytest.fixture(scope="module")
def quality(data_dir):
    return {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(table_path(data_dir, "labels")).to_pylist()
    }


def sha256(data):
    return hashlib.sha256(data).hexdigest()


def capture_stage_outputs(spark, data_dir, monkeypatch):
    """Run the pipeline and return each stage's input rows, followed by the final output rows."""
    stage_inputs = []

    def spy_on(stage):
        return lambda spark, docs_df, data_dir: stage_inputs.append(
            docs_df.collect()
        ) or stage(spark, docs_df, data_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    chunks = corpus_pipeline.run(spark, data_dir).collect()
    return *stage_inputs, chunks


@pytest.mark.parametrize(
    "report, sql",
    [
        pytest.param(
            queries.repeated_words_report, queries_sql.REPEATED_WORDS, id="words"
        ),
        pytest.param(
            queries.license_report, queries_sql.BASE_LICENSE_POSITIONS, id="licenses"
        ),
    ],
)
def test_report_matches_reference_sql(spark, data_dir, given, report, sql):
    expected = duckdb.connect().register("documents", given).sql(sql).to_arrow_table()
    assert_same_rows(report(spark, data_dir).select(expected.column_names), expected)


def test_repeated_bytes_report_matches_brute_force(spark, data_dir, texts):
    sequences = [(doc_id, text.encode()) for doc_id, text in sorted(texts.items())]
    expected = [
        (
            doc_id,
            len(data),
            sum(flags),
            len(brute_force.flags_to_spans(flags)),
            sha256(np.delete(bytearray(data), flags)),
        )
        for (doc_id, data), flags in zip(
            sequences, brute_force.flag_repeated_units(sequences, 50, False)
        )
    ]
    assert sorted(queries.repeated_bytes_report(spark, data_dir).collect()) == expected


def test_secret_report_matches_backtracking_regex_engine(spark, data_dir, texts):
    actual = queries.secret_report(spark, data_dir).collect()
    assert len(actual) == len(texts) and any(row.spans for row in actual)
    for row in actual:
        spans = brute_force.find_base_secrets(texts[row.doc_id])
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = Counter(span[0] for span in spans)
        assert row[1:] == (
            counts["assign"],
            counts["access"],
            counts["hex"],
            sha256(serialized.encode()),
            serialized,
        )


def test_quality_report_predicts_held_out_labels(spark, data_dir, texts, quality):
    actual = queries.quality_report(spark, data_dir).collect()
    assert {row.doc_id: row.held_out for row in actual} == {
        key: zlib.crc32(b"%d" % key) % 5 == 0 for key in texts
    }
    assert all(row.predicted == (row.score >= 0.3) for row in actual)
    held_out = [
        row for row in actual if row.held_out and quality.get(row.doc_id) is not None
    ]
    assert np.mean([row.predicted == quality[row.doc_id] for row in held_out]) >= 0.97


def test_each_pipeline_stage_produces_expected_output(
    spark, data_dir, given, quality, monkeypatch
):
    _, filtered, deduped, redacted, mixed, chunks = capture_stage_outputs(
        spark, data_dir, monkeypatch
    )
    assert all(
        list(rows[0].asDict()) == given.column_names
        for rows in (filtered, deduped, redacted, mixed)
    )

    filtered_counts = Counter(quality.get(row.doc_id) for row in filtered)
    label_counts = Counter(quality.values())
    assert (
        filtered_counts[1] >= 0.99 * label_counts[1]
        and filtered_counts[0] <= 0.05 * label_counts[0]
    )

    fingerprints = {
        row: brute_force.simhash(row.text, 3, lambda _: 1) for row in filtered
    }
    clusters = brute_force.components(
        fingerprints.values(),
        brute_force.pairs_within_distance(fingerprints.values(), 3),
    )
    assert sorted(deduped) == sorted(
        {
            clusters[fingerprints[row]]: row for row in sorted(filtered, reverse=True)
        }.values()
    )

    secret_free = {
        row.text for row in deduped if not brute_force.find_base_secrets(row.text or "")
    }
    assert len(secret_free) < len(deduped) == len(redacted) and secret_free < {
        row.text for row in redacted
    }
    assert not any(brute_force.find_base_secrets(row.text or "") for row in redacted)

    copies = Counter(mixed)
    assert set(copies) < set(redacted) and 1 < max(copies.values()) <= 3

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))
    expected = Counter()
    for row in mixed:
        ids = np.array(
            [*tokenizer.encode(row.text, add_special_tokens=False).ids, 0], ID_TYPE
        )
        expected.update(
            (row.doc_id, start, zlib.crc32(ids[start : start + 1024]))
            for start in range(0, len(ids), 1024)
        )
    assert Counter((row.doc_id, row.start, row.ids_crc32) for row in chunks) == expected
    assert sum(row.length for row in chunks) > 0.98 * 1024 * len(
        {row.sequence_id for row in chunks}
    )


@pytest.mark.parametrize("rows", [awkward_rows, list])
def test_pipeline_handles_edge_cases_and_empty_input(
    spark, tmp_path, monkeypatch, rows
):
    rows, input_dir = rows(), str(tmp_path)
    sources = [[None, "a", "b"][i % 3] for i in range(len(rows))]
    documents(spark, rows, source=sources).write.parquet(
        table_path(input_dir, "documents")
    )
    labels_df = spark.createDataFrame(
        [(None, None), (13, 1)], "doc_id long, quality int"
    )
    labels_df.write.parquet(table_path(input_dir, "labels"))
    _, filtered, deduped, _, mixed, chunks = capture_stage_outputs(
        spark, input_dir, monkeypatch
    )
    assert (
        len(filtered) == len(rows)
        and len(deduped) == len({row.text for row in deduped})
        and bool(mixed) == bool(rows)
    )
    assert Counter(row.doc_id for row in chunks if row.start == 0) == Counter(
        row.doc_id for row in mixed
    )
