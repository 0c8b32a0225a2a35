"""End-to-end tests for the corpus CLI commands, with Parquet input and output."""

import pytest
from pyspark.errors import AnalysisException

from tests.llm.corpora import generate_text
from threadmill.llm.cli import main
from threadmill.llm.queries import TOKENIZER
from threadmill.llm.tokenizing import resolve_tokenizer_path

# The password is a dummy test value.
NOTICE = "All rights reserved. password=notarealpassword"
ROWS = [
    (1, generate_text(1, 30), "web"),
    (2, generate_text(1, 30), "web"),
    (3, NOTICE, "code"),
    (4, None, None),
]


@pytest.fixture
def stored(spark, tmp_path):
    """Provide a function that writes rows as Parquet and returns the path."""

    def write_parquet(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            str(tmp_path / name)
        )
        return str(tmp_path / name)

    return write_parquet


@pytest.fixture
def run(spark, stored, tmp_path):
    """Provide a command runner that writes to `tmp_path / name` and returns the rows sorted by their first column."""
    documents_path = stored(
        "documents", ROWS, "doc_id long, text string, source string"
    )

    def run_command(name, *options, source=documents_path):
        main([name, "--input", source, "--output", str(tmp_path / name), *options])
        return sorted(
            spark.read.parquet(str(tmp_path / name)).collect(), key=lambda row: row[0]
        )

    return run_command


def test_filter_quality_uses_saved_model(run, stored, tmp_path):
    run(
        "train-quality",
        "--labels",
        stored("labels", [(1, 1), (3, 0), (4, 0)], "doc_id long, quality int"),
    )
    assert [
        row.doc_id
        for row in run("filter-quality", "--model", str(tmp_path / "train-quality"))
    ] == [1, 2]


def test_dedup_commands_count_and_remove_duplicates(run):
    assert [row.copies for row in run("fingerprint", "--radius", "2")] == [2, 2, 1, 1]
    assert [
        row.doc_id for row in run("drop-near-duplicates", "--max-distance", "2")
    ] == [1, 3, 4]
    assert [row.kept_text for row in run("cut-repeated-words", "--window", "6")][
        1:
    ] == ["", NOTICE, ""]
    assert [row.kept_bytes for row in run("cut-repeated-bytes", "--threshold", "16")][
        1:
    ] == [b"", NOTICE.encode(), b""]


def test_groups_vectors_without_label_column(run, stored):
    rows = [(1, [1.0, 2.0]), (2, [2.0, 4.0]), (3, [2.0, -1.0])]
    actual = run(
        "group-vectors",
        "--within",
        "",
        source=stored("vectors", rows, "vec_id long, embedding array<float>"),
    )
    assert [row.component_id for row in actual] == [1, 1, 3]


def test_scan_commands_report_matches_and_redact_secrets(run):
    assert [span.kind for row in run("find-secrets") for span in row.secrets] == [
        "assign"
    ]
    assert [span.label for row in run("find-licenses") for span in row.licenses] == [
        "reserved"
    ]
    assert run("redact-secrets", "--mask", "***")[2].text == "All rights reserved. ***"


def test_mix_applies_weights_table(run, stored):
    weights_path = stored("weights", [("code", 1.0)], "source string, weight double")
    assert [
        row.doc_id for row in run("mix", "--weights", weights_path, "--max-epochs", "2")
    ] == [3, 3]


def test_packs_all_documents_into_fixed_length_sequences(run):
    packed = run(
        "pack", "--tokenizer", resolve_tokenizer_path(TOKENIZER), "--window", "32"
    )
    assert {len(row.ids) for row in packed} == {32 * 4}
    assert {doc_id for row in packed for doc_id in row.doc_ids} == {1, 2, 3, 4}


def test_raises_if_output_path_exists(run):
    run("find-secrets")
    with pytest.raises(AnalysisException, match="already exists"):
        run("find-secrets")
