"""Tests that each query with a SQL equivalent returns the same rows as DuckDB."""

import importlib

import pytest

from tests.awkward_tables import write_edge_case_tables
from tests.compare import assert_same_rows, run_sql
from threadmill.plans import (
    analytics_sql,
    extraction_sql,
    messages_sql,
    scoring_sql,
    storage_sql,
    streams_sql,
)
from threadmill.plans.catalog import QUERIES


@pytest.fixture(scope="module", params=["given", "awkward"])
def data_dir(request, spark, data_dir, tmp_path_factory):
    """Return the directory of either the provided dataset or a small edge-case dataset."""
    if request.param == "given":
        return data_dir
    edge_case_dir = str(tmp_path_factory.mktemp("awkward"))
    write_edge_case_tables(edge_case_dir)
    return edge_case_dir


def get_matching_sql(name):
    """Return the reference SQL named after the query from its sibling `_sql` module, or None."""
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper(), None
    )


@pytest.mark.parametrize("name", [name for name in QUERIES if get_matching_sql(name)])
def test_query_matches_sql(spark, data_dir, name):
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(get_matching_sql(name), data_dir)
    )


def test_approx_frequent_texts_matches_exact_sql(spark, data_dir):
    assert_same_rows(
        QUERIES["approx_frequent_texts"](spark, data_dir),
        run_sql(analytics_sql.FREQUENT_TEXTS, data_dir),
    )


QUERIES_WITH_JSON_COLUMNS = {
    "extract_publish_comments": extraction_sql.PUBLISHED_COMMENTS,
    "parse_raw_events": messages_sql.RAW_EVENTS,
}


@pytest.mark.parametrize("name", QUERIES_WITH_JSON_COLUMNS)
def test_query_matches_sql_ignoring_json_formatting(spark, data_dir, name):
    assert_same_rows(
        QUERIES[name](spark, data_dir),
        run_sql(QUERIES_WITH_JSON_COLUMNS[name], data_dir),
        json_columns=["metadata"],
    )


QUERIES_WITH_IGNORED_COLUMNS = {
    "comments_to_results": (extraction_sql.EXTRACTED_RESULTS, ["processed_at"]),
    "score_predict_batches": (scoring_sql.BATCH_RESULTS, ["processed_at"]),
    "stream_score_tasks": (streams_sql.TASK_RESULTS, ["processed_at"]),
    "stream_raw_to_lake": (streams_sql.LATEST_MESSAGE_RESULTS, ["dt"]),
    "stream_changes_to_lake": (streams_sql.LIVE_COMMENT_RESULTS, ["dt"]),
    "compact_result_lake": (storage_sql.DAILY_CONTENT, ["files_before", "files_after"]),
}


@pytest.mark.parametrize("name", QUERIES_WITH_IGNORED_COLUMNS)
def test_query_matches_sql_ignoring_nondeterministic_columns(spark, data_dir, name):
    sql, ignored_columns = QUERIES_WITH_IGNORED_COLUMNS[name]
    actual = QUERIES[name](spark, data_dir).toArrow()
    assert all(actual[column].null_count == 0 for column in ignored_columns)
    assert_same_rows(actual.drop_columns(ignored_columns), run_sql(sql, data_dir))
