"""End-to-end tests that chain CLI subcommands as a deployment would, using synthetic comments."""

import json
import math
import re
from pathlib import Path

import pytest

from tests import brute_force
from tests.builders import (
    NOON,
    at,
    change,
    changes,
    comment,
    comments,
    make_message,
    make_messages_df,
    make_sequential_messages_df,
    result,
    results,
    make_result_payload,
    table,
)
from tests.compare import assert_same_rows, sorted_rows, sorted_values
from threadmill import schemas
from threadmill.cli import build_parser, main
from threadmill.jobs.releases import ReleaseManager
from threadmill.plans.catalog import QUERIES
from threadmill.sources.snapshot_table import SnapshotTable
from threadmill.sources.topics import FolderTopic
from threadmill.streaming.overdue import OverdueLedger
from threadmill.streaming.replica import Replica


class CliRunner:
    """Runs CLI subcommands, resolving `@name` arguments to paths under a root directory."""

    def __init__(self, spark, root):
        self.spark, self.root = spark, root

    def path(self, name):
        return str(self.root / name)

    def run(self, command_line):
        main(
            [
                self.path(arg[1:]) if arg.startswith("@") else arg
                for arg in command_line.split()
            ]
        )

    def table(self, name):
        return SnapshotTable.open(self.spark, self.path(name))

    def topic(self, name):
        return FolderTopic(self.path(name)).read(self.spark)

    def parquet(self, name):
        return self.spark.read.parquet(self.path(name))


@pytest.fixture
def here(spark, tmp_path, set_conf):
    set_conf("spark.sql.shuffle.partitions", "2")
    runner = CliRunner(spark, tmp_path)
    toxic_comments = [
        comment(comment_id, "I hate it", at(comment_id), language="en")
        for comment_id in (3, 4, 5)
    ]
    comments_df = comments(
        spark,
        comment(1, " GOOD é ", language="FR", metadata='{"n": 1}'),
        comment(2, None),
        *toxic_comments,
    )
    comments_df.write.parquet(runner.path("comments"))
    changes(spark, change(1, 3, "d"), change(2, 6, "c", "new")).write.parquet(
        runner.path("changes")
    )
    return runner


def test_missing_option_raises_usage_error(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["extract", "--comments", "somewhere"])
    assert "--raw, --cursor" in capsys.readouterr().err


def test_docs_list_every_command_and_query():
    root = Path(__file__).parents[1]
    assert re.findall(
        r"^\| `(\w+)`", (root / "docs/queries.md").read_text(), re.MULTILINE
    ) == list(QUERIES)
    commands = re.findall(r"^    (\S+)", build_parser().format_help(), re.MULTILINE)
    assert "extract" in commands and set(commands) <= set(
        re.findall(r"`([\w-]+)`", (root / "README.md").read_text())
    )


def test_staged_direct_and_fused_pipelines_produce_same_results(here):
    here.run("extract --comments @comments --raw @raw --cursor @cursor --page-size 3")
    here.run(
        "clean-route --raw @raw --cleaned @cleaned --tasks @tasks --keep-metadata --checkpoint @c1"
    )
    here.run(
        "score-tasks --tasks @tasks --results @results --dead-letters @d1 --checkpoint @c2"
    )
    here.run(
        "store-results --results @results --comments @comments --lake @lake --dead-letters @d2 --checkpoint @c3"
    )
    here.run(
        "raw-to-lake --raw @raw --lake @direct --dead-letters @d3 --checkpoint @c4"
    )
    here.run(
        "extract-and-score --comments @comments --output @fused --cursor @other-cursor"
    )

    columns = ["comment_id", "language", "sentiment", "toxicity", "embedding"]
    staged_df, *other_dfs = (
        here.table(name).read().select(columns) for name in ("lake", "direct", "fused")
    )
    assert sorted_rows(staged_df)[0] == (
        1,
        "fr",
        1 / 3,
        0.0,
        pytest.approx(brute_force.byte_embedding("good é")),
    )
    assert sorted_values(staged_df, "comment_id") == [1, 3, 4, 5]
    for other_df in other_dfs:
        assert_same_rows(other_df, staged_df)
    assert json.loads(sorted_values(here.topic("tasks"), "msg_value")[0])[
        "metadata"
    ] == {"n": 1}

    # Trace IDs propagate end to end, so only the blank comment has no matching result.
    here.run(
        "watch-overdue --raw @raw --results @results --ledger @ledger --checkpoint @c5"
    )
    assert sorted_values(
        OverdueLedger.at(here.spark, here.path("ledger")).overdue(), "msg_offset"
    ) == [2]
    here.run("track-scores --results @results --figures @scores --checkpoint @c6")
    assert sorted_rows(here.table("scores").read(), "result_count", "toxic_count") == [
        (4, 3)
    ]


def test_ingestion_cdc_and_burst_detection_commands(here):
    here.run("land --comments @comments --output @landed")
    here.run("backfill --comments @comments --output @history --dates 2026-05-20")
    assert (
        here.table("landed").read().count() == here.table("history").read().count() == 5
    )

    here.run(
        "publish-changes --changes @changes --raw @raw --dead-letters @rejects --checkpoint @c1"
    )
    assert sorted_values(here.topic("raw"), "msg_key") == ["3", "6"]
    here.run(
        "replicate --comments @comments --changes @changes --replica @replica --checkpoint @c2"
    )
    assert sorted_values(Replica(here.table("replica")).read(), "id") == [1, 2, 4, 5, 6]
    here.run("watch-bursts --comments @comments --sessions @sessions --checkpoint @c3")
    assert sorted_rows(here.table("sessions").read(), "toxic_count", "is_burst") == [
        (3, True)
    ]


def test_cdc_delete_propagates_to_release(here):
    record = make_message(0, {"op": "d", "source": {"lsn": 1, "ts_us": 0}}) | {
        "msg_key": '{"id": 4}'
    }
    FolderTopic(here.path("records")).write(make_messages_df(here.spark, record))
    here.run(
        "land-changes --records @records --changes @log --dead-letters @d1 --checkpoint @c1"
    )
    here.run(
        "changes-to-lake --comments @comments --changes @log --lake @lake --dead-letters @d2 --checkpoint @c2"
    )
    for version in ("v1.0.0", "v2"):
        here.run(f"release --results @lake --releases @served --versions {version}")
    here.run("roll-back --releases @served")
    assert sorted_values(ReleaseManager(here.table("served")).read(), "comment_id") == [
        1,
        3,
        5,
    ]


def test_append_results_and_watch_lag_commands(here):
    FolderTopic(here.path("results")).write(
        make_sequential_messages_df(here.spark, [make_result_payload(1)])
    )
    here.run(
        "append-results --results @results --target @serving --dead-letters @rejects --checkpoint @c1"
    )
    assert sorted_values(here.parquet("serving"), "comment_id") == [1]

    samples = [
        ("consumer_lag", "a", at(minutes=minute), "raw", 6) for minute in (0, 10)
    ]
    table(here.spark, schemas.METRIC_SAMPLE_SCHEMA, samples).write.parquet(
        here.path("samples")
    )
    here.run(
        "watch-lag --samples @samples --threshold 5 --alerts @lag --checkpoint @c2"
    )
    assert sorted_values(here.table("lag/alerts").read(), "peak_lag") == [6]


def test_new_environment_setup(here):
    here.run("seed --count 7 --output @tables/source_comments.parquet")
    here.run("query language_task_scores --data-dir @tables --output @report")
    assert sorted_rows(here.parquet("report")) == [("en", "light", 7, 0.0, 0.0)]

    here.run("load-test --count 4 --raw @raw")
    here.run(
        "deduplicate --raw @raw --unique @unique --horizon-hours 1 --checkpoint @c1"
    )
    here.run("monitor --topic @unique --report @seen --checkpoint @c2")
    assert sorted_values(here.parquet("seen"), "comment_id") == [1, 2, 3, 4]
    here.run("track-ingress --raw @raw --figures @ingress --checkpoint @c3")
    assert sorted_values(here.table("ingress").read(), "message_count") == [4]


def test_model_rollout_and_lake_maintenance(here, capsys, grace):
    results(here.spark, result(1), result(3), result(3)).write.parquet(here.path("old"))
    here.run("merge-results --results @old --store @store")
    here.run("extract --comments @comments --raw @raw --cursor @cursor")
    here.run(
        "replay --raw @raw --store @store --start-offsets 0:3 --end-offsets 0:5 --model-version v2"
    )
    assert sorted_values(here.table("store").read(), "comment_id") == [1, 3, 3, 4]
    here.run("score-missing --comments @comments --store @store --model-version v2")
    here.run("compact --table @store")

    here.run("write-lake --results @store --comments @comments --lake @lake")
    here.run("purge --changes @changes --store @lake --audit @audit")
    here.run("cool --hot @lake --cold @cold --cutoff 2026-05-21")
    assert sorted_rows(here.table("cold").read(), "comment_id", "model_version") == [
        (1, "v1")
    ]
    here.run("export-results --results @lake --target @serving")
    assert sorted_values(here.table("serving").read(), "comment_id") == [1, 4, 5]

    here.run("list-unused --table @lake")
    unused_df = here.spark.read.option("recursiveFileLookup", True).parquet(
        *capsys.readouterr().out.splitlines()
    )
    assert {(1, "v1"), (3, "v1"), (3, "v2")} <= set(
        sorted_rows(unused_df, "comment_id", "model_version")
    )
    assert set(unused_df.inputFiles()).isdisjoint(
        here.table("lake").read().inputFiles()
    )
    here.run("export-search --results @lake --comments @comments --output @search")
    assert here.spark.read.text(capsys.readouterr().out.split()).count() == 3


def test_redriven_dead_letter_reaches_lake_with_learned_embedding(here):
    payloads = [
        {"comment_id": "7", "user_id": 1, "text": "I hate it"},
        {"comment_id": 8, "text": "fine"},
    ]
    FolderTopic(here.path("raw")).write(
        make_sequential_messages_df(here.spark, payloads)
    )
    here.run("split-dead-letters --raw @raw --valid @valid --dead-letters @rejects")
    here.run("pack-batches --tasks @valid --output @batches")
    assert sorted_values(here.table("batches").read(), "batch_items") == [[payloads[1]]]

    here.run("redrive --dead-letters @rejects --raw @raw")
    here.run("train-embeddings --size 2 --comments @comments --model @model")
    here.run(
        "raw-to-lake --raw @raw --lake @lake --dead-letters @again --learned-embedding @model --checkpoint @c"
    )
    (_, in_vocab_embedding), (_, oov_embedding) = sorted_rows(
        here.table("lake").read(), "comment_id", "embedding"
    )
    assert math.hypot(*in_vocab_embedding) == pytest.approx(1) and oov_embedding == [
        0.0,
        0.0,
    ]


def test_predict_scores_valid_batches_and_rejects_invalid_ones(here):
    batches = [(1, NOON, [{"comment_id": 1, "text": "ab"}]), (2, NOON, None)]
    table(here.spark, schemas.PREDICT_BATCH_SCHEMA, batches).write.parquet(
        here.path("batches")
    )
    here.run(
        "predict --batches @batches --output @scored --rejected @rejected --embedding-size 2"
    )
    assert sorted_values(here.parquet("scored"), "embedding") == [
        pytest.approx([0.650790, 0.759256], abs=1e-6)
    ]
    assert sorted_values(here.table("rejected").read(), "batch_id") == [2]


@pytest.mark.parametrize(
    ("training", "column"),
    [
        ("train-classifier --labels @labels --question toxic", "estimate"),
        ("distill --results @scores --teacher v1", "estimate"),
        ("train-languages", "estimate"),
        ("train-embeddings --size 2", "embedding"),
    ],
)
def test_trained_model_distinguishes_different_texts(here, training, column):
    table(
        here.spark, schemas.LABEL_SCHEMA, [(1, 1, False, None), (2, 3, True, None)]
    ).write.parquet(here.path("labels"))
    results(here.spark, result(1, 0.1), result(3, 0.9)).write.parquet(
        here.path("scores")
    )
    here.run(f"{training} --comments @comments --model @model")
    here.run("apply-model --comments @comments --model @model --output @applied")
    predictions = dict(sorted_rows(here.parquet("applied"), "comment_id", column))
    assert predictions[1] != predictions[3] == predictions[5]
