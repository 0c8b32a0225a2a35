"""Tests for lexicon scoring, byte embeddings, and the batch jobs that use them. The sample texts are synthetic."""

import random
import sys

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import (
    NOON,
    comment,
    comments,
    make_message,
    make_messages_df,
    result,
    results,
    table,
)
from tests.compare import sorted_rows, sorted_values
from tests.faults import stopped_at
from threadmill import layouts, schemas
from threadmill.functions.text import tokens
from threadmill.functions.word_lists import SENTIMENT, LexiconModel
from threadmill.jobs import scoring as jobs
from threadmill.jobs.storage import copy_results
from threadmill.operators import scoring
from threadmill.operators.scoring import Model
from threadmill.plans.scoring import embed_comments, selective_embed


def make_texts_df(spark, texts):
    return table(spark, "comment_id bigint, text string", list(enumerate(texts)))


def test_lexicon_scores(spark):
    expected = {
        None: (0, 0),
        "": (0, 0),
        "Great work!": (1 / 3, 0),
        "great! greatest ungreat": (0, 0),
        "good good GOOD": (1 / 3, 0),
        "goodgood not good": (1 / 3, 0),
        "good\xa0love\x1fhate\n": (2 / 3, 1 / 2),
        "good\u200blove 🙂hate": (0, 0),
        "good great love happy": (1, 0),
        "WORST stupid idiot": (0, 1),
    }
    scored_rows = scoring.with_word_scores(make_texts_df(spark, expected)).collect()
    assert {
        row["text"]: (row["sentiment"], row["toxicity"]) for row in scored_rows
    } == expected


def test_tokenization_matches_python_split(spark):
    characters = [
        chr(codepoint)
        for codepoint in range(sys.maxunicode + 1)
        if codepoint < 0x3100 or chr(codepoint).isspace()
    ]
    df = make_texts_df(spark, [f"good{character}love" for character in characters])
    counts_df = df.select(
        "comment_id",
        F.size(tokens("text")).alias("tokens"),
        SENTIMENT.hits(F.col("text")).alias("hits"),
    )
    assert sorted_rows(counts_df) == [
        (n, 2, 2) if c.isspace() else (n, 1, 0) for n, c in enumerate(characters)
    ]


def test_lexicon_words_are_matched_literally(spark):
    model = Model(sentiment=LexiconModel((":-)", "a.c", "👍"), saturation=3))
    scored_df = scoring.with_word_scores(
        make_texts_df(spark, [":-) abc 👍", "a.c x👍"]), model
    )
    assert sorted_rows(scored_df, "comment_id", "sentiment") == [(0, 2 / 3), (1, 1 / 3)]


@pytest.mark.parametrize("size", [1, 7, 64])
def test_byte_embedding_matches_brute_force(spark, size):
    rng = random.Random(size)
    texts = ["", "A", "é", "\0", "ab", "a" * 64, "a" * 65, "x" * 300_000 + "tail"]
    texts += [
        "".join(rng.choices("aZ é日🙂\n", k=rng.randrange(200))) for _ in range(50)
    ]
    embedded_df = scoring.with_embedding(
        make_texts_df(spark, [None, *texts]), Model(embedding_size=size)
    )
    for text, embedding in sorted_rows(embedded_df, "text", "embedding"):
        assert embedding == pytest.approx(
            brute_force.byte_embedding(text or "", size), abs=1e-6
        )


def test_embeddings_are_null_when_no_rows_match_condition(spark):
    skipped_df = scoring.with_embedding(
        make_texts_df(spark, ["a", "b"]), only=F.col("comment_id") < 0
    )
    assert sorted_values(skipped_df, "embedding") == [None, None]


def test_selective_embedding_covers_toxic_comments_and_ten_percent_sample(
    spark, data_dir
):
    actual = selective_embed(spark, data_dir).toArrow()
    all_embeddings = dict(sorted_rows(embed_comments(spark, data_dir)))
    assert actual.num_rows == len(all_embeddings)
    for row in actual.to_pylist():
        assert row["priority"] == (row["toxicity"] >= 0.5)
        assert row["embedded"] or not row["priority"]
        assert row["embedding"] == (
            all_embeddings[row["comment_id"]] if row["embedded"] else None
        )
    sampled_flags = [
        embedded
        for priority, embedded in sorted_rows(actual, "priority", "embedded")
        if not priority
    ]
    assert sum(sampled_flags) / len(sampled_flags) == pytest.approx(
        0.1, abs=1.5 / len(sampled_flags) ** 0.5
    )


def test_invalid_batch_is_rejected_entirely(spark, new_table):
    valid_item = {"comment_id": 7, "text": "good"}
    batch_items = [
        [valid_item, valid_item],
        [],
        None,
        [valid_item, None],
        [valid_item, {"text": "x"}],
        [{"comment_id": 1}, valid_item],
    ]
    batches_df = table(
        spark,
        schemas.PREDICT_BATCH_SCHEMA,
        [(batch_id, NOON, items) for batch_id, items in enumerate(batch_items)],
    )
    rejections = new_table(layouts.REJECTED_BATCHES)
    assert sorted_rows(
        jobs.predict(batches_df, rejections), "batch_id", "item_no", "comment_id"
    ) == [(0, 1, 7), (0, 2, 7)]
    assert sorted_rows(rejections.read(), "batch_id", "reason") == [
        (2, "missing_items"),
        (3, "null_item"),
        (4, "missing_comment_id"),
        (5, "missing_text"),
    ]


def test_cache_stores_each_text_once_per_model_version(spark, new_table):
    cache = new_table(layouts.FEATURE_CACHE)

    def get_cache_hits(texts, model_version="v1"):
        return [
            hit
            for _, hit in sorted_rows(
                jobs.get_or_compute_features(
                    make_texts_df(spark, texts), cache, Model(model_version)
                ),
                "comment_id",
                "cache_hit",
            )
        ]

    assert get_cache_hits(["a", "a", "b"]) == [False, False, False]
    assert get_cache_hits(["b", "c", "c"]) == [True, False, False]
    assert get_cache_hits(["a"], "v2") == [False]
    snapshot_version = cache.snapshot().version
    assert get_cache_hits(["a", "c"]) == [True, True]
    assert cache.snapshot().version == snapshot_version
    assert sorted_values(cache.read(), "model_version") == ["v1", "v1", "v1", "v2"]


@pytest.mark.parametrize("version", ["007", "vé"])
def test_cache_preserves_rows_with_null_or_duplicate_ids_and_texts(
    spark, new_table, version
):
    cache = new_table(layouts.FEATURE_CACHE)

    def get_features(*rows):
        features_df = jobs.get_or_compute_features(
            table(spark, "comment_id bigint, text string", rows), cache, Model(version)
        )
        return sorted_rows(features_df, "comment_id", "cache_hit", "toxicity")

    assert get_features() == []
    assert get_features((None, None), (1, "hate"), (1, "hate")) == [
        (None, False, 0),
        (1, False, 0.5),
        (1, False, 0.5),
    ]
    assert get_features((2, ""), (2, None), (2, "hate")) == [
        (2, False, 0),
        (2, True, 0),
        (2, True, 0.5),
    ]
    assert get_features() == [] and cache.read().count() == 3


def test_cache_population_and_lookup_scan_input_once(spark, new_table):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    cleaned_df = make_texts_df(spark, ["a", "a", "b"])
    features_df = jobs.get_or_compute_features(
        cleaned_df.mapInArrow(count_rows, cleaned_df.schema),
        new_table(layouts.FEATURE_CACHE),
    )
    assert sorted_values(features_df, "comment_id") == [0, 1, 2]
    assert rows_read.value == 3


def test_rollout_backfills_only_missing_scores(spark, new_table):
    store = new_table(layouts.RESULT_STORE)
    copy_results(
        results(spark, result(1, model_version="v2"), result(2), result(2)), store
    )
    source_df = comments(spark, comment(1), comment(2), comment(3), comment(4, " "))

    with stopped_at(store.journal, "append", after=True):
        jobs.score_missing(source_df, store, Model("v2"), commits=4)
    assert sorted_values(
        jobs.score_missing(source_df, store, Model("v2"), commits=2), "comment_id"
    ) == [3]
    assert jobs.score_missing(source_df, store, Model("v2")).isEmpty()
    assert sorted_rows(store.read(), "comment_id", "model_version") == [
        (1, "v2"),
        (2, "v1"),
        (2, "v1"),
        (2, "v2"),
        (3, "v2"),
    ]


def test_replay_scores_latest_valid_message_in_offset_range_once(
    spark, new_table, new_topic
):
    raw_topic = new_topic()
    store = new_table(layouts.RESULT_STORE)
    payloads = [(1, "before"), (2, "early"), (2, "good"), (2, " "), (3, "beyond")]
    raw_topic.write(
        make_messages_df(
            spark,
            *(
                make_message(n, {"comment_id": key, "text": text})
                for n, (key, text) in enumerate(payloads)
            ),
        )
    )
    raw_topic.write(
        make_messages_df(
            spark, make_message(2, {"comment_id": 4, "text": "elsewhere"}, partition=1)
        )
    )

    added_df = jobs.replay(raw_topic, store, Model("v2"), start={0: 1}, end={0: 4})
    assert sorted_rows(added_df, "comment_id", "msg_offset", "sentiment") == [
        (2, 2, 1 / 3)
    ]
    assert jobs.replay(
        raw_topic, store, Model("v2"), start={0: 1}, end={0: 4}
    ).isEmpty()
    assert sorted_values(jobs.replay(raw_topic, store, Model("v2")), "comment_id") == [
        1,
        3,
        4,
    ]
