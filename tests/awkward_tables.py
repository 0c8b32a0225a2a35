"""A small, made-up set of all tables that is dense in ties, boundaries, nulls, copies and broken messages."""

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from threadmill import schemas
from threadmill.sources.tables import table_path

# Instants that queries compare with; rows fall on them, and just before and after.
BOUNDARY_TIMESTAMPS = [
    datetime(*fields, tzinfo=UTC)
    for fields in [
        (1970, 1, 1),
        (2026, 5, 2, 12),
        (2026, 5, 15),
        (2026, 5, 17),
        (2026, 5, 19),
        (2026, 5, 20),
    ]
]
IDS = [-5, 0, 1, *range(3_000_999_900, 3_001_000_100)]
WORDS = [
    "good",
    "GREAT",
    "love",
    "happy!",
    "hate",
    "Worst",
    "idiot",
    "de",
    "het",
    "é🙂",
    "\\s",
    "\\SS",
    "x" * 29,
    "y" * 270,
]
SEPARATORS = [
    " ",
    " ",
    " ",
    "  ",
    "\t",
    "\r\n",
    "\xa0",
    "\x1c",
    "\x85",
    "\u200b",
    "\u3000",
    '"',
]
LANGUAGES = [None, "", "und", "UND", "en", "en", "EN", " en", "pt-BR", "a/b", "%"]
METADATA = [
    {},
    [],
    0,
    "",
    False,
    1.5,
    "web",
    ["x"],
    {"source": "web", "a.b": None},
    {"source": 7},
    {"source": 'é"', "n": {"a": []}},
]
VERSIONS = ["v0.9.0", "v0.9.0", "v1.1.0", "V0.9.0"]
MALFORMED_PAYLOADS = [
    None,
    "",
    " \n",
    "{",
    "[]",
    "17",
    "null",
    '"{}"',
    "{}",
    '{"comment_id": 1} x',
    '[{"comment_id": 1}]',
]
INVALID_FIELD_VALUES = [None, "", "7", 7, 1.5, True, 2**70, [], [0.5, None]]


class EdgeCaseGenerator(random.Random):
    """Draws awkward values and rows."""

    def time(self, step_seconds=600, steps=9, landmarks=BOUNDARY_TIMESTAMPS):
        offset = timedelta(
            seconds=step_seconds * self.randint(-steps, steps),
            microseconds=self.choice([0, 0, 0, 1, -1]),
        )
        return self.choice(landmarks) + offset

    def maybe(self, value):
        return None if self.random() < 0.15 else value

    def text(self):
        pieces = [
            piece
            for _ in range(self.randrange(5))
            for piece in (self.choice(WORDS), self.choice(SEPARATORS))
        ]
        return self.maybe(self.choice(["", "", " ", "\t"]) + "".join(pieces))

    def vector(self):
        return self.choice(
            [
                None,
                [0.0] * 64,
                [1.0] * 32,
                *[[self.randint(-1, 2) / 2 for _ in range(4)] + [0.0] * 60] * 3,
            ]
        )

    def with_copies(self, rows, *key):
        unique = list({tuple(row[name] for name in key): row for row in rows}.values())
        return self.sample(unique * 2, len(unique) * 3 // 2)

    def comment(self, comment_id):
        return {
            "id": comment_id,
            "user_id": self.choice([1, 1, 2]),
            "text": self.text(),
            "created_at": self.time(),
            "language": self.choice(LANGUAGES),
            "metadata": self.choice(
                [None, "null", "{oops", *map(json.dumps, METADATA)]
            ),
        }

    def change(self):
        comment_id = self.choice(IDS[::4])
        row = self.comment(comment_id) | {"created_at": self.maybe(self.time(steps=14))}
        fields = {
            "lsn": self.randrange(8) << 19,
            "comment_id": comment_id,
            "op": self.choice("cccruuddx"),
        }
        return {
            **fields,
            "committed_at": self.time(steps=2),
            "after_row": self.maybe(row),
        }

    def result(self):
        scores = {
            name: self.choice([0.0, 0.1, 0.25, 0.5, 0.75, 1.0])
            for name in ("sentiment", "toxicity")
        }
        key = {"comment_id": self.choice(IDS), "model_version": self.choice(VERSIONS)}
        return {
            **key,
            **scores,
            "embedding": self.vector(),
            "processed_at": self.time(steps=0),
        }

    def event(self):
        row = self.comment(self.choice(IDS))
        if self.random() < 0.2:
            return {
                "id": row["id"],
                "body": row["text"],
                "lang": "en",
                "created_ms": self.choice([-1, 10**12, 10**15]),
            }
        extras = {
            "metadata": self.choice(METADATA),
            "task_type": self.choice(["light", "heavy"]),
        }
        return {"comment_id": row.pop("id"), **row, **extras}

    def payload(self, fields):
        if self.random() < 0.08:
            return self.choice(MALFORMED_PAYLOADS)
        kept = {name: value for name, value in fields.items() if self.random() > 0.02}
        for name in kept:
            if self.random() < 0.04:
                kept[name] = self.choice(INVALID_FIELD_VALUES)

        def as_text(time):
            return time.isoformat().replace(
                "+00:00", self.choice(["", "Z", "+00:00", "-01:30"])
            )

        return json.dumps(kept, default=as_text, ensure_ascii=self.random() < 0.5)

    def headers(self):
        known = [("trace_id", self.maybe(b"%d" % self.randrange(40))) for _ in range(2)]
        known += [("schema_version", self.choice([b"1", b"2", b"2", b"3", None]))]
        return self.maybe(
            [
                {"key": key, "value": value}
                for key, value in self.sample(known, self.randrange(4))
            ]
        )

    def topic(self, fields, time):
        values = [self.payload(fields()) for _ in range(300)]
        return [
            {
                "msg_partition": self.choice([0, 0, 1, 7]),
                "msg_offset": offset,
                "msg_time": time(),
                "msg_key": self.maybe("1"),
                "msg_value": self.choice(values),
                "headers": self.headers(),
            }
            for offset in self.sample(range(1 << 20), 400)
        ]

    def log_line(self, log_id):
        measures = (
            "records",
            "latency_ms",
            "lag_seconds",
            "retries",
            "producer_errors",
            "dead_letters",
        )
        return {
            "log_id": log_id,
            "logged_at": self.time(30, 40, BOUNDARY_TIMESTAMPS[:1]),
            "stage": self.choice(["extractor", "processor", "inference", "Inference"]),
            "instance_name": self.choice("aabé"),
            "status": self.choice(["ok"] * 12 + ["error", "ERROR"]),
            "model_version": self.maybe(self.choice(VERSIONS)),
            **{name: self.maybe(self.choice([0, 1, 1, 2, 9])) for name in measures},
        }

    def sample_row(self):
        return {
            "metric": self.choice(
                [
                    "consumer_lag",
                    "consumer_lag",
                    "gpu_utilization",
                    "sent_total",
                    "subtotal",
                ]
            ),
            "instance_name": self.choice("aabé"),
            "sampled_at": self.time(60, 30, BOUNDARY_TIMESTAMPS[:1]),
            "topic": self.maybe(self.choice(["raw", "unknown"])),
            "reading": self.maybe(self.choice([-3, 10_000, *[10_001, 10_019] * 5])),
        }

    def tables(self):
        def recently():
            return self.time(60, 40, BOUNDARY_TIMESTAMPS[-1:])

        def item():
            return self.choice(
                [None, {"text": "x"}, *[{"comment_id": 1, "text": self.text()}] * 9]
            )

        return {
            "source_comments": [
                self.comment(comment_id) for comment_id in self.sample(IDS, 170)
            ],
            "comment_changes": self.with_copies(
                [self.change() for _ in range(200)], "comment_id", "lsn"
            ),
            "raw_messages": self.topic(self.event, recently),
            "task_messages": self.topic(
                self.event, lambda: self.time(0.1, 2, BOUNDARY_TIMESTAMPS[:1])
            ),
            "result_messages": self.topic(self.result, recently),
            "predict_batches": [
                {
                    "batch_id": n,
                    "received_at": self.time(),
                    "batch_items": self.maybe([item() for _ in range(n % 4)]),
                }
                for n in range(40)
            ],
            "stored_results": self.with_copies(
                [self.result() for _ in range(600)], *schemas.RESULT_KEY, "processed_at"
            ),
            "comment_labels": [
                {
                    "label_id": n,
                    "comment_id": self.choice(IDS),
                    "toxic": self.maybe(n % 3 == 0),
                    "positive": self.maybe(n % 2 == 0),
                }
                for n in range(300)
            ],
            "language_profiles": [
                {"language": self.choice("aBé"), "word": self.choice(WORDS)}
                for _ in range(15)
            ],
            "service_logs": self.with_copies(
                [self.log_line(n) for n in range(700)], "log_id"
            ),
            "metric_samples": self.with_copies(
                [self.sample_row() for _ in range(700)],
                "metric",
                "instance_name",
                "sampled_at",
            ),
        }


def write_edge_case_tables(folder, seed=0):
    """Write all tables into `folder`. It needs an active session to read the schemas."""
    for name, rows in EdgeCaseGenerator(seed).tables().items():
        schema = to_arrow_schema(StructType.fromDDL(schemas.TABLE_SCHEMAS[name]))
        pq.write_table(pa.Table.from_pylist(rows, schema), table_path(folder, name))
