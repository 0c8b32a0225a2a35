"""Small test corpora covering edge cases for the corpus operators. All texts are synthetic."""

import random

import pyarrow as pa

# Extra columns whose names collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = (
    "doc_key text_key document words run term hash weight size shard copies node start end lane mark origin "
    "repeat template count total draw piece number"
).split()

_SYLLABLES = "ka lo mi ne ru sa ti vo wé zü".split()


def generate_text(seed, num_words):
    """Generate a text of synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(num_words)
    )


def edited(text, seed, num_edits):
    """Return the text after `num_edits` random word substitutions."""
    rng, words = random.Random(seed), text.split(" ")
    for i in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{seed}x{i}"
    return " ".join(words)


def awkward_rows():
    """Return `(doc_id, text)` rows: nulls, blanks, shared passages, a very long text, duplicate texts, rows and ids."""
    base_text = generate_text("story", 400)
    passage = generate_text("passage", 60)
    return [
        (10, None),
        (11, ""),
        (12, " \t\r\n\x0b\x0c"),
        (13, "one"),
        (14, "Two words ONLY"),
        (15, "ÄÖÜ İ 漢字 😀 \x00 \x1c \u0085 mixed Case " * 12),
        (-5, base_text),
        (2**62, base_text),
        (None, base_text),
        (None, generate_text("no id", 70)),
        *((20 + i, edited(base_text, i, 1 + i % 3)) for i in range(12)),
        (40, f"{generate_text(1, 30)}\n{passage}\t\t{generate_text(2, 30)}"),
        (39, f"  {passage} {generate_text(3, 25)} {passage}  "),
        (41, passage[:49]),
        (42, passage[:49]),
        (43, "la " * 300),
        (44, "la " * 19),
        (50, generate_text("twice", 45)),
        (50, generate_text("twice", 45)),
        (51, f"{generate_text('one id', 40)} left"),
        (51, f"{generate_text('one id', 40)} right"),
        (60, f"{generate_text('long', 30_000)} {passage}"),
        *((100 + i, generate_text(i, 5 + 7 * i)) for i in range(4, 24)),
    ]


def documents(spark, rows, partitions=3, **extra_columns):
    """Create a DataFrame from `(doc_id, text)` rows, adding `extra_columns` and `CONFLICTING_COLUMNS`."""
    ids, texts = zip(*rows) if rows else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    columns |= {
        name: pa.array([name] * len(rows), pa.string()) for name in CONFLICTING_COLUMNS
    }
    columns |= {
        name: pa.array(values, pa.string()) for name, values in extra_columns.items()
    }
    return spark.createDataFrame(pa.table(columns)).repartition(partitions)


def assert_passed_through(actual, expected):
    """Assert that the collected rows match the expected `(doc_id, text)` rows, with extra columns unchanged."""
    assert sorted(repr((row.doc_id, row.text)) for row in actual) == sorted(
        map(repr, expected)
    )
    assert all(row[name] == name for row in actual for name in CONFLICTING_COLUMNS)
