"""Small synthetic text corpora, including the edge cases that every operator must handle."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# Extra columns whose names collide with those the operators use internally.
COLLIDING_COLUMN_NAMES = (
    *(
        "row",
        "id",
        "hash",
        "salt",
        "weight",
        "group",
        "groups",
        "block",
        "slot",
        "shard",
        "offset",
        "key",
        "lane",
    ),
    *(
        "keep_id",
        "kept",
        "dropped_id",
        "component_id",
        "score",
        "quality",
        "ids",
        "spans",
        "file",
        "value",
        "a.b",
    ),
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(generator: random.Random, n_words: int) -> str:
    syllables = (
        "an",
        "ble",
        "cho",
        "de",
        "er",
        "fü",
        "ga",
        "in",
        "ly",
        "mo",
        "ñe",
        "or",
        "que",
        "st",
        "tion",
        "wa",
    )
    words = (
        "".join(generator.choices(syllables, k=generator.randint(1, 5)))
        for _ in range(n_words)
    )
    return " ".join(
        word + generator.choice(["", "", "", "", "", "", ",", "."]) for word in words
    ).capitalize()


def apply_random_edits(generator: random.Random, text: str, n_edits: int) -> str:
    """Apply ``n_edits`` edits, each replacing a random word with zero, one or two generated words."""
    words = text.split(" ")
    for _ in range(n_edits):
        index = generator.randrange(len(words))
        words[index : index + 1] = prose(generator, generator.randint(0, 2)).split()
    return " ".join(words)


def with_edge_case_texts(texts: list[str | None]) -> dict[int, str | None]:
    """Append edge-case texts and key all texts by sparse ids, including negative values and the int64 bounds."""
    generator = random.Random(len(texts))
    long_text = prose(generator, 30_000)
    edge_cases = [
        None,
        None,
        "",
        " ",
        " \t\r\n",
        "one",
        "ONE",
        " one ",
        "two\x0bwords",
        "two\xa0words",
        "😀 \x00 É é",
    ]
    texts = [
        *texts,
        *edge_cases,
        long_text,
        long_text + " more",
        "x" * 100_000,
        "x" * 99_999 + "y",
    ]
    return dict(
        zip(
            [2**63 - 1, -(2**63), *generator.sample(range(-1000, 10**6), len(texts))],
            texts,
        )
    )


def documents(
    spark: SparkSession, texts: dict[int, str | None], sources: dict | None = None
) -> DataFrame:
    """Build a documents DataFrame. If non-empty, it includes two copies of the first row, one with a null id."""
    ids = [*texts, *list(texts)[:1] * 2]
    columns = {
        "doc_id": pa.array([*ids[:-1], None][: len(ids)], pa.int64()),
        "text": pa.array([texts[doc_id] for doc_id in ids], pa.string()),
        "lang": pa.array(
            [("en", "de", None)[doc_id % 3] for doc_id in ids], pa.string()
        ),
        "source": pa.array(
            [
                sources[doc_id] if sources else ("a", "b", "c", None)[doc_id % 4]
                for doc_id in ids
            ],
            pa.string(),
        ),
        "n_chars": pa.array(
            [None if texts[doc_id] is None else len(texts[doc_id]) for doc_id in ids],
            pa.int64(),
        ),
    }
    colliding_columns = {
        name: pa.array([name] * len(ids), pa.string())
        for name in COLLIDING_COLUMN_NAMES
    }
    return spark.createDataFrame(pa.table(columns | colliding_columns))


def collect_by_id(df: DataFrame, *columns: str, id_column: str = "doc_id") -> dict:
    """Collect the given columns into a dict keyed by id, asserting that the ids are unique."""
    rows = df.select(id_column, *columns).collect()
    values_by_id = {row[0]: tuple(row[1:]) for row in rows}
    assert len(values_by_id) == len(rows)
    return values_by_id
