import hashlib
import random
import re

import pytest

import corpus_pipeline
from gridweek.llm.corpus import read_training_labels
from gridweek.llm.quality import QualityClassifier
from gridweek.llm.source_mixing import (
    compute_capped_weights,
    get_mix_schedule,
    schedule_sources,
    compute_surplus_by_source,
)
from gridweek.storage.workspace import stage
from tests.llm.corpora import (
    collect_by_id,
    documents,
    apply_random_edits,
    prose,
    with_edge_case_texts,
    split_words,
)

LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def planted() -> dict[str, dict]:
    """Synthetic texts by category: clean, low quality, exact and near duplicates, an overrepresented source, edge cases."""
    rng = random.Random(14)
    clean_texts = {2 * 10**6 + n: prose(rng, 300) for n in range(300)}
    originals = list(clean_texts.values())
    return {
        "clean": clean_texts,
        "junk": {
            3 * 10**6 + n: prose(rng, 100).upper().replace(" ", "!!! ")
            for n in range(40)
        },
        "copy": {
            4 * 10**6 + n: text.replace(" ", "  ", 1)
            for n, text in enumerate(originals[:20])
        },
        "near": {
            5 * 10**6 + n: apply_random_edits(rng, text, 2) + " end"
            for n, text in enumerate(originals[:20])
        },
        "flood": {6 * 10**6 + n: prose(rng, 300) for n in range(400)},
        "odd": with_edge_case_texts([]),
    }


def are_copies(one: str | None, other: str | None) -> bool:
    return (
        len({re.sub(r"[\x20\x09-\x0D]+", " ", text or "") for text in (one, other)})
        == 1
    )


def are_near_copies(*texts: str | None) -> bool:
    word_lists = (
        [word.encode().lower() for word in split_words(text)] for text in texts
    )
    left, right = (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} - {()}
        for words in word_lists
    )
    return 5 * len(left & right) >= 4 * len(left | right) > 0


def expected_dropped_edge_cases(
    kind: str, docs_df, edge_cases: dict, data_dir: str
) -> set:
    """Return the edge-case IDs a stage should drop.

    Duplicates are found by brute force. The quality and source mixing stages must match their underlying operators.
    """
    if is_duplicate := {"copy": are_copies, "near": are_near_copies}.get(kind):
        return {
            a
            for a in edge_cases
            for b in edge_cases
            if b < a and is_duplicate(edge_cases[a], edge_cases[b])
        }
    if kind == "junk":
        rejected_df = (
            QualityClassifier()
            .score(docs_df, read_training_labels(docs_df.sparkSession, data_dir))
            .where("NOT accepted")
        )
    else:
        rejected_df = schedule_sources(docs_df, compute_capped_weights(docs_df)).where(
            "NOT in_mix"
        )
    return edge_cases.keys() & collect_by_id(rejected_df).keys()


def test_each_stage_drops_its_target_documents(spark, planted, tmp_path):
    texts = {
        doc_id: text for group in planted.values() for doc_id, text in group.items()
    }
    sources = {
        doc_id: (
            "flood"
            if doc_id in planted["flood"] | planted["odd"]
            else f"s{doc_id % 10}"
        )
        for doc_id in texts
    }
    labels = [
        (doc_id, int(kind != "junk"))
        for kind in ("clean", "junk", "odd")
        for doc_id in planted[kind]
    ]
    spark.createDataFrame(labels, LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    docs_df = documents(spark, texts, sources)
    columns, remaining_ids = docs_df.columns, set(texts)

    for (name, run_stage), kind in zip(
        corpus_pipeline.STAGES, ("junk", "copy", "near", "flood")
    ):
        edge_cases = {
            doc_id: text
            for doc_id, text in planted["odd"].items()
            if doc_id in remaining_ids
        }
        expected_dropped = expected_dropped_edge_cases(
            kind, docs_df, edge_cases, str(tmp_path)
        )
        docs_df = stage(run_stage(spark, docs_df, str(tmp_path)), name)
        assert edge_cases.keys() - collect_by_id(docs_df).keys() == expected_dropped
        dropped_ids, remaining_ids = remaining_ids - set(collect_by_id(docs_df)) - set(
            planted["odd"]
        ), set(collect_by_id(docs_df))
        assert docs_df.columns == columns
        assert (
            dropped_ids == set(planted[kind])
            if kind != "flood"
            else set() < dropped_ids < set(planted[kind])
        )

    tokens_df = corpus_pipeline.tokenize(spark, docs_df, str(tmp_path))
    digests = {
        doc_id: (hashlib.sha256((texts[doc_id] or "").encode()).hexdigest(),)
        for doc_id in remaining_ids
    }
    assert collect_by_id(tokens_df, "decoded_sha256") == digests


@pytest.mark.parametrize(("kind", "position"), [("copy", 1), ("near", 2)])
def test_dedup_stage_drops_edge_case_duplicates_when_run_alone(
    spark, planted, tmp_path, kind, position
):
    edge_cases, (_, run_stage) = planted["odd"], corpus_pipeline.STAGES[position]
    docs_df = documents(spark, edge_cases)
    expected_dropped = expected_dropped_edge_cases(
        kind, docs_df, edge_cases, str(tmp_path)
    )
    assert expected_dropped and collect_by_id(
        run_stage(spark, docs_df, str(tmp_path)), "text"
    ) == {
        doc_id: (edge_cases[doc_id],) for doc_id in set(edge_cases) - expected_dropped
    }


def test_written_tokens_sort_into_mix_order_for_configured_weights(spark, tmp_path):
    rng = random.Random(15)
    texts = {doc_id: prose(rng, rng.randint(50, 900)) for doc_id in range(300)}
    docs_df = documents(spark, texts, {doc_id: "abc"[doc_id % 3] for doc_id in texts})
    weights_df = spark.createDataFrame(
        [("a", 3.0), ("b", 1.0)], "source string, weight double"
    )
    tables = {
        "documents": docs_df,
        "labels": spark.createDataFrame([], LABELS_SCHEMA),
        "source_weights": weights_df,
    }
    for name, df in tables.items():
        df.repartition(4).write.parquet(str(tmp_path / f"{name}.parquet"))

    corpus_pipeline.run(spark, str(tmp_path)).repartition(5).write.parquet(
        str(tmp_path / "tokens")
    )

    tokens_df = spark.read.parquet(str(tmp_path / "tokens"))
    mix_df = schedule_sources(docs_df, weights_df).where("in_mix")
    assert list(collect_by_id(tokens_df.orderBy("mix_slot", "mix_offset"))) == list(
        collect_by_id(mix_df.orderBy("slot", "offset"))
    )
    surplus = collect_by_id(
        compute_surplus_by_source(get_mix_schedule(tokens_df)),
        "surplus_docs",
        id_column="source",
    )
    assert surplus == {"a": (0,), "b": (200 - tokens_df.count(),), "c": (100,)}


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    documents(spark, {}).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], LABELS_SCHEMA).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    tokens_df = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens_df.columns == [
        "doc_id",
        "n_tokens",
        "ids",
        "decoded_sha256",
        "mix_slot",
        "mix_offset",
    ]
    assert tokens_df.count() == 0
