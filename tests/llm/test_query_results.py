"""Check built-in queries that have no reference SQL against plain Python on the sample corpus."""

import base64
import hashlib
import os
import re
import zlib
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from gridweek.llm import queries
from tests.llm.test_pii import reference_pattern_spans

DATA_FOLDER = Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"
PII_KINDS = ["email", "ip", "card", "phone"]


def texts(
    table: str = "documents", id_column: str = "doc_id", text_column: str = "text"
) -> dict[int, str]:
    return {
        row[id_column]: row[text_column] or ""
        for row in pq.read_table(DATA_FOLDER / f"{table}.parquet").to_pylist()
    }


def result(spark, query: Callable, schema_prefix: str) -> dict:
    """Run the query, assert its schema starts with ``schema_prefix``, and return rows keyed by the first column."""
    df = query(spark, str(DATA_FOLDER))
    assert ", ".join(" ".join(column) for column in df.dtypes).startswith(schema_prefix)
    return {row[0]: row for row in df.collect()}


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def test_hilbert_shards_are_balanced_with_contiguous_slots(spark):
    schema = "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, grown_shard int"
    actual = result(spark, queries.hilbert_shards, schema)
    expected = {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for doc_id, text in texts().items()
    }
    assert {doc_id: row[1:4] for doc_id, row in actual.items()} == expected
    shard_sizes = np.bincount([row.shard for row in actual.values()])
    assert len(shard_sizes) == 8 and np.ptp(shard_sizes) <= 1
    assert sorted(row[4:6] for row in actual.values()) == [
        (n, slot) for n in range(8) for slot in range(shard_sizes[n])
    ]


def test_warc_duplicates_are_revisit_records_referring_to_max_page_id(spark):
    schema = "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    actual = result(spark, queries.warc_round_trip, schema)
    pages = texts("pages", "page_id", "html")
    canonical_ids = {html: page_id for page_id, html in sorted(pages.items())}
    assert set(actual) == set(pages)
    for page_id, html in pages.items():
        type_and_ref = (
            ("response", None)
            if canonical_ids[html] == page_id
            else ("revisit", canonical_ids[html])
        )
        digest = base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()
        assert actual[page_id][1:] == (len(html.encode()), digest, *type_and_ref)


def test_pii_counts_match_reference_patterns(spark):
    count_columns = ", ".join(f"n_{kind} bigint" for kind in PII_KINDS)
    actual = result(
        spark,
        queries.personal_data,
        f"doc_id bigint, {count_columns}, base_sha256 string, spans string",
    )
    for doc_id, text in texts().items():
        base_spans = sorted(
            reference_pattern_spans(text),
            key=lambda span: (span[1], PII_KINDS.index(span[0])),
        )
        serialized_spans = [":".join(map(str, span)) for span in base_spans]
        assert actual[doc_id][1:5] == tuple(
            sum(span[0] == kind for span in base_spans) for kind in PII_KINDS
        )
        assert actual[doc_id].base_sha256 == sha256(",".join(serialized_spans).encode())
        assert set(serialized_spans) <= set(actual[doc_id].spans.split(","))
        for start, end in re.findall(r":(\d+):(\d+)", actual[doc_id].spans):
            assert re.search("[0-9@]", text[int(start) : int(end)])


def test_tokens_match_tokenizers_library(spark):
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    actual = result(spark, queries.token_round_trip, schema)
    reference_tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
    )
    for doc_id, text in texts().items():
        ids = reference_tokenizer.encode(text, add_special_tokens=False).ids
        decoded = reference_tokenizer.decode(ids, skip_special_tokens=False)
        assert actual[doc_id][1:] == (
            len(ids),
            sha256(np.array(ids, "<u4").tobytes()),
            sha256(decoded.encode()),
        )


def test_every_document_has_toxicity_score_and_prediction(spark):
    actual = result(
        spark,
        queries.toxicity_scores,
        "doc_id bigint, held_out boolean, score double, predicted int",
    )
    assert set(actual) == set(texts())
    for doc_id, row in actual.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
