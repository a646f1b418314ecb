import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import length

from gridweek.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    md5_bytes,
)
from tests.llm.corpora import collect_by_id, documents, with_edge_case_texts

TEXTS = with_edge_case_texts(
    ["hot copy"] * 40
    + ["hot\tcopy", "hot \n copy", "hot copy ", "Hot copy", "cold", "bold"]
)


def brute_force_duplicates() -> dict:
    groups = defaultdict(list)
    for doc_id, text in TEXTS.items():
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return {
        doc_id: (min(ids), len(ids), doc_id == min(ids))
        for ids in groups.values()
        for doc_id in ids
    }


@pytest.mark.parametrize(
    "content_hash", [md5_bytes, lambda text: length(text) % 3], ids=["md5", "colliding"]
)
def test_duplicate_groups_match_brute_force_regardless_of_hash_collisions(
    spark, content_hash
):
    result_df = find_exact_duplicates(
        documents(spark, TEXTS), content_hash=content_hash, rows_per_part=7
    )
    assert (
        collect_by_id(result_df, "keep_id", "group_size", "kept")
        == brute_force_duplicates()
    )


def test_drop_exact_duplicates_keeps_one_full_row_per_text(spark):
    docs_df = documents(spark, TEXTS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_by_id(deduped_df, "text", "kept") == {
        doc_id: (TEXTS[doc_id], "kept")
        for doc_id, row in brute_force_duplicates().items()
        if row[2]
    }


def test_empty_table(spark):
    assert find_exact_duplicates(documents(spark, {})).collect() == []
