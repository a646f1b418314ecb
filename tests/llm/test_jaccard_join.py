import random
from collections import defaultdict
from fractions import Fraction
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gridweek.llm.jaccard_join import JaccardJoin
from gridweek.llm.jaccard_reach import ReachEstimator, mark_open_members
from gridweek.llm.jaccard_tiles import shingle_sets
from gridweek.llm.partenum import PartEnum
from gridweek.llm.support.frames import StagingArea
from gridweek.llm.support.ragged import Ragged
from gridweek.llm.support.words import WordSpans
from tests.llm.corpora import (
    collect_by_id,
    documents,
    apply_random_edits,
    prose,
    with_edge_case_texts,
    split_words,
)


def shingles(text: str | None, width: int) -> set:
    words = [word.encode().lower() for word in split_words(text)]
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, 1))
        }
        if words
        else set()
    )


def brute_force_links(sets: dict, threshold: Fraction) -> set:
    pairs = combinations(sorted(doc_id for doc_id in sets if sets[doc_id]), 2)
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in pairs)
    return {
        (b, a)
        for a, b, overlap in overlaps
        if overlap >= threshold * (len(sets[a]) + len(sets[b]) - overlap)
    }


def brute_force_components(sets: dict, threshold: Fraction) -> dict:
    components = {doc_id: {doc_id} for doc_id in sets}
    for a, b in brute_force_links(sets, threshold):
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    return {doc_id: (len(sets[doc_id]), min(components[doc_id])) for doc_id in sets}


def compute_signatures(scheme: PartEnum, sets: Ragged) -> dict[int, set]:
    """Return the signatures selected for each set, based on their frequency across all sets."""
    signatures = scheme.sign(sets)
    _, inverse, counts = np.unique(
        signatures.values, return_inverse=True, return_counts=True
    )
    selected = defaultdict(set)
    set_indices = np.repeat(
        signatures.sets[signatures.entries], signatures.values.shape[1]
    )
    for position in scheme.rarest(signatures, signatures.values, counts[inverse]):
        selected[set_indices[position]].add(signatures.values.flat[position])
    return selected


def get_unpruned_members(spark, texts: list[str], components: list[int]) -> set[int]:
    """Return the indices of the texts that the size filter does not prune when all are in one group."""
    rows = [
        (0, doc_id, text, 1, component)
        for doc_id, (text, component) in enumerate(zip(texts, components))
    ]
    members_df = spark.createDataFrame(
        rows, "group long, doc_id long, text string, load long, component_id long"
    )
    reach_df = ReachEstimator(partial(shingle_sets, width=5), Fraction(4, 5)).measure(
        members_df, max_block_bytes=30_000
    )
    with StagingArea(spark, "reach") as staging:
        marked_df = mark_open_members(
            members_df.join(staging.stage(reach_df), "doc_id"), staging
        )
        return {
            doc_id
            for doc_id, (is_open,) in collect_by_id(marked_df, "is_open").items()
            if is_open is not False
        }


@pytest.fixture(scope="module")
def texts() -> dict:
    rng = random.Random(2)
    template = prose(rng, 120)
    boilerplate = prose(rng, 80)
    edit_chain = [prose(rng, 150)]
    for _ in range(12):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    variants = [apply_random_edits(rng, template, rng.randint(0, 5)) for _ in range(80)]
    boilerplate_texts = [
        f"{boilerplate} {prose(rng, length)}" for length in range(0, 60, 2)
    ]
    threshold_texts = [
        " ".join(f"w{n}" for n in range(length)) for length in (8, 9, 20, 23)
    ]
    return with_edge_case_texts(
        [
            *variants,
            *edit_chain,
            *boilerplate_texts,
            *threshold_texts,
            template.upper(),
            *[template] * 20,
        ]
    )


@pytest.mark.parametrize(
    ("parts", "tolerated", "spare"),
    [(3, 1, 1.5), (3, 1, 1.0), (4, 2, 1.0), (1, 0, 2.0)],
)
@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(17, 20), Fraction(1)]
)
def test_sets_at_threshold_share_a_signature(parts, tolerated, spare, threshold):
    rng, rows = random.Random(3), []
    for n_common in [*range(1, 120), *range(1, 30), 400, 1700]:
        n_different = int(n_common / threshold) - n_common
        features = [rng.getrandbits(64) for _ in range(n_common + n_different)]
        n_left_only = rng.choice([0, n_different // 2, rng.randint(0, n_different)])
        rows += [features[: n_common + n_left_only], features[n_left_only:]]
    signatures = compute_signatures(
        PartEnum(threshold, parts, tolerated, spare), Ragged.from_rows(rows, np.uint64)
    )
    assert all(signatures[i] & signatures[i + 1] for i in range(0, len(rows), 2))


def test_shared_boilerplate_produces_no_candidates():
    rng = random.Random(4)
    boilerplate = prose(rng, 150)
    sets = shingle_sets(
        pa.array([f"{boilerplate} {prose(rng, 150)}" for _ in range(300)]), 5
    )
    assert not compute_signatures(PartEnum(Fraction(4, 5)), sets)


@pytest.mark.parametrize(
    "max_block_bytes", [150_000, 4_000], ids=["large blocks", "small blocks"]
)
def test_components_match_brute_force_when_groups_are_sliced(
    spark, texts, max_block_bytes
):
    join = JaccardJoin(4, 0.85, max_block_bytes, slice_bytes=20_000)
    expected = brute_force_components(
        {doc_id: shingles(text, 4) for doc_id, text in texts.items()}, Fraction(17, 20)
    )
    assert (
        collect_by_id(
            join.components(documents(spark, texts)), "n_shingles", "component_id"
        )
        == expected
    )


def test_size_filter_prunes_pages_sharing_only_a_template(spark):
    rng = random.Random(5)
    template = prose(rng, 150)
    pages = [f"{template} {prose(rng, rng.randint(24, 30))}" for _ in range(100)]
    assert get_unpruned_members(spark, pages, list(range(-50, 50))) == set()


@pytest.mark.parametrize(("first_own", "second_own"), [(25, 25), (0, 50), (50, 0)])
def test_size_filter_prunes_two_unlinked_components(spark, first_own, second_own):
    rng = random.Random(6)
    common_prefix = prose(rng, 150)
    base_texts = [
        f"{common_prefix} {prose(rng, suffix_length)}"
        for suffix_length in (first_own, second_own)
    ]
    components = [0] * 40 + [1] * 30
    assert (
        get_unpruned_members(
            spark,
            [f"{base_texts[n]} end{doc_id}" for doc_id, n in enumerate(components)],
            components,
        )
        == set()
    )


def test_every_cross_component_link_has_an_unpruned_endpoint(spark):
    rng = random.Random(7)
    template = prose(rng, 100)
    pages = [
        f"{apply_random_edits(rng, template, n % 2)} {prose(rng, rng.randint(0, 30))}"
        for n in range(150)
    ]
    components = [rng.choice([0, 0, 1, doc_id]) for doc_id in range(150)]
    unpruned_ids = get_unpruned_members(spark, pages, components)
    links = brute_force_links(
        {doc_id: shingles(text, 5) for doc_id, text in enumerate(pages)}, Fraction(4, 5)
    )
    cross_links = [link for link in links if components[link[0]] != components[link[1]]]
    assert (
        cross_links
        and all(unpruned_ids.intersection(link) for link in cross_links)
        and len(unpruned_ids) < 75
    )


def test_components_match_brute_force_for_large_sparsely_linked_group(spark):
    rng = random.Random(8)
    template = prose(rng, 150)
    pages = [
        f"{template} {prose(rng, suffix_length)}"
        for suffix_length in [13, 14, 17, *range(20, 28), *[25, 26] * 30]
    ]
    texts = with_edge_case_texts(
        [
            *pages,
            apply_random_edits(rng, pages[-1], 1),
            apply_random_edits(rng, template, 1),
        ]
    )
    expected = brute_force_components(
        {doc_id: shingles(text, 5) for doc_id, text in texts.items()}, Fraction(4, 5)
    )
    result_df = JaccardJoin(slice_bytes=15_000).components(documents(spark, texts))
    assert collect_by_id(result_df, "n_shingles", "component_id") == expected


def test_hash_collisions_do_not_merge_components(spark):
    # These two words are crafted to have the same 64-bit hash.
    word = "responsibilities"
    colliding_word = "anxhiroz=%6x@8.x"
    assert (
        len(
            set(
                WordSpans.of(Ragged.of(pa.array([word, colliding_word])))
                .hashes()
                .values
            )
        )
        == 1
    )
    rng = random.Random(9)
    texts = dict(
        enumerate(
            [
                word,
                colliding_word,
                *(
                    " ".join(rng.choices([word, colliding_word], k=n))
                    for n in range(2, 60)
                ),
            ]
        )
    )
    expected = brute_force_components(
        {doc_id: shingles(text, 4) for doc_id, text in texts.items()}, Fraction(17, 20)
    )
    assert 2 < len({component for _, component in expected.values()}) < len(texts)
    assert (
        collect_by_id(
            JaccardJoin(4, 0.85).components(documents(spark, texts)),
            "n_shingles",
            "component_id",
        )
        == expected
    )


def test_pages_with_reordered_paragraphs_are_staged_once_without_losing_links(
    spark, monkeypatch
):
    rng = random.Random(10)
    staged_counts = []
    original_shelve = StagingArea.shelve
    paragraphs = [prose(rng, 16) for _ in range(20)]
    pages = [" ".join(rng.sample(paragraphs, 20)) for _ in range(400)]
    texts = dict(
        enumerate([*pages, *(apply_random_edits(rng, page, 2) for page in pages[::20])])
    )
    monkeypatch.setattr(
        StagingArea,
        "shelve",
        lambda staging, df: staged_counts.append(df.count())
        or original_shelve(staging, df),
    )

    result_df = JaccardJoin(slice_bytes=100_000).components(documents(spark, texts))

    expected = brute_force_components(
        {doc_id: shingles(text, 5) for doc_id, text in texts.items()}, Fraction(4, 5)
    )
    assert collect_by_id(result_df, "n_shingles", "component_id") == expected
    assert len(texts) / 2 < sum(staged_counts) <= len(texts)


def test_pairs_returns_all_links_between_distinct_texts(spark, texts):
    links_df, duplicates_df = JaccardJoin(slice_bytes=50_000).pairs(
        documents(spark, texts)
    )
    min_id_by_text = {
        text or "": doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    assert collect_by_id(duplicates_df, "keep_id") == {
        k: (min_id_by_text[text or ""],)
        for k, text in texts.items()
        if k != min_id_by_text[text or ""]
    }
    expected = brute_force_links(
        {doc_id: shingles(text, 5) for text, doc_id in min_id_by_text.items()},
        Fraction(4, 5),
    )
    assert sorted(
        map(tuple, links_df.select("doc_id", "linked_id").collect())
    ) == sorted(expected)


def test_drop_near_duplicates_keeps_lowest_id_per_component(spark, texts):
    docs_df = documents(spark, texts)
    deduped_df = JaccardJoin().drop_near_duplicates(docs_df)
    expected = brute_force_components(
        {doc_id: shingles(text, 5) for doc_id, text in texts.items()}, Fraction(4, 5)
    )
    assert deduped_df.columns == docs_df.columns
    assert collect_by_id(deduped_df, "text") == {
        min_id: (texts[min_id],) for _, min_id in expected.values()
    }


@pytest.mark.parametrize(
    "wordless", [{}, {1: None, 2: "", 3: " "}], ids=["empty table", "no words"]
)
def test_empty_table_and_blank_texts_produce_no_links(spark, wordless):
    actual = collect_by_id(
        JaccardJoin().components(documents(spark, wordless)),
        "n_shingles",
        "component_id",
    )
    assert actual == {doc_id: (0, doc_id) for doc_id in wordless}
