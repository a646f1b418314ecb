"""Exact n-gram Jaccard self-join on PartEnum signatures.

1. Exact duplicates are removed and mapped to the copy with the smallest id.
2. Signature frequencies are counted. Each document probes only its rarest signatures, so shared boilerplate
   generates no candidates, and a document with enough unique signatures needs no further work.
3. Documents are assigned to candidate groups, keyed by the first document that contains the signature. A cluster
   of near-duplicates therefore forms only a few groups, however many signatures it shares.
4. Groups are verified against the full shingle sets, in tiles of bounded size. In large groups, pairs that are
   already connected or that fail the size filter are skipped.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, sha2, unhex

from gridweek.llm.jaccard_tiles import (
    CandidateVerifier,
    count_distinct_shingles,
    shingle_sets,
)
from gridweek.llm.partenum import PartEnum, Signatures
from gridweek.llm.support.blocks import MAX_BLOCK_BYTES, DocumentBlocks
from gridweek.llm.support.frames import (
    StagingArea,
    deduplicate_by_id,
    with_group_stats,
    exclude_ids,
)
from gridweek.llm.support.ragged import (
    Ragged,
    lengths_to_offsets,
    row_sums,
    find_run_offsets,
)
from gridweek.storage.workspace import stage

# Signature keys use this many bits beyond the bit length of the corpus size. A collision only adds a candidate.
_SPARE_KEY_BITS = 11


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose sets of ``shingle_words``-word shingles have Jaccard similarity >= ``threshold``.

    Words are compared after ASCII lowercasing. Hashes only generate candidates: set sizes and matches are computed
    on the words themselves, so a crafted collision cannot cause a false match. The threshold uses integer
    arithmetic, so a pair exactly at the threshold matches. A text shorter than ``shingle_words`` is one shingle.
    Null texts and texts without words have no shingles and match nothing; long texts are not truncated. Rows with a
    null id are dropped and the rest are deduplicated by id. Other columns are ignored; empty input produces no rows.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    max_block_bytes: int = MAX_BLOCK_BYTES
    slice_bytes: int = 1 << 20

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each document's ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest connected id)."""
        return self._components(deduplicate_by_id(docs))

    def drop_near_duplicates(self, docs: DataFrame) -> DataFrame:
        """Keep the document with the smallest id in each connected component, with all columns unchanged."""
        docs = deduplicate_by_id(docs)
        return exclude_ids(docs, self._components(docs).where("component_id != doc_id"))

    def pairs(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all matching pairs of distinct texts, and the mapping of exact duplicates to those texts.

        Pairs have ``doc_id``, a smaller ``linked_id`` and ``similarity``; duplicates have ``doc_id`` and
        ``keep_id``. A cluster of near-duplicates produces quadratically many pairs, which ``components`` avoids.
        """
        with StagingArea(docs.sparkSession, "jaccard-pairs") as scratch:
            texts, duplicates = self._candidates(deduplicate_by_id(docs), scratch)
            return (
                stage(self._verifier.all_links(texts, scratch), "jaccard-pairs"),
                duplicates,
            )

    @property
    def _verifier(self) -> CandidateVerifier:
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return CandidateVerifier(
            self.shingle_words, threshold, self.slice_bytes, self.max_block_bytes
        )

    def _components(self, docs: DataFrame) -> DataFrame:
        with StagingArea(docs.sparkSession, "jaccard-components") as scratch:
            texts, duplicates = self._candidates(docs, scratch)
            components = self._verifier.components(texts, scratch)
            canonical_df = texts.select("doc_id", "n_shingles").join(
                components, "doc_id", "left"
            )
            canonical_df = scratch.stage(
                canonical_df.withColumn(
                    "component_id", coalesce("component_id", "doc_id")
                )
            )
            duplicate_components = duplicates.join(
                canonical_df.withColumnRenamed("doc_id", "keep_id"), "keep_id"
            ).selectExpr(
                "doc_id",
                "n_shingles",
                "if(n_shingles > 0, component_id, doc_id) AS component_id",
            )
            return stage(
                canonical_df.unionByName(duplicate_components), "jaccard-components"
            )

    def _candidates(
        self, docs: DataFrame, scratch: StagingArea
    ) -> tuple[DataFrame, DataFrame]:
        """Return distinct texts with their candidate groups, and exact duplicates. Non-candidates have null text."""
        docs = docs.select("doc_id", "text")
        digest = unhex(sha2(coalesce("text", lit("")), 256)).alias("digest")
        grouped = with_group_stats(
            scratch.stage(docs.select("doc_id", digest)), "digest"
        )
        duplicates = stage(
            grouped.where("doc_id > first_id").selectExpr(
                "doc_id", "first_id AS keep_id"
            ),
            "copies",
        )
        blocks = DocumentBlocks.of(exclude_ids(docs, duplicates), self.max_block_bytes)
        key_bits = min(blocks.text_bytes.bit_length() + _SPARE_KEY_BITS, 63)
        kernels = _JaccardKernels(
            self.shingle_words, PartEnum(self._verifier.threshold), key_bits
        )
        signatures = blocks.ask(kernels.count_signatures, n_keys=1 << key_bits)
        shared_signatures = blocks.answer(
            signatures, _find_shared_signatures, n_columns=3
        )
        schema = "doc_id long, n_shingles long, typicality float, groups array<long>, text string"
        return (
            scratch.stage(
                blocks.finish(shared_signatures, kernels.choose_groups, schema)
            ),
            duplicates,
        )


@dataclass(frozen=True)
class _JaccardKernels:
    shingle_words: int
    scheme: PartEnum
    key_bits: int

    def count_signatures(self, block_id: int, docs: pa.Table) -> np.ndarray:
        """Return each distinct signature in the block with its count and first document, encoded as block and row."""
        signatures = self.scheme.sign(shingle_sets(docs["text"], self.shingle_words))
        group_idx, _ = np.nonzero(signatures.filled)
        doc_refs = (block_id << 32) + signatures.sets[signatures.entries][group_idx]
        keys = self._keys(signatures)[signatures.filled]
        totals, _ = _aggregate_by_key(
            keys, np.ones_like(keys), doc_refs.view(np.uint64)
        )
        return totals

    def choose_groups(
        self, _block_id: int, docs: pa.Table, shared_signatures: np.ndarray
    ) -> tuple:
        sets = shingle_sets(docs["text"], self.shingle_words)
        signatures = self.scheme.sign(sets)
        keys = self._keys(signatures)
        is_nonempty = signatures.filled
        _, shared_counts, first_doc_refs = shared_signatures.view(np.int64)
        shared_idx = (
            pc.index_in(keys.reshape(-1), pa.array(shared_signatures[0]))
            .fill_null(-1)
            .to_numpy()
        )
        counts = np.append(shared_counts, 1)[shared_idx].reshape(keys.shape)
        # Signatures of empty parts are not selective, so rank them last. The rare set that needs one
        # is assigned to a fallback group with all other such sets in its band.
        probe_idx = self.scheme.rarest(
            signatures, keys, np.where(is_nonempty, counts, np.iinfo(np.int64).max)
        )
        entries = signatures.entries[probe_idx // keys.shape[1]]
        doc_refs = np.append(first_doc_refs, 0)[shared_idx[probe_idx]]
        groups = np.where(
            is_nonempty.reshape(-1)[probe_idx], doc_refs, -1 - signatures.bands[entries]
        )
        groups = _distinct_per_row(signatures.sets[entries], groups, len(sets))
        texts = pc.if_else(groups.lengths > 0, docs["text"], None)
        sizes = count_distinct_shingles(docs["text"], self.shingle_words)
        return (
            docs["doc_id"],
            sizes,
            _compute_typicality(signatures, counts, len(sets)),
            groups.to_lists(),
            texts,
        )

    def _keys(self, signatures: Signatures) -> np.ndarray:
        return signatures.values >> np.uint64(64 - self.key_bits)


def _aggregate_by_key(
    keys: np.ndarray, counts: np.ndarray, doc_refs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each distinct key with its total count and smallest document reference, plus the inverse indices."""
    order = np.argsort(keys)
    run_offsets = find_run_offsets(keys[order])
    starts = run_offsets[:-1]
    totals = (
        keys[order[starts]],
        np.add.reduceat(counts[order], starts),
        np.minimum.reduceat(doc_refs[order], starts),
    )
    inverse = np.empty_like(order)
    inverse[order] = np.repeat(np.arange(len(starts)), np.diff(run_offsets))
    return np.stack(totals), inverse


def _find_shared_signatures(signatures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of signatures that occur more than once, with their keys, counts and first documents."""
    totals, inverse = _aggregate_by_key(*signatures)
    shared_idx = np.flatnonzero(totals[1, inverse] > 1)
    return shared_idx, totals[:, inverse[shared_idx]]


def _compute_typicality(
    signatures: Signatures, counts: np.ndarray, n_sets: int
) -> np.ndarray:
    """Return each set's maximum per-band mean signature count. It is highest for the text that others derive from."""
    means = row_sums(counts.sum(axis=1), signatures.offsets) / (
        np.diff(signatures.offsets) * counts.shape[1]
    )
    typicality = np.zeros(n_sets)
    np.maximum.at(typicality, signatures.sets, means)
    return typicality.astype(np.float32)


def _distinct_per_row(row_idx: np.ndarray, values: np.ndarray, n_rows: int) -> Ragged:
    order = np.lexsort((values, row_idx))
    distinct_idx = order[find_run_offsets(row_idx[order], values[order])[:-1]]
    return Ragged(
        values[distinct_idx],
        lengths_to_offsets(np.bincount(row_idx[distinct_idx], minlength=n_rows)),
    )
