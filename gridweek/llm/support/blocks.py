"""Corpus-wide counts of high-cardinality keys (about one per word), such as word windows and signatures.

The texts are shuffled once, into blocks. Each block pre-aggregates its keys and sends them, as packed messages,
to the shards of the key space. Each shard aggregates what it receives and responds to each block with only the
relevant keys. As a result, a key that occurs a billion times costs one entry per block, no table of all keys is
broadcast, and an entry takes a few bytes where a row takes dozens.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from gridweek.llm.support.parcels import MESSAGE_SCHEMA, pack, unpack_messages
from gridweek.llm.support.ragged import ddl_to_arrow_schema
from gridweek.llm.support.words import stored_size

# A task needs about 30 times a block's size in memory.
MAX_BLOCK_BYTES = 64 << 20
_MIN_BLOCK_BYTES = 3 << 20
_TEXT_BYTES_PER_MESSAGE = 1024
_BLOCKS_PER_TASK = 8


@dataclass(frozen=True)
class ShardResponses:
    """The messages that shards send back to blocks. Each entry has ``n_columns`` values."""

    parcels: DataFrame
    n_columns: int


@dataclass(frozen=True)
class DocumentBlocks:
    """Documents hash-partitioned by id into ``count`` blocks, so that duplicate texts cause no skew.

    There are as many shards as blocks. A kernel receives a block id and that block's documents, sorted by id.
    """

    rows: DataFrame
    count: int
    text_bytes: int
    tasks: int

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        max_block_bytes: int = MAX_BLOCK_BYTES,
        carried: Sequence[str] = (),
    ) -> Self:
        """Partition ``docs`` into blocks. Kernels receive ``doc_id``, ``text`` and the ``carried`` columns."""
        text_bytes = docs.agg(F.sum(stored_size("text"))).first()[0] or 1
        n_blocks = compute_block_count(text_bytes, max_block_bytes)
        n_tasks = max(
            int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            n_blocks // _BLOCKS_PER_TASK,
        )
        rows = docs.select(
            pmod(xxhash64("doc_id"), lit(n_blocks)).alias("block"),
            "doc_id",
            "text",
            *carried
        )
        return cls(rows.repartition(n_tasks, "block"), n_blocks, text_bytes, n_tasks)

    def ask(
        self, kernel: Callable[[int, pa.Table], np.ndarray], n_keys: int
    ) -> DataFrame:
        """Run ``kernel`` on each block and send its entries to the shards. Keys must be sorted and below ``n_keys``."""
        pack_entries = self._packer(n_keys)

        def process_block(key, docs):
            return pack_entries(
                key[0].as_py(), kernel(key[0].as_py(), docs.sort_by("doc_id"))
            )

        return self.rows.groupBy("block").applyInArrow(process_block, MESSAGE_SCHEMA)

    def ask_again(
        self,
        responses: ShardResponses,
        kernel: Callable[[int, pa.Table, np.ndarray], np.ndarray],
        n_keys: int,
    ) -> DataFrame:
        """Like ``ask``, but ``kernel`` also receives all response entries for its block."""
        pack_entries = self._packer(n_keys)
        return self._with_answers(
            responses,
            lambda block, *args: pack_entries(block, kernel(block, *args)),
            MESSAGE_SCHEMA,
        )

    def answer(
        self,
        requests: DataFrame,
        kernel: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
        n_columns: int,
    ) -> ShardResponses:
        """Run ``kernel`` on all entries of each shard. It returns the indices to respond to and an entry for each."""

        def process_shard(key, messages):
            senders, entries = unpack_messages(messages)
            request_indices, responses = kernel(entries)
            order = np.lexsort((responses[0], senders[request_indices]))
            return pack(
                key[0].as_py(), senders[request_indices[order]], responses[:, order]
            )

        shards = requests.repartition(self.tasks, "receiver").groupBy("receiver")
        return ShardResponses(
            shards.applyInArrow(process_shard, MESSAGE_SCHEMA), n_columns
        )

    def finish(
        self,
        responses: ShardResponses,
        kernel: Callable[[int, pa.Table, np.ndarray], Sequence],
        schema_ddl: str,
    ) -> DataFrame:
        """Run ``kernel`` on each block and its response entries. It returns one array per field of ``schema_ddl``."""
        schema = ddl_to_arrow_schema(schema_ddl)
        return self._with_answers(
            responses,
            lambda *args: pa.table(list(kernel(*args)), schema=schema),
            schema_ddl,
        )

    def _packer(self, n_keys: int) -> Callable[[int, np.ndarray], pa.Table]:
        last_shard = self.count - 1
        keys_per_shard = max((n_keys - 1) // self.count, 1)
        return lambda block, entries: pack(
            block, np.minimum(entries[0] // keys_per_shard, last_shard), entries
        )

    def _with_answers(
        self,
        responses: ShardResponses,
        kernel: Callable[..., pa.Table],
        schema_ddl: str,
    ) -> DataFrame:
        empty_entries = np.empty((responses.n_columns, 0), np.uint64)

        def process_block(key, docs, messages):
            entries = (
                unpack_messages(messages)[1] if messages.num_rows else empty_entries
            )
            return kernel(key[0].as_py(), docs.sort_by("doc_id"), entries)

        return (
            self.rows.groupBy("block")
            .cogroup(responses.parcels.groupBy("receiver"))
            .applyInArrow(process_block, schema_ddl)
        )


def compute_block_count(text_bytes: int, max_block_bytes: int = MAX_BLOCK_BYTES) -> int:
    """Return the number of blocks for a corpus of ``text_bytes``.

    Block size grows with the square root of the corpus size, which keeps the amount of text per message constant.
    Once ``max_block_bytes`` caps it, by default at a 4 TiB corpus, messages shrink and the cost per entry increases.
    """
    block_bytes = math.isqrt(text_bytes * _TEXT_BYTES_PER_MESSAGE)
    return math.ceil(
        text_bytes / min(max(block_bytes, _MIN_BLOCK_BYTES), max_block_bytes)
    )
