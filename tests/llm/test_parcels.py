import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from gridweek.llm.support.blocks import MAX_BLOCK_BYTES, compute_block_count
from gridweek.llm.support.parcels import pack, unpack_messages


def test_pack_unpack_preserves_sender_and_entry_order():
    rng, sent, messages = np.random.default_rng(0), [], []
    for sender in range(10):
        receivers = np.sort(rng.integers(0, 10, 30 * sender, np.uint64))
        entries = rng.integers(0, 2**64, (2, len(receivers)), np.uint64)
        sent += [
            (receiver, sender, *entry)
            for receiver, entry in zip(receivers.tolist(), entries.T.tolist())
        ]
        messages.append(pack(sender, receivers, entries))

    received = pa.concat_tables(reversed(messages))
    for receiver in range(10):
        senders, entries = unpack_messages(
            received.filter(pc.field("receiver") == receiver)
        )
        assert list(zip(senders.tolist(), *entries.tolist())) == [
            row[1:] for row in sent if row[0] == receiver
        ]


@pytest.mark.parametrize("text_bytes", [10**power for power in range(6, 16)])
def test_block_count_caps_block_size_and_avoids_undersized_messages(text_bytes):
    n_blocks = compute_block_count(text_bytes)
    assert text_bytes / n_blocks <= MAX_BLOCK_BYTES
    assert text_bytes / n_blocks**2 >= min(1000, 0.99 * MAX_BLOCK_BYTES**2 / text_bytes)
