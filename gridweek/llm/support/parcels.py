"""Shuffle messages that pack many small entries into one compressed row, at a few bytes per entry.

Entries are the columns of a ``uint64`` matrix. They compress best if its first row, the key, is sorted ascending.
"""

import numpy as np
import pyarrow as pa

from gridweek.llm.support.ragged import lengths_to_offsets, find_run_offsets

MESSAGE_SCHEMA = (
    "sender long, receiver long, n_columns long, n_entries long, payload binary"
)


def pack(sender: int, receivers: np.ndarray, entries: np.ndarray) -> pa.Table:
    """Pack ``entries`` into one message per receiver. ``receivers`` must be sorted ascending.

    Keys are delta-encoded and all values are split into byte planes, so unused high bytes compress away.
    """
    offsets = find_run_offsets(receivers)
    starts, ends = offsets[:-1], offsets[1:]
    encoded = np.array(entries, "<u8", order="C")
    encoded[0, 1:] -= entries[0, :-1]
    encoded[0, starts] = entries[0, starts]
    planes = np.moveaxis(encoded.view(np.uint8).reshape(*encoded.shape, 8), 2, 0)
    codec = pa.Codec("zstd")
    payloads = [
        codec.compress(planes[..., start:end].tobytes(), asbytes=True)
        for start, end in zip(starts, ends)
    ]
    columns = {
        "sender": np.full(len(starts), sender),
        "receiver": receivers[starts].astype(np.int64),
        "n_columns": np.full(len(starts), len(entries)),
        "n_entries": ends - starts,
        "payload": pa.array(payloads, pa.binary()),
    }
    return pa.table(columns)


def unpack_messages(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode one receiver's messages into each entry's sender and the entries, ordered by sender, then as sent."""
    messages = messages.sort_by("sender")
    n_columns = messages["n_columns"][0].as_py()
    counts = messages["n_entries"].to_numpy()
    offsets = lengths_to_offsets(counts)
    entries = np.empty((n_columns, offsets[-1]), "<u8")
    planes = np.empty((8, *entries.shape), np.uint8)
    codec = pa.Codec("zstd")
    for payload, start, count in zip(
        messages["payload"].to_pylist(), offsets.tolist(), counts.tolist()
    ):
        decompressed = np.frombuffer(
            codec.decompress(payload, 8 * n_columns * count), np.uint8
        )
        planes[..., start : start + count] = decompressed.reshape(8, n_columns, count)
    np.stack(planes, axis=2, out=entries.view(np.uint8).reshape(*entries.shape, 8))

    keys = entries[0]
    first_keys = entries[0, offsets[:-1]]
    np.cumsum(keys, out=keys)
    keys -= np.repeat(keys[offsets[:-1]] - first_keys, counts)
    return np.repeat(messages["sender"].to_numpy().astype(np.uint64), counts), entries
