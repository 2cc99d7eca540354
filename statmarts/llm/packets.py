"""Helpers for shuffling many small records as one Spark row (packet) per sender/receiver pair.

Packets store their records byte-transposed: byte 0 of every record, then byte 1, and so on. This
lets Spark's compression remove the unused bytes of IDs and counts.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

PACKET_SCHEMA = "sender int, receiver int, records binary"

_PACKET_ARROW_SCHEMA = pa.schema(
    {"sender": pa.int32(), "receiver": pa.int32(), "records": pa.binary()}
)


def choose_num_groups(
    spark: SparkSession, total_size: float, max_group_size: float
) -> int:
    """Return the number of groups needed to limit each to about ``max_group_size``.

    The result is at least the number of shuffle partitions, to keep all tasks busy.
    """
    return max(
        math.ceil(total_size / max_group_size),
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def pack_records(sender: int, receivers: np.ndarray, records: np.ndarray) -> pa.Table:
    """Serialize records into one packet per receiver, preserving their order within each packet."""
    sort_indices = np.argsort(receivers, kind="stable")
    unique_receivers, starts = np.unique(receivers[sort_indices], return_index=True)
    record_bytes = (
        records[sort_indices].view(np.uint8).reshape(len(records), records.itemsize)
    )
    payloads = [chunk.T.tobytes() for chunk in np.split(record_bytes, starts)[1:]]
    return pa.table(
        [[sender] * len(payloads), unique_receivers.tolist(), payloads],
        schema=_PACKET_ARROW_SCHEMA,
    )


def unpack_records(
    packets: pa.Table | pa.RecordBatch, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize packets into ``(senders, records)``, with one sender per record."""
    record_size = dtype.itemsize
    payloads = packets["records"].to_pylist()
    chunks = [
        np.frombuffer(payload, np.uint8).reshape(record_size, -1)
        for payload in [b"", *payloads]
    ]
    senders = np.repeat(
        packets["sender"].to_numpy(), [chunk.shape[1] for chunk in chunks[1:]]
    )
    return senders, np.frombuffer(np.hstack(chunks).T.tobytes(), dtype)
