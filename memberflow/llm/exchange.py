"""Request/response routing between blocks and hash buckets.

Block and bucket counts both grow with the corpus. With all-to-all messaging, the message count would
grow quadratically and each message would shrink to a single key. When there are many buckets, blocks
therefore send to relays instead. A relay merges requests from several blocks for one hash range and
forwards them to finer ranges, acting as a block itself. Each task still receives about one block of
data, and a hot key present in every block is deduplicated along the way.
"""

import math
from collections.abc import Callable, Iterable
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from memberflow.llm import blocks
from memberflow.workspace import WorkingTable

# Maximum number of messages a sender splits its keys into. One relay layer then supports 67 million buckets.
MAX_FAN_OUT = 8192

# Returns one payload per request. Relays also pass in their downstream responses, sorted by bucket.
ResponseHandler = Callable[[pa.ChunkedArray, pa.ChunkedArray | None], Iterable[bytes]]

# Merges requests and partitions their distinct keys into the given number of buckets, as (bucket, payload).
RequestForwarder = Callable[[pa.ChunkedArray, int], Iterable[tuple[int, bytes]]]


def assign_buckets(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map 64-bit hashes to `n_buckets` equal ranges. Using a multiple of `n_buckets` subdivides those ranges."""
    return (hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)


class Exchange:
    """One request/response round over at least `n_buckets` buckets. Blocks split keys into `fan_out` ranges."""

    def __init__(
        self, n_buckets: int, handler: ResponseHandler, forwarder: RequestForwarder
    ):
        self.hops = next(hops for hops in count(1) if MAX_FAN_OUT**hops >= n_buckets)
        self.fan_out = math.ceil(n_buckets ** (1 / self.hops))
        self._answer, self._forward = handler, forwarder
        self._tables: list[WorkingTable] = []

    def answers(self, requests: DataFrame) -> DataFrame:
        """Return one response per request. Sorted by `bucket`, a block's responses align with its requests.

        Messages with a negative bucket hold block-local data and are passed through unchanged.
        """
        return self._from_hop(1, requests)

    def remove(self) -> None:
        """Delete the intermediate relay tables. Call only when the responses will not be read again."""
        for table in self._tables:
            table.remove()

    def _from_hop(self, hop: int, requests: DataFrame) -> DataFrame:
        handler = self._answer
        forwarder = self._forward
        n_next_buckets = self.fan_out ** (hop + 1)

        def respond_from_bucket(received: pa.Table) -> pa.Table:
            is_passthrough = received["bucket"][0].as_py() < 0
            return (
                received
                if is_passthrough
                else _with_payloads(received, handler(received["payload"], None))
            )

        def forward_requests(received: pa.Table) -> pa.Table:
            relay_id = received["bucket"][0].as_py()
            merged = forwarder(received.sort_by("block")["payload"], n_next_buckets)
            return pa.table(
                blocks.build_message_batch(
                    (relay_id, bucket, payload) for bucket, payload in merged
                )
            )

        def respond_from_relay(
            received: pa.Table, downstream_responses: pa.Table
        ) -> pa.Table:
            received = received.sort_by("block")
            return _with_payloads(
                received,
                handler(
                    received["payload"],
                    downstream_responses.sort_by("bucket")["payload"],
                ),
            )

        if hop == self.hops:
            return requests.groupBy("bucket").applyInArrow(
                respond_from_bucket, blocks.MESSAGE_DDL
            )

        # Materialize the requests: a relay must see identical input on the response path, even after executor loss.
        self._tables.append(
            table := WorkingTable(
                requests.sparkSession, "questions", blocks.TABLE_OPTIONS
            )
        )
        relays_per_range = self.fan_out ** (self.hops - hop)
        relay_id = expr(
            f"if(bucket < 0, bucket, bucket * {relays_per_range} + pmod(xxhash64(block), {relays_per_range}))"
        )
        routed = table.write(requests.withColumn("bucket", relay_id))
        relays = routed.filter("bucket >= 0").groupBy("bucket")
        downstream_responses = self._from_hop(
            hop + 1, relays.applyInArrow(forward_requests, blocks.MESSAGE_DDL)
        )
        responses = relays.cogroup(downstream_responses.groupBy("block")).applyInArrow(
            respond_from_relay, blocks.MESSAGE_DDL
        )
        return responses.union(routed.filter("bucket < 0"))


def _with_payloads(messages: pa.Table, payloads: Iterable[bytes]) -> pa.Table:
    return messages.drop_columns("payload").append_column(
        "payload", pa.array(payloads, pa.binary())
    )
