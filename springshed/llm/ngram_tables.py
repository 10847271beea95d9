"""Aggregation and lookup of n-grams in tables that are hash-partitioned by n-gram.

One Spark row per n-gram would be several times larger than the source text. Instead, each row holds
all the n-grams sent from one block to one shard, compressed into a binary column. Each block
deduplicates its n-grams before sending them, so frequent n-grams do not cause hot shards. No table
is broadcast or collected.

With a very large number of shards, a block would have very little data for each one. Rows are then
shuffled in several hops: a relay merges the data from many blocks for a range of shards and
forwards it to narrower ranges. Responses follow the same route back.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from springshed.llm.arrays import (
    changes,
    compress_binary_array,
    decompress_binary_array,
    mix64,
)
from springshed.operators.joins import estimate_task_count, union_all

# Target number of tokens whose n-grams a shard stores, and serves lookups for at a time.
SHARD_TOKENS = 2**20

# Maximum number of blocks or shards per task, even if the session configures fewer partitions.
GROUPS_PER_TASK = 16

# Maximum number of rows that a block or relay emits per table.
MAX_FAN_OUT = 4096

_ROUTING_SCHEMA = "block bigint, table bigint, shard bigint"
_REQUESTS = f"{_ROUTING_SCHEMA}, keys binary"
_ANSWERS = f"{_ROUTING_SCHEMA}, values binary"
ENTRIES_SCHEMA = "shard bigint, keys binary, values binary"


@dataclass(frozen=True)
class NgramLayout:
    """Storage layout for n-grams of ``order`` tokens with ``n_values`` values each."""

    order: int
    token_type: np.dtype
    n_shards: int
    value_type: type
    n_values: int

    @property
    def key_type(self) -> np.dtype:
        size = self.order * self.token_type.itemsize
        return np.dtype(f"u{size}" if size in (1, 2, 4, 8) else f"S{size}")

    def keys(self, ngrams: np.ndarray) -> np.ndarray:
        """Pack each row of tokens into a single sortable key."""
        return np.ascontiguousarray(ngrams).reshape(-1).view(self.key_type)

    def ngrams(self, keys: np.ndarray) -> np.ndarray:
        return keys.view(self.token_type).reshape(-1, self.order)

    def read_keys(self, rows: pa.Table) -> np.ndarray:
        return decompress_binary_array(rows["keys"], self.key_type)[0]

    def read_values(self, rows: pa.Table) -> np.ndarray:
        return decompress_binary_array(rows["values"], self.value_type)[0].reshape(
            -1, self.n_values
        )

    @property
    def spans(self) -> list[int]:
        """The number of shards per destination at each hop. The last entry is always 1."""
        n_hops = max(ceil(log(self.n_shards, MAX_FAN_OUT)), 1)
        fan_out = ceil(self.n_shards ** (1 / n_hops))
        return [fan_out**remaining_hops for remaining_hops in reversed(range(n_hops))]

    def deal(
        self, keys: np.ndarray, hop: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hash-partition keys, returning the stable sort order, destinations and their bounds."""
        hashes = np.zeros(len(keys), np.uint64)
        for tokens in self.ngrams(keys).T:
            hashes = mix64(hashes + tokens)
        shards = ((hashes >> 32) * self.n_shards >> 32).astype(
            np.min_scalar_type(self.n_shards)
        )
        shards //= self.spans[hop]
        order = np.argsort(shards, kind="stable")
        group_starts = np.flatnonzero(changes(shards[order]))
        return (
            order,
            shards[order[group_starts]].astype(np.int64),
            np.append(group_starts, len(keys)),
        )

    def entries(self, keys: np.ndarray, values: np.ndarray, hop: int = 0) -> pa.Table:
        """Sum values by key and return one row per destination."""
        keys, values = _sum_by_key(keys, values)
        order, shards, bounds = self.deal(keys, hop)
        return self.rows(shards, keys[order], values[order], bounds)

    def requests(self, block: int, table: int, keys: np.ndarray, hop: int) -> pa.Table:
        """Deduplicate keys and return one lookup request row per destination."""
        keys = np.sort(keys)
        keys = keys[changes(keys)]
        order, shards, bounds = self.deal(keys, hop)
        routing = {
            "block": np.full(len(shards), block),
            "table": np.full(len(shards), table),
        }
        return pa.table(
            {
                **routing,
                "shard": shards,
                "keys": compress_binary_array(keys[order], bounds),
            }
        )

    def answered(self, keys: np.ndarray, responses: pa.Table, hop: int) -> np.ndarray:
        """Return the values for ``keys`` in input order, from responses to :meth:`requests`."""
        keys, inverse = np.unique(keys, return_inverse=True)
        request_positions = np.empty(len(keys), np.int64)
        request_positions[self.deal(keys, hop)[0]] = np.arange(len(keys))
        return self.read_values(responses.sort_by("shard")).take(
            request_positions[inverse], axis=0
        )

    def rows(
        self,
        shards: np.ndarray,
        keys: np.ndarray,
        values: np.ndarray,
        bounds: np.ndarray,
    ) -> pa.Table:
        values = compress_binary_array(values, bounds * self.n_values)
        return pa.table(
            {
                "shard": shards,
                "keys": compress_binary_array(keys, bounds),
                "values": values,
            }
        )


@dataclass(frozen=True)
class NgramTable:
    """A sharded n-gram table. ``rows`` has one row per shard, with keys in ascending order."""

    rows: DataFrame
    layout: NgramLayout


def group_round_robin(df: DataFrame, key: str, n_groups: float) -> GroupedData:
    """Group rows by a zero-based integer ``key`` and assign the groups to tasks round-robin.

    The groups are few and large, so hash partitioning would skew the load across tasks.
    """
    n_tasks = max(
        estimate_task_count(df.sparkSession, 0), ceil(n_groups / GROUPS_PER_TASK)
    )
    return (
        df.withColumn(key, F.col(key).cast("int"))
        .repartitionById(n_tasks, key)
        .groupBy(key)
    )


def map_rows(
    blocks: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to each row as a single-row Arrow table and concatenate the results."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_index in range(len(batch)):
                yield from func(pa.table(batch.slice(row_index, 1))).to_batches()

    return blocks.mapInArrow(map_batches, schema)


def sum_shards(
    entries: DataFrame,
    layout: NgramLayout,
    finalize: Callable[[np.ndarray], np.ndarray] = np.asarray,
) -> DataFrame:
    """Sum the output of :meth:`NgramLayout.entries` by key, then apply ``finalize`` to the sums."""

    def aggregate_shard(rows: pa.Table) -> pa.Table:
        keys, sums = _sum_by_key(layout.read_keys(rows), layout.read_values(rows))
        shard = rows["shard"][:1].cast(pa.int64())
        return layout.rows(shard, keys, finalize(sums), np.array([0, len(keys)]))

    def forward_entries(entries: DataFrame, hop: int) -> DataFrame:
        def aggregate_relay(rows: pa.Table) -> pa.Table:
            return layout.entries(
                layout.read_keys(rows), layout.read_values(rows), hop + 1
            )

        relay_id = F.pmod(
            F.xxhash64(F.spark_partition_id(), "keys"), F.lit(layout.spans[hop])
        )
        by_relay = entries.withColumn("relay", relay_id).groupBy("shard", "relay")
        return by_relay.applyInArrow(aggregate_relay, ENTRIES_SCHEMA)

    for hop in range(len(layout.spans) - 1):
        entries = forward_entries(entries, hop)
    return group_round_robin(entries, "shard", layout.n_shards).applyInArrow(
        aggregate_shard, ENTRIES_SCHEMA
    )


def lookup_ngrams(
    blocks: DataFrame,
    n_tokens: int,
    tables: Sequence[NgramTable],
    extract_ngrams: Callable[[pa.Table], Sequence[np.ndarray]],
    finalize: Callable[[pa.Table, list[np.ndarray]], pa.Table],
    schema: str,
) -> DataFrame:
    """Join each block's n-grams to the tables and call ``finalize`` with the block and its values.

    ``extract_ngrams`` returns a block's n-grams for each table. ``finalize`` receives their values
    in the same order, with zeros for n-grams missing from a table. If ``n_tokens``, the total across
    all blocks, exceeds what the tables were sized for, shards are replicated to spread the load.
    """
    if not tables:
        return map_rows(blocks, lambda block: finalize(block, []), schema)
    layouts = [table.layout for table in tables]

    def keys_by_table(block: pa.Table) -> Iterator[tuple[int, np.ndarray]]:
        return enumerate(map(NgramLayout.keys, layouts, extract_ngrams(block)))

    def build_requests(block: pa.Table) -> pa.Table:
        block_id = block["block"][0].as_py()
        return pa.concat_tables(
            layouts[table].requests(block_id, table, keys, 0)
            for table, keys in keys_by_table(block)
        )

    def merge_responses(block: pa.Table, responses: pa.Table) -> pa.Table:
        values = [
            layouts[table].answered(
                keys, responses.filter(pc.equal(responses["table"], table)), 0
            )
            for table, keys in keys_by_table(block)
        ]
        return finalize(block, values)

    n_replicas = max(ceil(n_tokens / SHARD_TOKENS / layouts[0].n_shards), 1)
    responses = _resolve_requests(
        map_rows(blocks, build_requests, _REQUESTS), tables, n_replicas, hop=0
    )
    block_groups, response_groups = (
        group_round_robin(df, "block", n_tokens / SHARD_TOKENS)
        for df in (blocks, responses)
    )
    return block_groups.cogroup(response_groups).applyInArrow(merge_responses, schema)


def _resolve_requests(
    requests: DataFrame, tables: Sequence[NgramTable], n_replicas: int, hop: int
) -> DataFrame:
    """Return one response row per request, from its shard on the last hop or else via a relay."""
    layouts = [table.layout for table in tables]
    span = layouts[0].spans[hop]
    n_destinations = ceil(layouts[0].n_shards / span)
    n_servers = n_replicas * span
    server_id = F.expr(
        f"(table * {n_destinations} + shard) * {n_servers} + copy"
    ).alias("server")
    n_groups = len(tables) * n_destinations * n_servers

    def get_layout(rows: pa.Table) -> NgramLayout:
        return layouts[rows["table"][0].as_py() if len(rows) else 0]

    def forward_requests(rows: pa.Table) -> pa.Table:
        relay_id = rows["server"][0].as_py()
        table = rows["table"][0].as_py()
        layout = get_layout(rows)
        return layout.requests(relay_id, table, layout.read_keys(rows), hop + 1)

    def build_responses(rows: pa.Table, lookup_rows: pa.Table) -> pa.Table:
        layout = get_layout(rows)
        requested_keys, bounds = decompress_binary_array(rows["keys"], layout.key_type)
        if not len(rows) or not len(lookup_rows):
            results = np.zeros(
                (len(requested_keys), layout.n_values), layout.value_type
            )
        elif is_last_hop:
            keys = layout.read_keys(lookup_rows)
            indices = np.minimum(np.searchsorted(keys, requested_keys), len(keys) - 1)
            results = layout.read_values(lookup_rows).take(indices, axis=0)
            results[keys[indices] != requested_keys] = 0
        else:
            results = layout.answered(requested_keys, lookup_rows, hop + 1)
        values = compress_binary_array(results, bounds * layout.n_values)
        return rows.select(["block", "table", "shard"]).append_column("values", values)

    requests = requests.withColumn("copy", F.pmod(F.hash("block"), F.lit(n_servers)))
    by_server = group_round_robin(requests.select("*", server_id), "server", n_groups)
    if is_last_hop := hop == len(layouts[0].spans) - 1:
        shards = union_all(
            table.rows.selectExpr("*", f"{table_index}L AS table")
            for table_index, table in enumerate(tables)
        )
        replicas = shards.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        lookup_df = replicas.select(server_id, "keys", "values")
    else:
        lookup_df = _resolve_requests(
            by_server.applyInArrow(forward_requests, _REQUESTS),
            tables,
            n_replicas,
            hop + 1,
        )
        lookup_df = lookup_df.withColumnRenamed("block", "server")
    return by_server.cogroup(
        group_round_robin(lookup_df, "server", n_groups)
    ).applyInArrow(build_responses, _ANSWERS)


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys = keys[order]
    group_starts = np.flatnonzero(changes(keys))
    return keys[group_starts], np.add.reduceat(values.take(order, axis=0), group_starts)
