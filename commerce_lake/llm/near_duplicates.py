"""Group documents whose sets of five-word shingles overlap by 80 % or more.

The result is exact: two documents are in one group if and only if a chain of
links joins them, whatever the number of copies.

1. Each document gets its set's size and a 64-bit fingerprint. Equal sets are one
   node from here on.
2. A document can only have a partner if 80 % of its shingles occur elsewhere. The
   shingles are counted by hash range, packed as numbers. Each task first settles
   those that repeat among its own documents, so a shingle that a third of all
   documents share is sent once per slice of text and not once per document.
3. Sets that are left are split into clusters. Two partners must share one of their
   rarest shingles, so linking the holders of each rare shingle to the first of
   them keeps partners together.
4. A tree of bitmaps finds the links in each cluster. A cluster too large for a task
   is cut into parts. Most of its sets turn out to be connected; those that are not
   are then compared with every part.

A document of fewer than five words has its whole sequence as its one shingle. One
without words, or null, is linked with nothing. Documents without an id take no part
and get no group. Repeated ids keep all their rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from commerce_lake.llm.components import components
from commerce_lake.llm.signature_tree import SignatureTree
from commerce_lake.llm.textops import SPACED, shingles, slices, word_hashes, words
from commerce_lake.session import materialize

WORDS, PERCENT = 5, 80
#: Shingles that one task holds while it looks for links in a cluster.
PART_SHINGLES = 2_000_000
#: Shingles that one task counts, about; more input makes more hash ranges.
RANGE_SHINGLES = 8_000_000
#: Places of a filter over document ids. Two ids may share one, so what passes is checked again.
PLACES = 1 << 25
#: Sets of each part's main group by which the parts of a cluster are connected.
BRIDGES = 50


def _sets(column: pa.Array, n: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    for row, data, offsets in slices(column):
        starts, ends, rows = words(data, offsets, SPACED)
        yield row, shingles(word_hashes(data, starts, ends), rows, n, len(offsets) - 1)


def _node(own: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(own.tobytes(), digest_size=8).digest(), "little", signed=True)


def _signed(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, sets in _sets(batch.column("text"), n):
                nodes, sizes = pa.array([_node(x) for x in sets], pa.int64()), pa.array([len(x) for x in sets], pa.int64())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, len(sets)), nodes, sizes], ["doc_id", "node", "n_shingles"])

    return run


def _packed(n: int, ranges: int):
    """The shingles of a slice by hash range: whose they are, how many each has, 32 bits of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, sets in _sets(batch.column("text"), n):
                nodes, first = np.unique([_node(x) for x in sets], return_index=True)
                sets = [sets[k] for k in first]
                every = np.concatenate([*sets, np.empty(0, np.uint64)])
                owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
                again = np.sort(every)
                again = np.unique(again[1:][again[1:] == again[:-1]])
                known = np.isin(every, again)
                settled = np.bincount(owner[known], minlength=len(sets))
                # Shingles that repeat here are sent once, for no node in particular.
                every, owner = np.concatenate([every[~known], again]), np.concatenate([owner[~known], np.full(len(again), len(sets))])
                place = ((every >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
                order = np.argsort(place * (len(sets) + 1) + owner, kind="stable")
                every, owner, place = every[order], owner[order], place[order]
                names, made = np.append(nodes, 0), []
                edges = np.searchsorted(place, np.arange(ranges + 1))
                for k in np.flatnonzero(np.diff(edges)).tolist():
                    own = slice(edges[k], edges[k + 1])
                    who, counts = np.unique(owner[own], return_counts=True)
                    hashes = ((every[own] * np.uint64(ranges)) & np.uint64(0xFFFFFFFFFFFFFFFF)) >> np.uint64(32)
                    made.append((k, names[who].astype(np.int64).tobytes(), counts.astype(np.int32).tobytes(), hashes.astype(np.uint32).tobytes()))
                if settled.any():
                    some = np.flatnonzero(settled)
                    made.append((int(nodes[0] % ranges), nodes[some].astype(np.int64).tobytes(), settled[some].astype(np.int32).tobytes(), None))
                if made:
                    yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*made), (pa.int32(), pa.binary(), pa.binary(), pa.binary()))], ["range", "nodes", "counts", "hashes"])

    return run


def _shared(ranges: int):
    """How many shingles of each node in this hash range occur more than once, packed by node."""

    def run(table: pa.Table) -> pa.Table:
        nodes, counts = _repeated(table)
        place = nodes.view(np.uint64) % np.uint64(ranges)
        order = np.argsort(place, kind="stable")
        edges = np.searchsorted(place[order], np.arange(ranges + 1))
        own = [order[a:b] for a, b in zip(edges[:-1], edges[1:])]
        return pa.table({"range": pa.array([k for k, x in enumerate(own) if len(x)], pa.int32()), "nodes": pa.array([nodes[x].tobytes() for x in own if len(x)], pa.binary()), "counts": pa.array([counts[x].tobytes() for x in own if len(x)], pa.binary())})

    return run


def _summed(table: pa.Table) -> pa.Table:
    nodes, counts = (np.concatenate([np.frombuffer(x, np.int64) for x in table.column(name).to_pylist()]) for name in ("nodes", "counts"))
    nodes, at = np.unique(nodes, return_inverse=True)
    return pa.table({"node": nodes, "shared": np.bincount(at, counts).astype(np.int64)})


def _repeated(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    columns = [table.column(x).to_pylist() for x in ("nodes", "counts", "hashes")]
    nodes, counts = (np.concatenate([np.frombuffer(x, kind) for x in column]) for column, kind in zip(columns, (np.int64, np.int32)))
    hashes = np.concatenate([*(np.frombuffer(x, np.uint32) for x in columns[2] if x is not None), np.empty(0, np.uint32)])
    again = np.sort(hashes)
    again = np.unique(again[1:][again[1:] == again[:-1]])
    sums = np.concatenate([[0], np.cumsum(np.isin(hashes, again))])
    packed = np.concatenate([np.full(len(a) // 8, b is not None) for a, b in zip(columns[0], columns[2])])
    ends = np.cumsum(np.where(packed, counts, 0))
    found = np.where(packed, sums[ends] - sums[ends - np.where(packed, counts, 0)], counts)
    keep = (found > 0) & (nodes != 0)
    return nodes[keep], found[keep].astype(np.int64)


def _full(n: int, wanted):
    """The whole sets of the documents whose place is wanted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = batch.column("place").to_numpy()
            batch = batch.filter(pa.array((wanted.value[place >> 3] >> (place & 7) & 1) > 0))
            for _, sets in _sets(batch.column("text"), n):
                values = np.concatenate(sets).view(np.int64)
                offsets = np.concatenate([[0], np.cumsum([len(x) for x in sets])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array([_node(x) for x in sets], pa.int64()), pa.ListArray.from_arrays(offsets, values)], ["node", "shingles"])

    return run


def _linked(percent: int):
    """Links between the sets of a group; sets with equal labels count as connected."""

    def run(table: pa.Table) -> pa.Table:
        nodes, labels = table.column("node").to_numpy(), table.column("label").to_numpy()
        column = table.column("shingles").combine_chunks()
        sets = np.split(column.flatten().to_numpy().view(np.uint64), np.cumsum(column.value_lengths().to_numpy())[:-1])
        sets = [np.sort(x) for x in sets]
        found = np.array(SignatureTree(sets, labels, percent).links(), np.int64).reshape(-1, 2)
        return pa.table({"a": nodes[found[:, 0]], "b": nodes[found[:, 1]]})

    return run


def _marked(ids: DataFrame) -> np.ndarray:
    """A bit for each place that one of the ids takes; the size doesn't depend on their number."""
    at = _place() + 1
    maps = ids.groupBy(F.bitmap_bucket_number(at).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits"))
    bits = np.zeros(PLACES // 8, np.uint8)
    for row in maps.collect():
        bits[(row.bucket - 1) * len(row.bits) : row.bucket * len(row.bits)] = np.frombuffer(row.bits, np.uint8)
    return bits


def _place():
    return F.pmod(F.xxhash64("doc_id"), F.lit(PLACES))


def _clusters(sets: DataFrame, percent: int) -> DataFrame:
    """(node, cluster): partners are always in one cluster; nodes that can't have any are left out."""
    pieces = sets.select("node", F.explode("shingles").alias("shingle"))
    counts = pieces.groupBy("shingle").agg(F.count("*").alias("holders")).filter("holders > 1")
    common = pieces.join(counts, "shingle").groupBy("node").agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("common"))
    size = F.size("shingles")
    # As many of the rarest may be missing in a partner; shingles of no other set come first.
    missing = size - F.floor((percent * size + 99) / 100)
    rare = common.join(sets.select("node", size.alias("size"), missing.alias("missing")), "node")
    count = F.greatest(F.lit(0), F.col("missing") + 1 - (F.col("size") - F.size("common"))).cast("int")
    rare = materialize(rare.select("node", F.explode(F.slice("common", 1, count)).alias("x")).select("node", "x.shingle"))
    first = rare.groupBy("shingle").agg(F.min("node").alias("b"), F.count("*").alias("holders")).filter("holders > 1")
    links = rare.join(first, "shingle").select(F.col("node").alias("a"), "b")
    return components(links).withColumnRenamed("component", "cluster")


def _relabelled(sets: DataFrame, links: DataFrame) -> DataFrame:
    found = components(links)
    return sets.drop("label").join(found, "node", "left").withColumn("label", F.coalesce("component", "node")).drop("component")


def _links(sets: DataFrame, percent: int, part_shingles: int) -> DataFrame:
    """Links that connect all sets (cluster, node, shingles) that chains of partners connect."""
    sizes = sets.select("cluster", "node", F.size("shingles").alias("size"))
    spread = sizes.groupBy("cluster").agg(F.ceil(F.sum("size") / part_shingles).cast("int").alias("parts"))
    crowded = not spread.filter("parts > 1").isEmpty()
    sets = sets.join(spread, "cluster").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")).withColumn("label", F.col("node"))
    find = lambda groups, *keys: groups.select(*keys, "node", "label", "shingles").groupBy(*keys).applyInArrow(_linked(percent), "a long, b long")
    links = materialize(find(sets, "cluster", "part"))
    if not crowded:
        return links

    # Some sets of each part's main group connect the parts.
    large = materialize(_relabelled(sets.filter("parts > 1"), links))
    main = large.groupBy("cluster", "part", "label").agg(F.count("*").alias("size"))
    main = main.groupBy("cluster", "part").agg(F.max_by("label", F.struct("size", "label")).alias("label"))
    turn = Window.partitionBy("cluster", "part").orderBy("node")
    bridges = large.join(main, ["cluster", "part", "label"]).withColumn("turn", F.row_number().over(turn)).filter(F.col("turn") <= BRIDGES)
    links = materialize(links.unionByName(find(bridges, "cluster", "turn")).unionByName(find(bridges.filter("turn <= 2"), "cluster")))

    # What isn't connected with most of its cluster is compared with all of it.
    large = materialize(_relabelled(large, links))
    main = large.groupBy("cluster", "label").agg(F.count("*").alias("size"))
    main = main.groupBy("cluster").agg(F.max_by("label", F.struct("size", "label")).alias("main"))
    apart = large.join(main, "cluster").filter("label <> main").drop("main")
    blocks = apart.groupBy("cluster").agg(F.ceil(F.sum(F.size("shingles")) / part_shingles).cast("int").alias("blocks"))
    every = large.join(blocks, "cluster").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    apart = apart.join(blocks, "cluster").withColumn("block", F.pmod(F.xxhash64("node", F.lit(1)), F.col("blocks")).cast("int"))
    apart = apart.withColumn("home", F.col("part")).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).filter("part <> home").drop("home")
    return materialize(links.unionByName(find(every.unionByName(apart), "cluster", "part", "block")))


def groups(docs: DataFrame, n: int = WORDS, percent: int = PERCENT, part_shingles: int = PART_SHINGLES, range_shingles: int = RANGE_SHINGLES) -> DataFrame:
    """Per document (doc_id, text): doc_id, n_shingles and component_id, the group's smallest id."""
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = materialize(docs.mapInArrow(_signed(n), f"doc_id {kind}, node long, n_shingles long"))
    total = signed.agg(F.sum("n_shingles")).first()[0] or 0
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // range_shingles))

    known = docs.filter("doc_id is not null")
    packed = known.select("text").mapInArrow(_packed(n, ranges), "range int, nodes binary, counts binary, hashes binary")
    shared = packed.groupBy("range").applyInArrow(_shared(ranges), "range int, nodes binary, counts binary")
    shared = shared.groupBy("range").applyInArrow(_summed, "node long, shared long")
    nodes = signed.filter("n_shingles > 0 and doc_id is not null").groupBy("node").agg(F.min("doc_id").alias("first"), F.first("n_shingles").alias("size"))
    nodes = materialize(nodes.join(shared, "node", "left"))

    left = nodes.filter(100 * F.col("shared") >= percent * F.col("size")).select("node", F.col("first").alias("doc_id"))
    wanted = spark.sparkContext.broadcast(_marked(left))
    sets = known.select("text", _place().alias("place")).mapInArrow(_full(n, wanted), "node long, shingles array<long>")
    sets = materialize(sets.join(left.select("node"), "node", "left_semi").dropDuplicates(["node"]))
    links = _links(materialize(sets.join(_clusters(sets, percent), "node")), percent, part_shingles)

    named = nodes.join(components(links), "node", "left").select("node", "first", F.coalesce("component", "node").alias("component"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    named = named.join(smallest, "component").select("node", "component_id")
    grouped = signed.join(named, "node", "left")
    own = F.when((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull(), F.col("component_id")).otherwise(F.col("doc_id"))
    return grouped.select("doc_id", "n_shingles", own.alias("component_id"))
