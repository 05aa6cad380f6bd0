"""Near-duplicate documents by a forest of sorted MinHash signatures and an exact join for the rest.

A document is the set of its word shingles.  Documents with equal sets are one
node from the start.  The MinHash signatures of the nodes are sorted in
several orders, each starting at another place of the signature, so that
similar documents share a long prefix in one of them and stand side by side.
Candidates come from those sorted orders in two ways:

* neighbours: each node with the few that follow it (in a crowd only the next),
  which share the longest prefixes with it;
* hubs: where many nodes share a prefix, the nodes that agree most with all of
  them are compared with each.  In a crowd of edited copies those are the least
  edited ones, to which the others are linked if they are linked at all.
  Regions are taken at growing prefix depths until few nodes are left.

Candidates are confirmed on their full shingle sets, first the most promising
ones of each node and then those that still lie between different groups.

The forest finds most links cheaply but can miss some, above all between pages
that share a template.  Links that are left between different groups come from
an exact join: when the shingles of all sets are put in one order, two similar
sets have one in common among the first few of each.  Rare shingles come first
in that order, so that few other sets have them.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cashbridge.llm.components import connected_components
from cashbridge.llm.repeats import find_repeats
from cashbridge.llm.storage import forget_table, frees_memory, kept_table, scratch_path, stored, stored_batches, text_slices

#: One byte of each of so many hash functions makes a signature.
HASHES = 128
TREES = 12
NEIGHBOURS = 6
#: The nodes most alike to a crowded region that are compared with all of it.
HUBS = 6
#: Prefix lengths, in bytes, at which crowded regions are looked at.
DEPTHS = (2, 3, 4, 6)
BLOCK_ROWS = 40_000
#: Shingles are counted by the first 24 bits of their hash.
BUCKETS, BUCKET_SHIFT = 1 << 24, np.uint64(40)
#: Words whose hashes a task keeps.
MOST_WORDS = 100_000
_rng = np.random.default_rng(11)
FACTORS = _rng.integers(1, 1 << 63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _rng.integers(0, 1 << 63, HASHES, np.uint64)


class _WordHashes(dict):
    """Hashes of the latest words.  Hashing a word again costs little, so few are kept."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= MOST_WORDS:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: str | None, size: int, word_hashes: dict) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct ``size``-word shingles.

    ``A-Z`` are folded and words end at ASCII white space.  Fewer words than
    ``size`` are one shingle together; no words give an empty set.
    """
    # bytes.lower and bytes.split know ASCII only.
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(word_hashes.__getitem__, words), np.uint64, len(words))
    n = max(1, len(words) - size + 1)
    mixed = np.full(n, len(words) if len(words) < size else size, np.uint64)
    for k in range(min(size, len(words))):
        mixed = (mixed ^ hashes[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def signature(shingles: np.ndarray) -> bytes:
    least = np.empty(HASHES, np.uint64)
    # In parts, so that a very long text needs no large table.
    for at in range(0, len(shingles), 4096):
        values = (shingles[at:at + 4096, None] * FACTORS + OFFSETS).min(axis=0)
        least = values if at == 0 else np.minimum(least, values)
    # The low bits of the winning value are mixed again: its high bits are always small.
    return ((least * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(56)).astype(np.uint8).tobytes()


def _count_shingles(docs: DataFrame, size: int) -> str:
    """Count the shingles of all documents in ``BUCKETS`` buckets by their hash; returns where the counts are stored.

    They only decide the order of shingles.  Every order gives the same links, a good one sooner.
    """
    @frees_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_hashes, counts = _WordHashes(), np.zeros(BUCKETS, np.uint32)
        for part in text_slices(batches):
            for text in part.column("text").to_pylist():
                np.add.at(counts, shingle_set(text, size, word_hashes) >> BUCKET_SHIFT, 1)
        segments = counts.reshape(-1, 1 << 16)
        used = np.flatnonzero(segments.any(axis=1))
        yield pa.record_batch({"segment": used, "counts": pa.array([zlib.compress(segments[s].tobytes(), 1) for s in used], pa.binary())})

    def add_up(parts: pa.Table) -> pa.Table:
        total = np.zeros(1 << 16, np.uint64)
        for counts in parts.column("counts"):
            total += np.frombuffer(zlib.decompress(counts.as_py()), np.uint32)
        # Counts beyond this are all very common.
        total = np.minimum(total, 65535).astype(np.uint16)
        return pa.table({"segment": parts.column("segment")[:1], "counts": pa.array([total.tobytes()], pa.binary())})

    path = scratch_path(docs.sparkSession, "shingle-counts")
    (docs.select("text").mapInArrow(count, "segment long, counts binary").groupBy("segment")
     .applyInArrow(add_up, "segment long, counts binary").write.parquet(path))
    return path


def _load_counts(path: str) -> np.ndarray:
    counts = np.zeros((BUCKETS >> 16, 1 << 16), np.uint16)
    for batch in stored_batches(path):
        for segment, values in zip(batch.column("segment").to_pylist(), batch.column("counts").to_pylist()):
            counts[segment] = np.frombuffer(values, np.uint16)
    return counts.ravel()


def rarest(shingles: np.ndarray, percent: int, counts: np.ndarray) -> np.ndarray:
    """The first shingles in the order from rare to common: a set that is similar to this one has one of them."""
    n = len(shingles) + (-percent * len(shingles) // 100) + 1
    return shingles[np.argsort(counts[shingles >> BUCKET_SHIFT], kind="stable")[:n]]


def _signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    counts_path = _count_shingles(docs, size)

    @frees_memory
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_hashes, counts = _WordHashes(), kept_table(counts_path, lambda: _load_counts(counts_path))
        for part in text_slices(batches):
            sets = [shingle_set(text, size, word_hashes) for text in part.column("text").to_pylist()]
            yield pa.record_batch({
                "doc_id": part.column("doc_id"), "n_shingles": np.array([len(s) for s in sets], np.int64),
                "set_key": pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                "signature": pa.array([signature(s) if len(s) else None for s in sets], pa.binary()),
                "rarest": pa.array([rarest(s, percent, counts).view(np.int64) for s in sets], pa.list_(pa.int64())),
            })

    return docs.mapInArrow(sign, "doc_id long, n_shingles long, set_key binary, signature binary, rarest array<long>")


def _agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a == b).sum(axis=-1, dtype=np.int32)


def _hub_links(keys: np.ndarray, members: np.ndarray, floor: int, sure: int) -> Iterator[tuple[int, np.ndarray]]:
    """(hub, its candidates) of one crowded region; further hubs serve those that the first ones leave."""
    while len(members) > NEIGHBOURS:
        own = keys[members]
        # In parts, since the numbers of the places take eight times the memory of the keys.
        values = sum(np.bincount((own[at:at + 4096] + np.arange(HASHES) * 256).ravel(), minlength=HASHES * 256)
                     for at in range(0, len(own), 4096)).reshape(HASHES, 256)
        typical = np.argsort(-_agreement(own, values.argmax(axis=1).astype(np.uint8)), kind="stable")[:HUBS]
        served = np.zeros(len(members), bool)
        served[typical] = True
        for hub in members[typical]:
            agreement = _agreement(own, keys[hub])
            yield hub, members[(agreement >= floor) & (members != hub)]
            served |= agreement >= sure
        # Groups that are small within this region are found deeper down.
        if served.sum() < max(2 * HUBS, len(members) // 50):
            return
        members = members[~served]


def _candidates(forest: DataFrame, floor: int, sure: int) -> DataFrame:
    """Candidate pairs ``a`` < ``b`` with the number of equal signature places.

    A region cut by the end of a block is seen in pieces.  Its hubs come back
    with a null ``b`` and their place in the forest, to meet those of other pieces.
    """
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("agreement", pa.int32()),
                        ("tree", pa.int32()), ("prefix", pa.binary()), ("hub_key", pa.binary())])

    def search(trees: np.ndarray, ids: np.ndarray, keys: np.ndarray) -> pa.RecordBatch:
        left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        hubs, crowded = [], np.zeros(len(ids), bool)
        for depth in DEPTHS:
            new = np.ones(len(ids), bool)
            new[1:] = (trees[1:] != trees[:-1]) | (keys[1:, :depth] != keys[:-1, :depth]).any(axis=1)
            edges = np.append(np.flatnonzero(new), len(ids))
            for r in np.flatnonzero(np.diff(edges) > NEIGHBOURS):
                start, end = edges[r], edges[r + 1]
                for hub, others in _hub_links(keys, np.arange(start, end), floor, sure):
                    crowded[others] = True
                    left.append(np.full(len(others), hub))
                    right.append(others)
                    if depth == DEPTHS[0] and (start == 0 or end == len(ids)) and len(others):
                        hubs.append(hub)
        for k in range(1, min(NEIGHBOURS, len(ids) - 1) + 1):
            # A node that hubs serve needs no more than the next one.
            at = np.flatnonzero((trees[:-k] == trees[k:]) & ((k == 1) | ~(crowded[:-k] & crowded[k:])))
            at = at[_agreement(keys[at], keys[at + k]) >= floor]
            left.append(at)
            right.append(at + k)
        left, right = np.concatenate(left), np.concatenate(right)
        a, b = np.minimum(ids[left], ids[right]), np.maximum(ids[left], ids[right])
        pairs, first = np.unique(np.stack([a, b], axis=1), axis=0, return_index=True)
        agreement = np.concatenate([_agreement(keys[left[i:i + 65536]], keys[right[i:i + 65536]])
                                    for i in range(0, len(left) + 1, 65536)])
        n, none = len(pairs), [None] * len(pairs)
        return pa.record_batch([
            pa.array(np.concatenate([pairs[:, 0], ids[hubs]]) if hubs else pairs[:, 0], pa.int64()),
            pa.array(pairs[:, 1].tolist() + [None] * len(hubs), pa.int64()),
            pa.array(agreement[first].tolist() + [None] * len(hubs), pa.int32()),
            pa.array(none + [int(trees[h]) for h in hubs], pa.int32()),
            pa.array(none + [keys[h, :DEPTHS[0]].tobytes() for h in hubs], pa.binary()),
            pa.array(none + [keys[h].tobytes() for h in hubs], pa.binary()),
        ], schema=schema)

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        arrays = lambda b: (b.column("tree").to_numpy(), b.column("doc_id").to_numpy(),
                            np.frombuffer(b"".join(b.column("key").to_pylist()), np.uint8).reshape(-1, HASHES))
        for batch in batches:
            held.append(arrays(batch))
            rows += batch.num_rows
            if rows >= BLOCK_ROWS:
                block = tuple(map(np.concatenate, zip(*held)))
                yield search(*block)
                # The last rows stay to meet their neighbours in the next block.
                held, rows = [tuple(x[-NEIGHBOURS:] for x in block)], 0
        if rows:
            yield search(*map(np.concatenate, zip(*held)))

    ordered = forest.repartitionByRange("tree", "key", "doc_id").sortWithinPartitions("tree", "key", "doc_id")
    return ordered.mapInArrow(
        run, "a long, b long, agreement int, tree int, prefix binary, hub_key binary")


def _meet_hubs(hubs: DataFrame, floor: int) -> DataFrame:
    """Pairs of hubs that tie the pieces of a region together.

    Within its piece each hub has met all nodes, so only hubs still have to
    meet: each with a fixed number of others from its region, however many
    pieces the region was cut into.
    """
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, other = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(-1, HASHES)
                          for c in ("hub_key", "leader_key"))
            ids, leaders, agreement = batch.column("hub").to_numpy(), batch.column("leader").to_numpy(), _agreement(own, other)
            near = (agreement >= floor) & (ids != leaders)
            yield pa.record_batch({"a": np.minimum(ids, leaders)[near], "b": np.maximum(ids, leaders)[near],
                                   "agreement": agreement[near]})

    any_first = Window.partitionBy("tree", "prefix").orderBy(F.xxhash64("hub"), "hub")
    leaders = (hubs.withColumn("place", F.row_number().over(any_first)).where(F.col("place") <= HUBS)
               .select("tree", "prefix", F.col("hub").alias("leader"), F.col("hub_key").alias("leader_key")))
    return (hubs.join(leaders, ["tree", "prefix"]).select("hub", "hub_key", "leader", "leader_key")
            .mapInArrow(compare, "a long, b long, agreement int"))


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` whose full sets have a Jaccard similarity of ``percent`` or more."""
    @frees_memory
    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "set_a"):
            near = []
            for x, y in zip(batch.column("set_a").to_pylist(), batch.column("set_b").to_pylist()):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                near.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    joined = (pairs.select("a", "b").join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("set_b")), "b")
              .join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("set_a")), "a"))
    return joined.select("a", "b", "set_a", "set_b").mapInArrow(confirm, "a long, b long")


def _shingles_of(docs: DataFrame, ids: DataFrame, size: int, broadcast_ids: int) -> DataFrame:
    @frees_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Counts and repeats have served by now.
        forget_table()
        word_hashes = _WordHashes()
        for part in text_slices(batches):
            sets = [shingle_set(t, size, word_hashes).tobytes() for t in part.column("text").to_pylist()]
            yield pa.record_batch({"doc_id": part.column("doc_id"), "shingles": pa.array(sets, pa.binary())})

    # Texts stay where they are read unless the ids are too many to send to every task.
    ids = F.broadcast(ids) if ids.count() <= broadcast_ids else ids
    return docs.join(ids, "doc_id", "left_semi").mapInArrow(cut, "doc_id long, shingles binary")


def _repeated_places(rare: DataFrame) -> DataFrame:
    """The ``rarest`` shingles of all sets with their places, without those that only one set has."""
    flat = lambda batch: batch.column("rarest").flatten().to_numpy().view(np.uint64)
    size = rare.agg(F.sum(F.size("rarest").cast("long"))).first()[0] or 0
    repeats = find_repeats(rare, flat, size)

    @frees_memory
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.list_value_length(batch.column("rarest")).to_numpy()
            kept = np.flatnonzero(repeats.may_repeat(flat(batch)))
            of_set = np.repeat(np.arange(len(sizes)), sizes)[kept]
            at = kept - (np.cumsum(sizes) - sizes)[of_set]
            yield pa.record_batch({"doc_id": batch.column("doc_id").take(pa.array(of_set)), "n": batch.column("n_shingles").take(pa.array(of_set)),
                                   "at": at, "shingle": flat(batch)[kept].view(np.int64)})

    return rare.mapInArrow(keep, "doc_id long, n long, at long, shingle long")


def _pairs_between_groups(rare: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets in different groups that can still be similar: ``a`` < ``b``.

    Behind the first shingle that two sets share, both need room for all that
    they have to share.  The smaller set has that room only near its start.
    """
    group = groups.select(F.col("node").alias("doc_id"), "component")
    places = stored(_repeated_places(rare).join(group, "doc_id", "left").select(
        "doc_id", F.coalesce("component", "doc_id").alias("group"), "shingle", "n", (F.col("n") - F.col("at")).alias("room")), "repeated-shingles")
    near_start = F.col("room") * (100 + percent) >= 2 * percent * F.col("n")
    # Most shingles are in one group only and go no further.
    between = stored(places.groupBy("shingle").agg(F.min("group").alias("least"), F.max("group").alias("greatest"),
                                                   F.max(near_start).alias("near_start"))
                     .where("least <> greatest AND near_start").select("shingle"), "shingles-between-groups")
    shared = stored(places.join(between, "shingle", "left_semi"), "shared-shingles")
    small, large = shared.where(near_start).alias("s"), shared.alias("l")
    enough = F.least("s.room", "l.room") * (100 + percent) >= percent * (F.col("s.n") + F.col("l.n"))
    return (small.join(large, (F.col("s.shingle") == F.col("l.shingle")) & (F.col("s.group") != F.col("l.group"))
                       & (F.col("s.n") <= F.col("l.n")) & enough)
            .select(F.least("s.doc_id", "l.doc_id").alias("a"), F.greatest("s.doc_id", "l.doc_id").alias("b")).distinct())


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                          broadcast_ids: int = 2_000_000) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of ``percent`` or more of their shingle sets.

    ``docs`` has ``doc_id`` and ``text``; other columns are not read.  Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (the least id that links lead
    to) and ``kept`` (whether that is the document itself), one row per row.
    Null texts and texts without words have no shingles and are linked with
    nothing.  Rows that repeat an id count as one document and are linked by
    any of their texts; rows without an id form no groups and are kept.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = stored(_signatures(docs, shingle_words, percent), "signatures")
    nodes = stored(signed.where("set_key IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_key")
                   .agg(F.min(F.struct("doc_id", "signature", "n_shingles")).alias("least"), F.count("*").alias("rows"))
                   .select("set_key", "least.*", "rows"), "distinct-sets")
    # Unequal places of a signature still agree once in 256 times.  The floor lies three and a half
    # standard deviations under what a pair at the threshold has on average.
    share = percent / 100
    sure = HASHES * (share + (1 - share) / 256)
    floor = int(sure - 3.5 * (HASHES * share * (1 - share)) ** 0.5)
    turns = F.array(*(F.struct(F.lit(t).alias("tree"), F.concat(
        F.substring("signature", t * HASHES // TREES + 1, HASHES), F.substring("signature", 1, t * HASHES // TREES)
    ).alias("key")) for t in range(TREES)))
    forest = nodes.select("doc_id", F.explode(turns).alias("t")).select("doc_id", "t.tree", "t.key")
    found = stored(_candidates(forest, floor, int(sure)), "candidates")
    hubs = stored(found.where("b IS NULL").select(F.col("a").alias("hub"), "tree", "prefix", "hub_key").distinct(), "hubs")
    pairs = stored(found.where("b IS NOT NULL").select("a", "b", "agreement")
                   .unionByName(_meet_hubs(hubs, floor)).where("a <> b")
                   .groupBy("a", "b").agg(F.max("agreement").alias("agreement")), "candidate-pairs")
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidate-ids")
    sets = stored(_shingles_of(docs, ids, shingle_words, broadcast_ids), "candidate-sets")

    # First the three best partners of every node; most groups are complete then.
    ends = pairs.select("a", "b", "agreement", F.explode(F.array("a", "b")).alias("node"))
    best = Window.partitionBy("node").orderBy(F.desc("agreement"), "a", "b")
    first = stored(ends.withColumn("place", F.row_number().over(best)).where("place <= 3").select("a", "b").distinct(),
                   "best-pairs")
    links = stored(_confirmed(first, sets, percent), "links")
    groups = stored(connected_components(links), "groups")
    side = lambda end: groups.select(F.col("node").alias(end), F.col("component").alias(f"group_{end}"))
    open_pairs = (pairs.join(first, ["a", "b"], "left_anti").join(side("a"), "a", "left").join(side("b"), "b", "left")
                  .where("group_a IS NULL OR group_b IS NULL OR group_a <> group_b").select("a", "b"))
    more = stored(_confirmed(stored(open_pairs, "open-pairs"), sets, percent), "more-links")
    groups = stored(connected_components(links.unionByName(more)), "forest-groups")

    # Then every link between groups that the forest did not propose.
    rare = stored(signed.select("doc_id", "set_key", "n_shingles", "rarest").join(nodes.select("doc_id", "set_key"), ["doc_id", "set_key"], "left_semi")
                  .select("doc_id", "n_shingles", "rarest"), "rare-shingles")
    missed = stored(_pairs_between_groups(rare, groups, percent), "pairs-between-groups")
    ids = stored(missed.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "ids-between-groups")
    sets = stored(_shingles_of(docs, ids, shingle_words, broadcast_ids), "sets-between-groups")
    joining = stored(_confirmed(missed, sets, percent), "links-between-groups")
    if not joining.isEmpty():
        groups = connected_components(groups.select(F.col("component").alias("a"), F.col("node").alias("b")).unionByName(joining))

    grouped = stored(nodes.join(groups, nodes["doc_id"] == groups["node"], "left")
                     .where("rows > 1 OR component IS NOT NULL")
                     .select("set_key", F.coalesce("component", "doc_id").alias("component")), "groups-by-set")
    return signed.join(grouped, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"),
        F.coalesce(F.col("component") == F.col("doc_id"), F.lit(True)).alias("kept"))
