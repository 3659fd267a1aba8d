"""Groups of documents whose word shingles overlap, by a grouped prefix join.

Two documents are linked when the Jaccard similarity of their shingle sets reaches a
threshold. Such sets must share a shingle among their first few in any order common to all
documents (the prefix). The order puts rare shingles first, so passages that many documents
share are seldom in a prefix. Documents with the same prefix and set size form one group;
only groups that share a prefix shingle are compared, first by bounds on the overlap that
their prefixes allow, then member by member on the whole sets.

A family of near copies would still give a pair for each two members. So the search runs
twice. First each group is compared with one other only, the leader of the shingles it
shares, and its members with the smallest of them; the links found are joined to components.
Then only members of different components are compared, within each group and between
groups, with every bound and every pair. All links between components are
found, so the components are exact; links inside one need not be listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kassa.llm.components import components
from kassa.llm.hashing import mixed, shingle_hashes
from kassa.llm.texts import portions, released, stored

#: Shingles known by more than this many occurrences count as frequent, up to MOST_FREQUENT
#: of them; the table of frequent shingles is sent to every task (24 MB at most).
OFTEN = 8
MOST_FREQUENT = 2_000_000
#: Shingles that a task counts before it passes them on.
COUNTED_AT_ONCE = 8_000_000
#: Node ids that may be broadcast to select texts (32 MB); more are joined by shuffling.
MOST_SENT = 2_000_000


def frequent_shingles(docs: DataFrame, words: int) -> tuple[np.ndarray, np.ndarray]:
    """The most frequent shingles of all texts: their first 32 hash bits, sorted, and the
    binary logarithm of their counts.

    Every shingle is counted. Tasks send sorted hashes, cut into ranges and stored as
    differences, of which most bytes are zero; each range is then counted on its own.
    """
    spark = docs.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def packed(tokens: np.ndarray) -> Iterator[pa.RecordBatch]:
        tokens.sort()
        for k, part in enumerate(np.split(tokens, np.searchsorted(tokens, [(k << 32) // ranges for k in range(1, ranges)]))):
            if len(part):
                sent = np.diff(part, prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4).T.tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([k], pa.int32()), pa.array([sent], pa.binary())], names=["range", "tokens"])

    def count_here(batches):
        held, n = np.empty(COUNTED_AT_ONCE, np.uint32), 0
        for batch in batches:
            for part in portions(batch.column("text")):
                tokens = (shingle_hashes(part, words)[0] >> np.uint64(32)).astype(np.uint32)
                while len(tokens):
                    taken = tokens[: len(held) - n]
                    held[n : n + len(taken)] = taken
                    n, tokens = n + len(taken), tokens[len(taken) :]
                    if n == len(held):
                        yield from packed(held)
                        n = 0
        yield from packed(held[:n])
        del held
        released()

    def count_range(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(p, np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel() for p in table.column("tokens").to_pylist()]
        tokens = np.sort(np.concatenate([np.cumsum(p, dtype=np.uint32) for p in parts]))
        starts = np.flatnonzero(np.r_[True, tokens[1:] != tokens[:-1]])
        counts = np.diff(np.r_[starts, len(tokens)])
        often = counts > OFTEN
        return pa.table({"token": tokens[starts][often].astype(np.int64), "size": np.log2(counts[often]).astype(np.int32)})

    sent = docs.select("text").mapInArrow(count_here, "range int, tokens binary")
    counted = stored(sent.groupBy("range").applyInArrow(count_range, "token long, size int"))
    sizes = sorted((r["size"], r["count"]) for r in counted.groupBy("size").count().collect())
    while sum(n for _, n in sizes) > MOST_FREQUENT:
        sizes.pop(0)
    least = sizes[0][0] if sizes else 99
    found = counted.filter(F.col("size") >= least).orderBy("token").toPandas()
    return found["token"].to_numpy(np.uint32), found["size"].to_numpy(np.uint64)


class ShingleSets:
    """Turns texts into sorted sets of shingles: rare ones first, then by hash."""

    def __init__(self, spark: SparkSession, docs: DataFrame, words: int):
        self.words, self.frequent = words, spark.sparkContext.broadcast(frequent_shingles(docs, words))

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All sets, one after the other, and where each text's set begins (and the last ends)."""
        hashes, owner = shingle_hashes(texts, self.words)
        tokens, sizes = self.frequent.value
        keys = hashes >> np.uint64(8)
        if len(tokens):
            short = (hashes >> np.uint64(32)).astype(np.uint32)
            at = np.minimum(np.searchsorted(tokens, short), len(tokens) - 1)
            keys |= np.where(tokens[at] == short, sizes[at], np.uint64(0)) << np.uint64(56)
        order = np.lexsort((keys, owner))
        keys, owner = keys[order], owner[order]
        new = np.r_[True, (keys[1:] != keys[:-1]) | (owner[1:] != owner[:-1])] if len(keys) else np.zeros(0, bool)
        return keys[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def _identities(keys: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """One number for each set, equal for equal sets."""
    n = np.diff(edges)
    spread = np.r_[mixed(keys + np.uint64(1)), np.uint64(0)]
    return mixed(np.add.reduceat(spread, edges[:-1]) * (n > 0).astype(np.uint64) + n.astype(np.uint64))


def _needed(size, percent: int):
    """The least overlap of a set of this size with another that is similar enough."""
    return -(-size * percent // 100)


def sketches(docs: DataFrame, sets: ShingleSets, percent: int) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): a hash of the text, its set's size and identity
    (``node``), its prefix, and the identity of prefix and size (``grp``). The highest bits
    of ``grp`` tell how many rare shingles the set holds: the least of a family's groups is
    the one closest to what its members share."""

    def sketch(batches):
        for batch in batches:
            ids, done = [batch.column(c) for c in ("doc_id", "text_key")], 0
            for part in portions(batch.column("text")):
                keys, edges = sets(part)
                n = np.diff(edges)
                rare = np.add.reduceat(np.r_[keys < 2**56, False].astype(np.int64), edges[:-1]) * (n > 0)
                node = _identities(keys, edges)
                length = np.where(n > 0, n - _needed(n, percent) + 1, 0)
                first = np.repeat(edges[:-1] - np.r_[0, np.cumsum(length)[:-1]], length) + np.arange(length.sum())
                prefix, offsets = keys[first], np.r_[0, np.cumsum(length)]
                group = np.add.reduceat(np.r_[mixed(prefix + np.uint64(2)), np.uint64(0)], offsets[:-1]) * (n > 0).astype(np.uint64)
                share = (rare * 63 // np.maximum(n, 1)).astype(np.uint64)
                group = (mixed(group + n.astype(np.uint64)) >> np.uint64(7)) | (share << np.uint64(57))
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(prefix.view(np.int64)))
                end = done + len(part)
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(done, end - done) for c in ids), pa.array(n, pa.int64()), pa.array(node.view(np.int64)), pa.array(group.view(np.int64)), lists],
                    names=["doc_id", "text_key", "size", "node", "grp", "prefix"],
                )
                done = end
        released()

    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(sketch, "doc_id long, text_key long, size long, node long, grp long, prefix array<long>")


def linked(pairs: DataFrame, docs: DataFrame, sketched: DataFrame, sets: ShingleSets, percent: int) -> DataFrame:
    """The pairs of nodes (a, b) whose whole sets are similar enough.

    Only texts of nodes in ``pairs`` are read again, one for each node, and each set is sent
    only to the side of the pairs on which its node stands.
    """
    ends = F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("side")), F.struct(F.col("b").alias("node"), F.lit(2).alias("side")))
    nodes = pairs.select(F.explode(ends).alias("end")).groupBy("end.node").agg(F.bit_or("end.side").alias("sides"))
    wanted = sketched.join(nodes, "node").groupBy("node", "sides").agg(F.min("text_key").alias("text_key"))
    wanted = stored(wanted.select("text_key", "sides"))
    texts = docs.select("text", F.xxhash64("text").alias("text_key"))
    texts = texts.join(F.broadcast(wanted) if wanted.count() <= MOST_SENT else wanted, "text_key").dropDuplicates(["text_key"])

    def whole(batches):
        for batch in batches:
            for part in portions(batch.column("text")):
                found, edges = sets(part)
                lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(found.view(np.int64)))
                yield pa.RecordBatch.from_arrays([pa.array(_identities(found, edges).view(np.int64)), lists], names=["node", "set"])
        released()

    one, other = (texts.filter(F.col("sides").bitwiseAND(side) > 0).mapInArrow(whole, "node long, set array<long>") for side in (F.lit(1), F.lit(2)))
    both = pairs.join(one.toDF("a", "set_a"), "a").join(other.toDF("b", "set_b"), "b")
    shared = F.size(F.array_intersect("set_a", "set_b"))
    return both.filter(100 * shared >= percent * (F.size("set_a") + F.size("set_b") - shared)).select("a", "b")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): ``n_shingles``, the size of its set of shingles of
    ``words`` words, and ``component_id``, the smallest doc_id reachable over links of at
    least ``percent`` similarity.

    Words are what blanks separate, with A-Z lowered. A text with fewer words is one
    shingle. Null and blank texts have none, are linked with nothing and keep their own id.
    Equal texts are always linked, whatever their ids; a null id names no component unless
    all ids of it are null. Other columns of ``docs`` are ignored.
    """
    rows = grouped(docs, words, percent)
    least = rows.filter("size > 0").groupBy("component").agg(F.min("doc_id").alias("least"))
    rows = rows.join(least, "component", "left")
    label = F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("doc_id"))
    return rows.select("doc_id", F.col("size").alias("n_shingles"), label.alias("component_id"))


def grouped(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Per row of ``docs`` its doc_id, ``text_key`` (hash of the text), ``size`` (of its set of
    shingles) and ``component``, a number that tells components apart whatever their ids."""
    docs = docs.select("doc_id", "text")
    sets = ShingleSets(docs.sparkSession, docs, words)
    sketched = stored(sketches(docs, sets, percent))
    filled = sketched.filter("size > 0")

    postings = filled.select("grp", "size", F.posexplode("prefix").alias("pos", "token"))
    lists = postings.groupBy("token").agg(F.min("grp").alias("leader"), F.max("grp").alias("last")).filter("leader <> last")
    shared = stored(postings.join(lists.drop("last"), "token").distinct())

    members = stored(filled.select("grp", "node").distinct())
    first = members.groupBy("grp").agg(F.min("node").alias("b"))
    inside = members.join(first, "grp").select(F.col("node").alias("a"), "b").filter("a <> b")
    led = shared.filter("grp <> leader").groupBy("grp", "leader", "size").count()
    led = led.filter(F.col("count") * 300 >= F.col("size") * (100 - percent))
    led = led.groupBy("grp").agg(F.max_by("leader", F.struct("count", "leader")).alias("leader"))
    led = led.join(members.select("grp", F.col("node").alias("a")), "grp").join(first.withColumnRenamed("grp", "leader"), "leader")
    links = stored(linked(stored(inside.unionByName(led.select("a", "b"))), docs, sketched, sets, percent))

    across = _across(shared, members, filled, components(links), percent)
    links = links.unionByName(linked(across, docs, sketched, sets, percent))
    rows = sketched.select("doc_id", "text_key", "size", "node").join(components(links), "node", "left")
    return stored(rows.select("doc_id", "text_key", "size", F.coalesce("component", "node").alias("component")))


def _across(shared: DataFrame, members: DataFrame, sketched: DataFrame, joined: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes in different components that may be similar enough.

    For each shingle the component of its first group is set apart: its groups are not
    compared with each other. Groups are paired if their sizes and the places of the shingle
    allow the overlap that the threshold asks for. A pair is kept if the shingles that both
    prefixes hold, with all that follows the prefix that ends first, reach it too. A group
    with members of several components is paired with itself, whether or not other groups
    share its shingles. Then all pairs are expanded to their members.
    """
    members = members.join(joined, "node", "left").withColumn("component", F.coalesce("component", "node"))
    members = stored(members)
    units = members.select("grp", "component").distinct()
    rows = shared.join(units, "grp")
    chief = rows.groupBy("token").agg(F.min(F.when(F.col("grp") == F.col("leader"), F.col("component"))).alias("chief"),
                                      F.min("component").alias("lo"), F.max("component").alias("hi"))
    rows = stored(rows.join(chief.filter("lo <> hi").drop("lo", "hi"), "token"))
    sides = F.struct("component", "grp", "size", "pos")
    x = rows.filter("component <> chief").select("token", sides.alias("x"))
    y = rows.select("token", "chief", sides.alias("y"))
    apart = "x.grp <> y.grp AND x.component <> y.component AND (y.component = chief OR x.component < y.component)"
    sized = f"100 * x.size >= {percent} * y.size AND 100 * y.size >= {percent} * x.size"
    needed = f"ceil({percent} * (x.size + y.size) / {100 + percent})"
    placed = f"least(x.size - x.pos, y.size - y.pos) >= {needed}"
    pairs = x.join(y, "token").filter(f"{apart} AND {sized} AND {placed}")
    pairs = pairs.select(F.least("x.grp", "y.grp").alias("g"), F.greatest("x.grp", "y.grp").alias("h"), F.expr(needed).alias("needed")).distinct()
    prefixes = sketched.select("grp", "size", "prefix").join(pairs.select(F.explode(F.array("g", "h")).alias("grp")).distinct(), "grp", "left_semi")
    prefixes = prefixes.groupBy("grp").agg(F.first("size").alias("size"), F.first("prefix").alias("prefix"))
    pairs = pairs.join(prefixes.toDF("g", "size_g", "prefix_g"), "g").join(prefixes.toDF("h", "size_h", "prefix_h"), "h")
    ending = F.when(F.element_at("prefix_g", -1) <= F.element_at("prefix_h", -1), F.col("size_g")).otherwise(F.col("size_h"))
    most = F.size(F.array_intersect("prefix_g", "prefix_h")) + F.ceil(ending * percent / 100) - 1
    split = members.groupBy("grp").agg(F.min("component").alias("lo"), F.max("component").alias("hi")).filter("lo <> hi")
    pairs = pairs.filter(most >= F.col("needed")).select("g", "h").unionByName(split.select(F.col("grp").alias("g"), F.col("grp").alias("h")))
    one, other = (members.select(F.col("grp").alias(g), F.col("node").alias(n), F.col("component").alias(f"component_{n}")) for g, n in (("g", "a"), ("h", "b")))
    pairs = pairs.join(one, "g").join(other, "h").filter("component_a <> component_b AND (g <> h OR a < b)")
    return stored(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
