"""Join documents whose sets of five-word runs overlap by a Jaccard similarity of 0.8 or more.

Documents with the same set form one node. Nodes that agree in a band of
MinHash values are candidates. Their candidate groups are compared in blocks,
so that a very large group spreads over many tasks, and no list of pairs
leaves a task. Within a block MinHash values are compared a few at a time: a
pair is dropped once the posterior probability that it reaches the threshold
falls below a tolerance. All others are verified on their full sets.

A pair at the threshold is missed by the bands with a probability of 3e-6, and
dropped early with one near the tolerance of 1e-6 a step.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crimpstat.llm.common import lookup, read_table, row_key, saved, without
from crimpstat.llm.components import connected

RUN = 5
BANDS, PER_BAND = 42, 6
THRESHOLD = 0.8
TOLERANCE = 1e-6
STEP = 21
BLOCK = 1000
KEPT_WORDS = 100_000
SETS = "doc_id long, row_key long, node long, bands array<long>"


class RunSets:
    """Hashed sets of word runs and their MinHash values."""

    def __init__(self):
        draw = np.random.default_rng(11)
        self.words: dict[str, int] = {}
        self.factors = draw.integers(1, 1 << 63, RUN, np.uint64) * np.uint64(2) + np.uint64(1)
        self.turn = draw.integers(0, 1 << 31, BANDS * PER_BAND, np.uint32) * np.uint32(2) + np.uint32(1)
        self.shift = draw.integers(0, 1 << 32, BANDS * PER_BAND, np.uint32)
        self.band = draw.integers(1, 1 << 63, PER_BAND, np.uint64) * np.uint64(2) + np.uint64(1)

    def runs(self, text: str | None) -> np.ndarray:
        """Sorted distinct hashes of runs of five lower-case words; a shorter text is one run."""
        import xxhash

        words = (text or "").lower().split()
        if not words:
            return np.empty(0, np.uint64)
        if len(self.words) > KEPT_WORDS:
            self.words.clear()
        for w in set(words).difference(self.words):
            self.words[w] = xxhash.xxh64_intdigest(w)
        hashes = np.fromiter(map(self.words.__getitem__, words), np.uint64, len(words))
        n = max(1, len(words) - RUN + 1)
        mixed = np.zeros(n, np.uint64)
        for k in range(min(RUN, len(words))):
            own = hashes[k:k + n]
            mixed = (mixed ^ own ^ own >> np.uint64(29)) * self.factors[k]
        return np.unique(mixed)

    def signature(self, runs: np.ndarray) -> np.ndarray:
        least = np.full(len(self.turn), 0xFFFFFFFF, np.uint32)
        short = (runs >> np.uint64(32)).astype(np.uint32)
        for at in range(0, len(short), 512):
            np.minimum(least, (short[at:at + 512, None] * self.turn + self.shift).min(axis=0), out=least)
        return least

    def bands(self, signature: np.ndarray) -> np.ndarray:
        rows = signature.reshape(BANDS, PER_BAND).astype(np.uint64)
        keys = np.arange(BANDS, dtype=np.uint64)
        for k in range(PER_BAND):
            keys = (keys ^ rows[:, k]) * self.band[k]
            keys ^= keys >> np.uint64(31)
        return keys.view(np.int64)


def least_matches(threshold: float, tolerance: float) -> dict[int, int]:
    """After n compared values, the fewest matches that keep a pair.

    With a uniform prior, the chance that the similarity reaches the threshold
    after m matches of n is that of at most m successes in n + 1 trials.
    """
    out = {}
    for n in range(STEP, BANDS * PER_BAND + 1, STEP):
        chance = 0.0
        for m in range(n + 1):
            chance += math.comb(n + 1, m) * threshold ** m * (1 - threshold) ** (n + 1 - m)
            if chance >= tolerance:
                break
        out[n] = m
    return out


def similar_pairs(runs: list[np.ndarray], signatures: np.ndarray, left: np.ndarray, right: np.ndarray,
                  threshold: float, needed: dict[int, int]) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of ``left`` and ``right`` rows whose sets reach the threshold."""
    sizes = np.array([len(r) for r in runs])
    a, b = np.nonzero((np.minimum.outer(sizes[left], sizes[right]) >= threshold * np.maximum.outer(sizes[left], sizes[right]))
                      & (left[:, None] < right[None, :] if left is right else True))
    a, b = left[a], right[b]
    matches = np.zeros(len(a), np.int32)
    for n, least in needed.items():
        own = slice(n - STEP, n)
        for at in range(0, len(a), 100_000):
            part = slice(at, at + 100_000)
            matches[part] += (signatures[a[part], own] == signatures[b[part], own]).sum(axis=1, dtype=np.int32)
        keep = matches >= least
        a, b, matches = a[keep], b[keep], matches[keep]
    if not len(a):
        return a, b
    # Shared runs of many pairs at once: rows by runs, in slices of the runs that several rows hold.
    used = np.unique(np.concatenate([a, b]))
    values, counts = np.unique(np.concatenate([runs[i] for i in used]), return_counts=True)
    values = values[counts > 1]
    if len(a) * 400 < len(used) ** 2 * len(values) / 5000:
        shared = np.array([len(np.intersect1d(runs[i], runs[j], assume_unique=True)) for i, j in zip(a, b)])
    else:
        place = np.zeros(len(runs), np.int64)
        place[used] = np.arange(len(used))
        total = np.zeros((len(used), len(used)), np.float32)
        for at in range(0, len(values), 4096):
            own = values[at:at + 4096]
            held = np.vstack([np.isin(own, runs[i], assume_unique=True) for i in used]).astype(np.float32)
            total += held @ held.T
        shared = total[place[a], place[b]].astype(np.int64)
    reached = shared >= threshold * (sizes[a] + sizes[b] - shared) - 1e-9
    return a[reached], b[reached]


def group_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The least row that each of n rows is linked to, over any number of links."""
    roots = np.arange(n)
    while True:
        before = roots.copy()
        np.minimum.at(roots, a, roots[b])
        np.minimum.at(roots, b, roots[a])
        roots = roots[roots]
        if (roots == before).all():
            return roots


def run_sets(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    def build(batches):
        # Texts are read from Arrow one at a time, which keeps the worker small.
        sets = RunSets()
        for batch in batches:
            nodes, bands = [], []
            for value in batch["text"]:
                runs = sets.runs(value.as_py())
                nodes.append(node_of(runs) if len(runs) else None)
                bands.append(sets.bands(sets.signature(runs)) if len(runs) else None)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row_key"], pa.array(nodes, pa.int64()),
                                              pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "row_key", "node", "bands"])

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), row_key(doc_id, text).alias("row_key"),
                       F.col(text).alias("text")).mapInArrow(build, SETS)


def node_of(runs: np.ndarray) -> int:
    import xxhash

    return xxhash.xxh64_intdigest(runs.tobytes()) - (1 << 63)


def compare_groups(members: DataFrame, threshold: float) -> DataFrame:
    """Links inside candidate groups, as (node, linked, root) per node and block pair.

    ``members`` holds (node, text, copies, group, size). Groups are cut into
    blocks of about 1000 nodes, and every pair of blocks is compared once.
    """
    needed = least_matches(threshold, TOLERANCE)

    def measure(batches):
        sets = RunSets()
        for batch in batches:
            runs = [sets.runs(t) for t in batch["text"]]
            yield pd.DataFrame({"node": batch["node"], "copies": batch["copies"], "group": batch["group"], "size": batch["size"],
                                "runs": [r.tobytes() for r in runs], "signature": [sets.signature(r).tobytes() for r in runs]})

    def links(rows: pd.DataFrame) -> pd.DataFrame:
        runs = [np.frombuffer(r, np.uint64) for r in rows["runs"]]
        signatures = np.vstack([np.frombuffer(s, np.uint32) for s in rows["signature"]])
        first, second, block = rows["first"].iloc[0], rows["second"].iloc[0], rows["block"].to_numpy()
        left = np.flatnonzero(block == first)
        right = left if first == second else np.flatnonzero(block == second)
        a, b = similar_pairs(runs, signatures, left, right, threshold, needed)
        copies, linked = rows["copies"].to_numpy(), np.zeros(len(rows), np.int64)
        np.add.at(linked, a, copies[b])
        np.add.at(linked, b, copies[a])
        nodes, found = rows["node"].to_numpy(), linked > 0
        return pd.DataFrame({"node": nodes[found], "linked": linked[found], "root": nodes[group_roots(len(rows), a, b)][found]})

    def compare(batches):
        key, held = None, []
        for batch in batches:
            for own, rows in batch.groupby(["group", "first", "second"], sort=False):
                if own != key and held:
                    yield links(pd.concat(held))
                    held = []
                key = own
                held.append(rows)
        if held:
            yield links(pd.concat(held))

    measured = members.mapInPandas(measure, "node long, copies long, group long, size long, runs binary, signature binary")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    placed = measured.withColumn("block", F.pmod(F.xxhash64("node"), blocks).cast("int"))
    paired = placed.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1))).select(
        "node", "copies", "group", "runs", "signature", "block", F.least("block", "other").alias("first"),
        F.greatest("block", "other").alias("second"))
    keys = ["group", "first", "second"]
    return paired.repartition(*keys).sortWithinPartitions(*keys).mapInPandas(compare, "node long, linked long, root long")


def join_similar(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """One row per document: doc_id, class_id, n_links, copies, row_key and leads.

    ``class_id`` is the least id among all documents that links connect,
    ``n_links`` how many other documents are this similar to this one, and
    ``copies`` how many of those hold the same runs. ``leads`` marks the row of
    each class that stands for it, the one with the least id.

    Texts of fewer than five words are one run. Null texts and texts without
    words are linked to nothing. Repeated rows are copies. An empty table gives
    no rows.
    """
    sets = saved(run_sets(docs, doc_id, text), "run-sets")
    nodes = (sets.where(F.col("node").isNotNull()).groupBy("node")
             .agg(F.count("*").alias("copies"), F.min("doc_id").alias("first_id"), F.min(F.struct(
                 F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key", "bands")).alias("one")))
    nodes = saved(nodes.select("node", "copies", "first_id", "one.row_key", "one.bands"), "run-nodes")
    banded = nodes.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n"), F.min("node").alias("least")).where("n > 1")
    groups = connected(banded.join(shared, "band").select(F.col("node").alias("u"), F.col("least").alias("v")))
    groups = saved(groups.withColumnRenamed("root", "group"), "candidate-groups")
    sizes = groups.groupBy("group").agg(F.count("*").alias("size"))
    chosen = saved(groups.join(sizes, "group").join(nodes.select("node", "copies", "row_key"), "node"), "candidates")
    texts = docs.select(row_key(doc_id, text).alias("row_key"), F.col(text).alias("text"))
    members = texts.join(lookup(chosen), "row_key").dropDuplicates(["node"])
    found = saved(compare_groups(members, threshold), "links")
    roots = connected(found.select(F.col("node").alias("u"), F.col("root").alias("v")))
    linked = found.groupBy("node").agg(F.sum("linked").alias("linked"))
    known = nodes.select("node", "copies", "first_id", "row_key").join(linked, "node", "left").join(roots, "node", "left")
    known = saved(known.withColumn("root", F.coalesce("root", "node")), "linked-nodes")
    classes = known.groupBy("root").agg(F.min("first_id").alias("class_id"), F.min(F.struct(
        F.col("first_id").isNull().alias("unnamed"), "first_id", "row_key")).alias("lead"))
    per_node = known.join(classes, "root").select(
        "node", "class_id", (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        (F.col("copies") - 1).alias("copies"), F.col("lead.row_key").alias("lead"))
    return sets.select("doc_id", "node", "row_key").join(per_node, "node", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("copies", F.lit(0)).alias("copies"), "row_key",
        F.coalesce(F.col("row_key") == F.col("lead"), F.lit(True)).alias("leads"))


def one_of_each(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` with one row of each class of near duplicates; of equal rows one stays."""
    rows = saved(join_similar(docs, doc_id, text, threshold).select("row_key", "leads", "copies"), "near-duplicates")
    kept = without(docs, rows.where("not leads").select("row_key"), doc_id, text).withColumn("_key", row_key(doc_id, text))
    again = saved(rows.where("leads and copies > 0").groupBy("row_key").agg(F.count("*").alias("n")).where("n > 1")
                  .select(F.col("row_key").alias("_again")), "repeated-rows")
    repeats = F.col("_key") == F.col("_again")
    return (kept.join(lookup(again), repeats, "left_anti").unionByName(
        kept.join(lookup(again), repeats, "left_semi").dropDuplicates(["_key"])).drop("_key"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return join_similar(read_table(spark, data_dir, "documents")).drop("row_key", "leads")
