"""Near-duplicate documents by a chosen-path set similarity join.

A document is its set of distinct word shingles. Independent random trees
branch the documents: each level of a tree has a minwise hash function of its
own, and a document goes to the child named by its smallest token under that
function, so similar sets stay together with probability equal to their
similarity at every step (after Christiani, Pagh and Sivertsen, "Scalable and
robust set similarity join", 2018). A node of at most ``small`` documents is
compared exhaustively on the full sets. A node that is still larger at the last level holds
mostly copies of one another: its documents are compared in blocks that share
two pivot documents, and those still not connected to the rest are compared with
all other blocks, so no link of a large group is lost and no group is gathered in one task.

The first level takes two tokens, each later one another. A tree therefore keeps a pair of similarity s
together on all levels with probability s^4. The lower the threshold, the more trees are grown, so that a
pair at the threshold is missed by all of them with a probability of at most ``MISS``. Every reported link is
confirmed on whole sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import map_batches, settle
from shoplens.llm.words import blocks, mix, sequence_hashes, word_hashes
from shoplens.operators.graph import connected_components

LEVELS, MISS = 3, 1e-4


def tree_count(percent: int) -> int:
    """How many trees miss a pair at the threshold with a probability of at most ``MISS``."""
    apart = 1 - (percent / 100) ** (LEVELS + 1)
    return math.ceil(math.log(MISS) / math.log(apart)) if apart > 0 else 1


def token_seeds(trees: int) -> np.ndarray:
    """Odd multipliers of the minwise hash functions: a row of its own for each tree, so that trees are independent."""
    drawn = np.random.default_rng(17).integers(1, 1 << 62, (trees, LEVELS + 1), dtype=np.uint64)
    return drawn * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, A-Z lower-cased.

    A text of fewer than ``size`` words has its whole word sequence as its one
    shingle; a text without words, or null, has none.
    """
    for block in blocks(texts, lower=True):
        hashes = word_hashes(block)
        for a, b in zip(block.offsets[:-1], block.offsets[1:], strict=True):
            words = hashes[a:b]
            found = sequence_hashes(words, min(size, len(words))) if b > a else words
            yield np.unique(found ^ np.uint64(min(size, b - a)))


def tree_paths(shingles: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The nodes a set visits: one row per tree, one column per level."""
    tokens = np.full(seeds.size, np.iinfo(np.uint64).max)
    for i in range(0, len(shingles), 4096):
        part = shingles[i:i + 4096]
        np.minimum(tokens, ((part[:, None] * seeds.ravel()) >> np.uint64(20)).min(axis=0), out=tokens)
    node = mix(np.arange(1, len(seeds) + 1, dtype=np.uint64))
    levels = []
    for own in tokens.reshape(seeds.shape).T:
        node = mix(node * np.uint64(31) + own)
        levels.append(node)
    return np.stack(levels[1:], axis=1)


def sketch_documents(docs: DataFrame, size: int = 5, percent: int = 85) -> DataFrame:
    """doc_id, n_shingles, a 128-bit digest of the set, and its tree paths, per row of ``docs``."""
    import xxhash

    seeds = token_seeds(tree_count(percent))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, paths = [], [], []
            for found in shingle_sets(batch.column("text"), size):
                counts.append(len(found))
                digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
                paths.append(tree_paths(found, seeds).view(np.int64).ravel() if len(found) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(paths, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "path"])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return map_batches(rows, run, "doc_id long, n_shingles long, digest binary, path array<long>")


class _Forest:
    """Union-find over the members of one comparison."""

    def __init__(self, n: int):
        self.up = list(range(n))

    def find(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = self.up[self.up[i]]
            i = self.up[i]
        return i


def _compare(percent: int, size: int):
    """Compare all members of a unit on their whole sets, skipping pairs already connected."""

    def run(unit: pd.DataFrame) -> pd.DataFrame:
        unit = unit.drop_duplicates(["doc_id", "text"]).sort_values("doc_id")
        sets = list(shingle_sets(pa.array(unit["text"], pa.string()), size))
        ids, sizes = unit["doc_id"].to_numpy(), [len(s) for s in sets]
        # Count the shared shingles of one member with all others in one pass over their sorted union.
        tokens, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        forest, links = _Forest(len(sets)), []
        for i, own in enumerate(sets):
            rest = [j for j in range(i + 1, len(sets)) if forest.find(j) != forest.find(i)
                    and 100 * min(sizes[i], sizes[j]) >= percent * max(sizes[i], sizes[j])]
            if not rest:
                continue
            if len(rest) > 8:
                later = slice(sum(sizes[:i + 1]), None)
                place = np.minimum(np.searchsorted(own, tokens[later]), len(own) - 1)
                shared = np.bincount(owner[later][own[place] == tokens[later]], minlength=len(sets))
            else:
                shared = {j: len(np.intersect1d(own, sets[j], assume_unique=True)) for j in rest}
            for j in rest:
                both = int(shared[j])
                if 100 * both >= percent * (sizes[i] + sizes[j] - both) and forest.find(i) != forest.find(j):
                    forest.up[forest.find(j)] = forest.find(i)
                    links.append((ids[i], ids[j]))
        return pd.DataFrame(links, columns=["a", "b"]).astype("int64")

    return run


def _links(units: DataFrame, texts: DataFrame, percent: int, size: int) -> DataFrame:
    """Confirmed links within each unit; ``units`` has unit and doc_id."""
    return units.join(texts, "doc_id").groupBy("unit").applyInPandas(_compare(percent, size), "a long, b long")


def near_duplicate_links(docs: DataFrame, sets: DataFrame, percent: int = 85, size: int = 5,
                         small: int = 100) -> DataFrame:
    """Confirmed links (a, b) that connect all similar documents of ``sets``.

    ``sets`` holds one row (doc_id, path) per distinct shingle set, sketched for
    the same ``percent``, and ``docs`` the texts. Links already implied by others may be left out.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    here = sets.select("doc_id", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(tree_count(percent) - 1)), lambda t: F.slice("path", t * LEVELS + 1, LEVELS))).alias("path"))
    small_nodes = None
    for level in range(1, LEVELS + 1):
        here = here.select("doc_id", "path", F.element_at("path", level).alias("node"))
        sized = here.join(here.groupBy("node").agg(F.count("*").alias("n")).where("n > 1"), "node")
        sized = settle(sized)
        done = sized.where(F.col("n") <= small).select("node", "doc_id")
        small_nodes = done if small_nodes is None else small_nodes.union(done)
        here = sized.where(F.col("n") > small)
    # Copies meet in most trees: each distinct group of documents is compared once.
    members = small_nodes.groupBy("node").agg(F.array_sort(F.collect_set("doc_id")).alias("docs"))
    groups = members.groupBy("docs").agg(F.min("node").alias("unit"))
    links = _links(groups.select("unit", F.explode("docs").alias("doc_id")), texts, percent, size)
    if here.isEmpty():
        return links

    # Larger nodes: blocks of about ``small`` documents, each with the first and last document of the node.
    blocked = here.withColumn("parts", F.ceil(F.col("n") / small)).withColumn(
        "part", F.pmod(F.xxhash64("doc_id", "node"), "parts")).select("node", "doc_id", "parts", "part")
    every_part = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    pivots = blocked.groupBy("node").agg(F.array(F.min("doc_id"), F.max("doc_id")).alias("docs"), F.max("parts").alias("parts"))
    first = blocked.select("node", "part", "doc_id").union(
        pivots.select("node", "docs", every_part).select("node", "part", F.explode("docs"))).distinct()
    links = settle(links.union(_links(first.select(F.xxhash64("node", "part").alias("unit"), "doc_id"), texts, percent, size)))

    # Documents not yet connected to most of their node meet every block of it.
    labels = connected_components(links).select(F.col("node").alias("doc_id"), "label")
    named = blocked.join(labels, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))
    main = named.groupBy("node", "label").agg(F.count("*").alias("m")).groupBy("node") \
        .agg(F.max_by("label", F.struct("m", "label")).alias("main"), F.count("*").alias("labels")).where("labels > 1")
    loose = settle(named.join(main, "node").where("label != main").select("node", "doc_id", "parts"))
    if loose.isEmpty():
        return links
    asked = loose.join(loose.groupBy("node").agg(F.ceil(F.count("*") / small).alias("chunks")), "node") \
        .withColumn("chunk", F.pmod(F.xxhash64("doc_id", F.lit(1)), "chunks"))
    others = blocked.join(asked.select("node", "chunk").distinct(), "node").select("node", "chunk", "part", "doc_id")
    second = asked.select("node", "chunk", every_part, "doc_id").union(others).distinct()
    return links.union(_links(second.select(F.xxhash64("node", "chunk", "part").alias("unit"), "doc_id"), texts, percent, size))


def near_duplicates(docs: DataFrame, percent: int = 85, size: int = 5) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs`` (doc_id, text).

    Two documents are linked when 100 * shared shingles >= percent * all their
    shingles. ``component_id`` is the smallest doc_id reachable over links and
    ``kept`` marks it. Documents without words link with nothing. Rows without
    a doc_id are kept, have no component and link with nothing; rows that
    repeat a doc_id are one document and get the same component.
    """
    sketches = settle(sketch_documents(docs, size, percent))
    named = sketches.where("doc_id is not null and digest is not null")
    classes = named.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.first("path").alias("path"))
    links = near_duplicate_links(docs, classes, percent, size)
    copies = named.join(classes.select("digest", F.col("doc_id").alias("a")), "digest") \
        .where("a != doc_id").select("a", F.col("doc_id").alias("b"))
    parts = connected_components(links.union(copies)).select(F.col("node").alias("doc_id"), "label")
    return sketches.join(parts, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("label", "doc_id").alias("component_id"),
        F.coalesce(F.coalesce("label", "doc_id") == F.col("doc_id"), F.lit(True)).alias("kept"))
