"""Near-duplicate embeddings on a pruned neighbour graph.

Vectors of one label are dealt to overlapping cluster shards: a vector also
joins the next few clusters in which another vector within the search range could live. In each
shard a robust-pruned graph links a vector to a neighbour unless a nearer neighbour
leads there; the adjacency lists of all shards are united. A search
walks greedily from the shard's medoid to its query and then expands through
all neighbours in range. The pruning rule leaves a path of falling distance between
any two vectors of a shard, so the search finds all of them. What a vector's next few clusters
miss is measured: an audit compares vectors with links and others with brute force.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.tables import settle
from shoplens.llm.vectors import block_numbers, cosines, lengths, matrix, usable
from shoplens.operators.graph import connected_components

SHARD, MAX_CLUSTERS = 1000, 1024
# Clusters a vector is searched in. Two vectors in range are nearly always at home in each
# other's nearest clusters, and a fixed number keeps the work per vector the same in a larger table.
SEARCHED = 4


def fit_clusters(sample: np.ndarray, clusters: int, seed: int = 11) -> np.ndarray:
    """Centres of a few rounds of k-means on unit vectors."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.choice(len(sample), min(clusters, len(sample)), replace=False)]
    for _ in range(10):
        home = (sample @ centres.T - 0.5 * (centres ** 2).sum(1)).argmax(1)
        for c in np.unique(home):
            centres[c] = sample[home == c].mean(0)
    return np.unique(centres, axis=0)


def _deal(centres: np.ndarray, reach: float):
    """Home cluster of each vector, and the nearest clusters that a vector within ``reach`` may have as home."""
    apart = np.sqrt(((centres[:, None] - centres[None]) ** 2).sum(-1))

    def run(batches):
        for rows in batches:
            if not len(rows):
                continue
            x = matrix(rows["vector"])
            x /= lengths(x)[:, None]
            near = (centres ** 2).sum(1) - 2 * x @ centres.T
            home = near.argmin(1)
            # Distance to the plane between two centres is half the difference over their distance.
            may = near - near[np.arange(len(x)), home][:, None] <= 2 * reach * apart[home] + 1e-9
            if near.shape[1] > SEARCHED:
                may &= near <= np.partition(near, SEARCHED - 1, axis=1)[:, SEARCHED - 1:SEARCHED]
            yield rows.assign(home=home, clusters=[np.flatnonzero(m) for m in may])
    return run


def prune(unit: np.ndarray) -> list[np.ndarray]:
    """Neighbour lists in which every dropped vector is nearer to a kept one than to the owner."""
    near, lists = unit @ unit.T, []
    for i in range(len(unit)):
        order = np.argsort(-near[i], kind="stable")
        order, kept = order[order != i], []
        while len(order):
            kept.append(order[0])
            order = order[1:][near[order[0], order[1:]] <= near[i, order[1:]]]
        lists.append(np.array(kept, np.int64))
    return lists


def _build(unit_rows: pd.DataFrame) -> pd.DataFrame:
    rows = unit_rows.drop_duplicates("vec_id")
    x, ids = matrix(rows["vector"]), rows["vec_id"].to_numpy()
    lists = prune(x / lengths(x)[:, None])
    a, b = np.repeat(np.arange(len(ids)), [len(n) for n in lists]), np.concatenate(lists).astype(np.int64)
    both = np.unique(np.concatenate([a * len(ids) + b, b * len(ids) + a]))
    a, b = both // len(ids), both % len(ids)
    cuts = np.searchsorted(a, np.arange(1, len(ids)))
    return pd.DataFrame({"vec_id": ids, "near": np.split(ids[b], cuts)})


def _expand(x: np.ndarray, table: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (query, found) with cosine >= ``least``: greedy walk from the medoid, then range expansion.

    ``table`` holds neighbour numbers per row, padded with the row itself.
    """
    n = len(x)
    at, step = np.full(n, (x @ x.mean(0)).argmax()), max(1, 2_000_000 // (table.shape[1] * x.shape[1]))
    moving = np.arange(n)
    while len(moving):
        still = []
        for part in np.split(moving, range(step, len(moving), step)):
            near = np.einsum("qnd,qd->qn", x[table[at[part]]], x[part])
            best = near.argmax(1)
            ahead = near[np.arange(len(part)), best] > (x[at[part]] * x[part]).sum(1) + 1e-15
            at[part[ahead]] = table[at[part], best][ahead]
            still.append(part[ahead])
        moving = np.concatenate(still)
    front = np.unique(np.arange(n) * n + at)
    # Pairs are expanded about two million neighbours at a time, which bounds the memory.
    wide = max(1, 2_000_000 // table.shape[1])
    seen = front
    while len(front):
        fresh = []
        for part in np.split(front, range(wide, len(front), wide)):
            keys = np.unique((part // n * n)[:, None] + table[part % n])
            keys = keys[seen[np.minimum(np.searchsorted(seen, keys), len(seen) - 1)] != keys]
            for some in np.split(keys, range(50_000, len(keys), 50_000)):
                fresh.append(some[(x[some // n] * x[some % n]).sum(1) >= least - 1e-9])
        front = np.unique(np.concatenate(fresh))
        seen = np.union1d(seen, front)
    return seen // n, seen % n


def _search(least: float):
    """Links of a shard's queries to its targets: a count per query, and enough links to connect them."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.groupby("vec_id", as_index=False).agg(
            {"vector": "first", "near": "first", "copies": "first", "target": "max", "query": "max"})
        x, ids = matrix(rows["vector"]), rows["vec_id"].to_numpy()
        place = [np.searchsorted(ids, n[np.isin(n, ids)]) for n in rows["near"]]
        table = np.repeat(np.arange(len(ids))[:, None], max(1, max(map(len, place))), axis=1)
        for i, found in enumerate(place):
            table[i, :len(found)] = found
        a, b = _expand(x / lengths(x)[:, None], table, least)
        real = (a != b) & rows["query"].to_numpy()[a] & rows["target"].to_numpy()[b]
        a, b = a[real], b[real]
        exact = np.concatenate([cosines(x[a[i:i + 50_000]], x[b[i:i + 50_000]]) for i in range(0, len(a), 50_000)] or [np.zeros(0)]) >= least
        a, b = a[exact], b[exact]
        links = np.bincount(a, rows["copies"].to_numpy()[b], len(ids)).astype(np.int64)
        label = np.arange(len(ids))
        while True:
            low = label.copy()
            np.minimum.at(low, a, label[b])
            np.minimum.at(low, b, label[a])
            low = low[low]
            if (low == label).all():
                break
            label = low
        some = np.flatnonzero((links > 0) | (label != np.arange(len(ids))))
        return pd.DataFrame({"vec_id": ids[some], "links": links[some], "lowest": ids[label[some]]})
    return run


def audit_links(vectors: DataFrame, counted: DataFrame, least: float, queries: int = 32) -> tuple[int, int]:
    """Links found and true links of up to ``queries`` vectors with links and as many others, by brute force."""
    order = [F.xxhash64("vec_id"), "vec_id"]
    asked = counted.where("links > 0").orderBy(*order).limit(queries).unionByName(
        counted.where("links = 0").orderBy(*order).limit(queries)).toPandas()
    if asked.empty:
        return 0, 0
    q, ids, labels = matrix(asked["vector"]), asked["vec_id"].to_numpy(), asked["label"].to_numpy()

    def run(batches):
        for rows in batches:
            x, total = matrix(rows["vector"]), np.zeros(len(q), np.int64)
            for i in range(len(q)) if len(rows) else ():
                same = (rows["label"].to_numpy() == labels[i]) & (rows["vec_id"].to_numpy() != ids[i])
                total[i] = (rows["copies"].to_numpy()[same] * (cosines(np.broadcast_to(q[i], x[same].shape), x[same]) >= least)).sum()
            yield pd.DataFrame({"vec_id": ids, "n": total})

    true = vectors.mapInPandas(run, "vec_id long, n long").agg(F.sum("n")).first()[0]
    return int(asked["links"].sum()), int(true or 0)


def _link_length(good: DataFrame, least: float, sample_rows: int) -> DataFrame:
    """n_links and component_id of each distinct (label, vector), all vectors having one length."""
    # Equal vectors are searched once and count as often as they occur.
    copies = good.groupBy("label", "vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    classes = settle(copies.select(F.col("first_id").alias("vec_id"), "label", "vector", "copies"))
    sample = matrix(classes.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").toPandas()["vector"])
    # Labels often follow the clusters, so the clusters follow all vectors, not those of the largest label.
    centres = fit_clusters(sample / lengths(sample)[:, None], min(MAX_CLUSTERS, -(-classes.count() // SHARD)))
    dealt = classes.mapInPandas(_deal(centres, (2 - 2 * least) ** 0.5),
                                "vec_id long, label long, vector array<double>, copies long, home int, clusters array<int>")
    # A shard is a block of vectors at home in a cluster with a block of those that may have links there.
    homes, blocks = block_numbers(["label", "cluster"], "vec_id", SHARD, dealt.select("vec_id", "label", F.col("home").alias("cluster"), "vector", "copies"))
    asked, chunks = block_numbers(["label", "cluster"], "vec_id", 2 * SHARD, dealt.select("vec_id", "label", F.explode("clusters").alias("cluster"), "vector", "copies"))
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    keys = ["label", "cluster"]
    shards = homes.join(chunks, keys).withColumn("chunk", every).withColumn("target", F.lit(True)).withColumn("query", F.lit(False)).drop("blocks").unionByName(
        asked.withColumnRenamed("block", "chunk").join(blocks, keys).withColumn("block", every)
        .withColumn("target", F.lit(False)).withColumn("query", F.lit(True)).drop("blocks"))
    shard = ["label", "cluster", "block", "chunk"]
    graph = shards.select(*shard, "vec_id", "vector").groupBy(*shard).applyInPandas(_build, "vec_id long, near array<long>")
    graph = graph.groupBy("vec_id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"))
    found = settle(shards.join(graph, "vec_id").groupBy(*shard).applyInPandas(_search(least), "vec_id long, links long, lowest long"))
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    counted = classes.join(links, "vec_id", "left").select("vec_id", "label", "vector", F.coalesce("links", F.lit(0)).alias("links"))
    got, true = audit_links(classes, counted, least)
    if got < 0.9 * true:
        raise RuntimeError(f"the vector graph found only {got} of {true} audited links")
    parts = connected_components(found.select(F.col("vec_id").alias("a"), F.col("lowest").alias("b"))) \
        .select(F.col("node").alias("first_id"), F.col("label").alias("component"))
    return copies.join(links.withColumnRenamed("vec_id", "first_id"), "first_id", "left").join(parts, "first_id", "left").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first_id").alias("component_id"))


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98, sample_rows: int = 20_000) -> DataFrame:
    """Links and components of vectors (vec_id, vector, label) with equal labels and cosine >= ``least``.

    One row per vec_id: n_links (other vectors linked directly), component_id (smallest
    vec_id reachable over links) and kept (vec_id = component_id). A vector without a label, null,
    zero, or with null or non-finite components links with nothing; only vectors of equal length are compared. Rows that
    repeat a vec_id are one vector, the smallest by label and components; rows without a vec_id are left out.
    Cluster centres are fitted on at most ``sample_rows`` vectors; every vector is filed and searched. A run
    whose audit finds fewer than nine tenths of the true links fails.
    """
    rows = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long"), F.struct(
        F.col("label").cast("long").alias("label"), F.col("vector").cast("array<double>").alias("vector")).alias("v")).groupBy("vec_id").agg(F.min("v").alias("v"))
    rows = settle(rows.select("vec_id", "v.label", "v.vector"))
    good = rows.where("label is not null").where(usable(F.col("vector")))
    found = [r[0] for r in good.select(F.size("vector")).distinct().collect()]
    linked = [_link_length(good.where(F.size("vector") == length), least, sample_rows) for length in sorted(found)]
    if not linked:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    same = reduce(DataFrame.unionByName, linked)
    return rows.join(same, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"))
