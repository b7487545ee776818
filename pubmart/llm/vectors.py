"""Near-duplicate embeddings found by searching a pruned neighbour graph.

Vectors of one label are clustered, and each goes to the shards of its
nearest clusters. Every shard links its vectors to near neighbours in
different directions (robust pruning) and to a few far ones; the lists that a
vector has in several shards are united. A search then starts from a shard's
medoids, moves greedily towards the query, and once within range follows
every link whose vector is in range too. Found pairs are verified by their
cosine in double precision. A bounded audit against all vectors measures the
recall; while it is too low, the work is repeated with more shards a vector,
and once every vector is in all shards, all pairs of a label are compared.

Equal vectors are one node with a weight, and a shard that outgrows a task is
cut into parts whose pairs are searched one by one. Only sums and one link
per vector and shard leave a task, never all pairs.

Defined results: vectors that are null, zero or hold null or non-finite
numbers, and vectors without a label, link with nothing and stay; a component
takes the smallest non-null id; rows without an id are not kept; repeated rows
link with each other; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pubmart.llm.common import read_table, tag_rows
from pubmart.operators.components import components
from pubmart.session import Workspace

THRESHOLD = 0.93
#: Vectors per cluster on average, and the most that a part of a shard holds.
CLUSTER, PART = 1000, 4000
#: The centres are fitted on at most this many vectors, ten or more for each.
SAMPLE = 50_000
#: Vectors of the audit, the most neighbours of one that has few, and the share that must be found.
AUDIT, FEW, RECALL = 1000, 16, 0.95
#: Links kept per vector, near and far vectors considered, and how much longer a kept detour may be.
DEGREE, NEAR, FAR, DETOUR = 16, 32, 16, 1.2
ENTRIES, BEAM = 16, 8


def _unit(vectors: pd.Series) -> np.ndarray:
    """Rows of length one; the largest component is divided out first, so squares stay finite."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_centres(nodes: DataFrame) -> dict[int, np.ndarray]:
    """Cluster centres of the labels in a bounded sample, by spherical k-means; small labels may have none."""
    total = nodes.count()
    share = min(1.0, SAMPLE / max(total, 1))
    picked = nodes.where(F.pmod(F.xxhash64("node"), F.lit(1 << 20)) < int(share * (1 << 20))).select("label", "vector")
    centres = {}
    for label, group in picked.toPandas().groupby("label"):
        rows = _unit(group["vector"])
        count = max(1, min(round(len(rows) / share / CLUSTER), len(rows) // 10))
        found = rows[np.random.default_rng(0).choice(len(rows), count, replace=False)]
        for _ in range(8):
            nearest = (rows @ found.T).argmax(1)
            sums = np.stack([rows[nearest == i].sum(0) for i in range(count)])
            sizes = np.linalg.norm(sums, axis=1, keepdims=True)
            found = np.where(sizes > 0, sums / np.where(sizes > 0, sizes, 1), found)
        centres[label] = found
    return centres


def _sharded(work: Workspace, nodes: DataFrame, centres: dict[int, np.ndarray], overlap: int) -> DataFrame:
    """One row per vector and part of a shard to search: ``shard``, ``a``, ``b`` and the vector's own ``part``.

    All vectors of a label without centres share one shard.
    """

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for label, group in frame.groupby("label"):
                if label in centres:
                    near = np.argsort(-(_unit(group["vector"]) @ centres[label].T), axis=1)[:, :overlap]
                else:
                    near = np.zeros((len(group), 1))
                yield group.assign(shards=list(near.astype(np.int32)))

    schema = "node bigint, label int, vector array<double>, weight bigint, shards array<int>"
    placed = nodes.select("node", "label", "vector", "weight").mapInPandas(assign, schema)
    placed = work.put("placed", placed.withColumn("shard", F.explode("shards")))
    sizes = placed.groupBy("label", "shard").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    parts = placed.join(sizes, ["label", "shard"]).withColumn("part", own)
    other = parts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    return work.put("members", other.withColumns({"a": F.least("part", "other"), "b": F.greatest("part", "other")}))


def _build(frame: pd.DataFrame) -> pd.DataFrame:
    """Neighbour lists of one shard."""
    rows, nodes = _unit(frame["vector"]), frame["node"].to_numpy()
    size = len(rows)
    draw = np.random.default_rng(size)
    pairs = []
    for begin in range(0, size, 256):
        own = np.arange(begin, min(begin + 256, size))
        alike = rows[own] @ rows.T
        alike[np.arange(len(own)), own] = -2
        near = np.argpartition(-alike, min(NEAR, size - 1), axis=1)[:, :NEAR]
        pool = np.hstack([near, draw.integers(0, size, (len(own), FAR))])
        score = np.take_along_axis(alike, pool, 1)
        order = np.argsort(-score, axis=1)
        pool, score = np.take_along_axis(pool, order, 1), np.take_along_axis(score, order, 1)
        waiting = score > -2
        between = rows[pool] @ rows[pool].transpose(0, 2, 1)
        for _ in range(DEGREE):
            some = np.flatnonzero(waiting.any(1))
            if not len(some):
                break
            best = waiting[some].argmax(1)
            pairs.append(np.stack([own[some], pool[some, best]]))
            closer = DETOUR * (1 - between[some, best]) <= 1 - score[some]
            waiting[some] &= ~closer
            waiting[some, best] = False
    one, two = np.hstack(pairs) if pairs else np.zeros((2, 0), int)
    both = pd.DataFrame({"node": nodes[np.append(one, two)], "next": nodes[np.append(two, one)]}).drop_duplicates()
    return both.groupby("node")["next"].agg(list).astype(object).reset_index()


def _labels(roots: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Unite the groups that pairs connect; a group is named by its first member."""
    while True:
        a, b = roots[one], roots[two]
        if (a == b).all():
            return roots
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots[roots] != roots).any():
            roots = roots[roots]


def _search(frame: pd.DataFrame, threshold: float, batch: int = 128) -> pd.DataFrame:
    """Every vector's links in one shard: their summed weight, their number, and one group member to hold on to."""
    rows, nodes = _unit(frame["vector"]), frame["node"].to_numpy()
    size, weight = len(rows), frame["weight"].to_numpy()
    place = pd.Series(np.arange(size), index=nodes)
    lists = [place.reindex(x if x is not None else []).dropna().to_numpy(np.int64) for x in frame["next"]]
    degree = np.array([len(x) for x in lists])
    flat, offset = np.concatenate(lists), np.cumsum(degree) - degree

    shard, part, a, b = frame["shard"].iat[0], frame["part"].to_numpy(), frame["a"].iat[0], frame["b"].iat[0]
    shards = np.sort(np.stack(frame["shards"].to_numpy()), axis=1)
    entries = [int((rows @ rows.mean(0)).argmax())]
    reach = rows @ rows[entries[0]]
    while len(entries) < min(ENTRIES, size):
        entries.append(int(reach.argmin()))
        reach = np.maximum(reach, rows @ rows[entries[-1]])

    sums, near, roots = np.zeros(size, np.int64), np.zeros(size, np.int64), np.arange(size)
    for begin in range(0, size, batch):
        count = min(batch, size - begin)
        seen = np.zeros((count, size), bool)
        query, other = np.repeat(np.arange(count), len(entries)), np.tile(entries, count)
        best, found = np.full(count, -2.0), []
        while len(query):
            seen[query, other] = True
            score = np.concatenate(
                [np.einsum("ij,ij->i", rows[begin + query[i : i + 65536]], rows[other[i : i + 65536]]) for i in range(0, len(query), 65536)]
            )
            inside = score >= threshold
            found.append(np.stack([query[inside], other[inside]]))
            before = best.copy()
            np.maximum.at(best, query, score)
            order = np.lexsort((-score, query))
            query, other, score, inside = query[order], other[order], score[order], inside[order]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            going = inside | ((rank < BEAM) & ((best > before)[query] | (score > best[query] - 0.1)))
            query, other = query[going], other[going]
            many = degree[other]
            steps = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            query, other = np.repeat(query, many), flat[np.repeat(offset[other], many) + steps]
            fresh = np.unique((query * size + other)[~seen[query, other]])
            query, other = fresh // size, fresh % size
        one, two = np.hstack(found)
        one += begin
        roots = _labels(roots, one, two)
        # A pair that meets in several shards counts in the first they share, and in the parts it spans.
        shared = (shards[one][:, :, None] == shards[two][:, None, :]).any(2)
        first = shards[one, shared.argmax(1)] == shard
        spans = (np.minimum(part[one], part[two]) == a) & (np.maximum(part[one], part[two]) == b)
        counts = first & spans & (one != two)
        sums += np.bincount(one[counts], weight[two[counts]], size).astype(np.int64)
        near += np.bincount(one[counts], minlength=size)
    return pd.DataFrame({"node": nodes, "links": sums, "near": near, "root": nodes[roots]})


def _compare(frame: pd.DataFrame, threshold: float, batch: int = 256) -> pd.DataFrame:
    """What :func:`_search` returns, from all pairs that span the two parts."""
    rows, nodes = _unit(frame["vector"]), frame["node"].to_numpy()
    weight, part, a, b = frame["weight"].to_numpy(), frame["part"].to_numpy(), frame["a"].iat[0], frame["b"].iat[0]
    sums, near, roots = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64), np.arange(len(rows))
    for begin in range(0, len(rows), batch):
        own = np.arange(begin, min(begin + batch, len(rows)))
        close = (rows[own] @ rows.T >= threshold) & (own[:, None] != np.arange(len(rows)))
        close &= (np.minimum(part[own][:, None], part) == a) & (np.maximum(part[own][:, None], part) == b)
        sums[own], near[own] = close @ weight, close.sum(1)
        one, two = np.nonzero(close)
        roots = _labels(roots, own[one], two)
    return pd.DataFrame({"node": nodes, "links": sums, "near": near, "root": nodes[roots]})


def _recall(nodes: DataFrame, linked: DataFrame, threshold: float) -> float:
    """The mean share of its neighbours that a vector found, for a bounded set compared with all others.

    Equal vectors are one neighbour. Vectors with few neighbours and those with
    many have a mean each, and the lower counts, so neither hides losses of the other.
    """
    queries = nodes.join(linked, "node", "left").orderBy(F.xxhash64("node")).limit(AUDIT)
    queries = queries.select("node", "label", "vector", F.coalesce("near", F.lit(0)).alias("near")).toPandas()
    if not len(queries):
        return 1.0
    wanted, labels, own = _unit(queries["vector"]), queries["label"].to_numpy(), queries["node"].to_numpy()

    def compare(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(len(wanted), np.int64)
        for frame in frames:
            near = wanted @ _unit(frame["vector"]).T >= threshold
            near &= (labels[:, None] == frame["label"].to_numpy()) & (own[:, None] != frame["node"].to_numpy())
            total += near.sum(1)
        yield pd.DataFrame({"query": np.arange(len(total)), "near": total})

    truth = nodes.select("node", "label", "vector").mapInPandas(compare, "query int, near bigint")
    truth = truth.groupBy("query").agg(F.sum("near").alias("near")).toPandas().set_index("query")["near"]
    truth = truth.reindex(range(len(queries))).to_numpy()
    share = np.minimum(queries["near"].to_numpy(), truth) / np.maximum(truth, 1)
    groups = [share[(truth > 0) & (truth <= FEW)], share[truth > FEW]]
    return min([float(group.mean()) for group in groups if len(group)], default=1.0)


def link_vectors(work: Workspace, nodes: DataFrame, threshold: float, overlap: int = 2) -> tuple[DataFrame, DataFrame, float]:
    """Summed links of every node, links that connect its group, and the audited recall.

    ``nodes`` has ``node``, ``label``, ``vector`` and ``weight``; no two of a
    label have equal vectors.
    """
    centres = fit_centres(nodes)
    most = max([len(found) for found in centres.values()], default=1)
    key, schema = ["label", "shard", "a", "b"], "node bigint, links bigint, near bigint, root bigint"
    exact = False
    while True:
        members = _sharded(work, nodes, {} if exact else centres, overlap)
        if exact:
            found = members.groupBy(*key).applyInPandas(lambda frame: _compare(frame, threshold), schema)
        else:
            lists = members.groupBy(*key).applyInPandas(_build, "node bigint, next array<bigint>")
            graph = lists.groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("next"))).alias("next"))
            searched = members.join(work.put("graph", graph), "node", "left").groupBy(*key)
            found = searched.applyInPandas(lambda frame: _search(frame, threshold), schema)
        found = work.put("found", found)
        sums = work.put("sums", found.groupBy("node").agg(F.sum("links").alias("links"), F.sum("near").alias("near")))
        recall = _recall(nodes, sums, threshold)
        if recall >= RECALL or exact:
            return sums, found.select("node", "root"), recall
        exact = overlap >= most
        overlap *= 2


def near_vectors(spark: SparkSession, vectors: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Link vectors of equal labels whose cosine reaches ``threshold``.

    ``vectors`` has ``id``, ``vector`` and ``label``. The result has one row
    per input row: ``id``, ``links`` to other rows, the smallest id of its
    ``component``, and the audited ``recall`` of the search.
    """
    work = Workspace(spark)
    rows = tag_rows(vectors).select("row_id", "row.id", "row.label", F.col("row.vector").cast("array<double>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    sound &= F.exists("vector", lambda x: x != 0) & F.col("label").isNotNull()
    rows = work.put("rows", rows.withColumn("sound", F.coalesce(sound, F.lit(False))))
    nodes = rows.where("sound").groupBy("label", "vector").agg(
        F.min("row_id").alias("node"), F.count("*").alias("weight"), F.min("id").alias("first")
    )
    nodes = work.put("nodes", nodes)
    sums, links, recall = link_vectors(work, nodes, threshold)
    roots = work.put("roots", components(work, links)).withColumnRenamed("node", "_node")
    grouped = nodes.join(roots, F.col("node") == F.col("_node"), "left").withColumn("root", F.coalesce("root", "node"))
    smallest = work.put("smallest", grouped.groupBy("root").agg(F.min("first").alias("component")))
    classes = grouped.join(smallest, "root").join(sums, "node", "left")
    classes = work.put("classes", classes.select("label", "vector", "weight", "links", "component"))
    linked = rows.where("sound").join(classes, ["label", "vector"]).select(
        "id", (F.coalesce("links", F.lit(0)) + F.col("weight") - 1).alias("links"), "component"
    )
    alone = rows.where("not sound").select("id", F.lit(0).cast("long").alias("links"), F.col("id").alias("component"))
    return linked.union(alone).withColumn("recall", F.lit(recall))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every stored embedding; the first of each group is kept."""
    columns = [F.col("vec_id").alias("id"), F.col("embedding").alias("vector"), "label"]
    found = near_vectors(spark, read_table(spark, folder, "embeddings").select(*columns))
    return found.select(
        F.col("id").alias("vec_id"),
        F.col("links").alias("n_links"),
        F.col("component").alias("component_id"),
        F.coalesce(F.col("id") == F.col("component"), F.lit(False)).alias("kept"),
        "recall",
    )
