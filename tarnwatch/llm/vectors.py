"""Near duplicates among embeddings, by navigable small-world graphs over shards."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnwatch.llm.graph import components
from tarnwatch.llm.tables import table

COSINE = 0.98

# Whatever links with a vector that a query links with is at least this near to the query.
CROWD = 2 * COSINE**2 - 1

# Vectors in one graph, and queries put to a graph by one task.
SHARD, QUERIES = 8192, 8192

# Neighbours of a vector on the upper levels; twice as many on the lowest.
NEIGHBOURS = 16

# The beam that every search for links starts with.
BEAM = 32

# An audit puts so many queries, and so large a part of them must find the nearest vector.
RECALL, AUDITED = 0.999, 512

KEY = ["label", "size", "shard"]
NODES = "label int, size int, shard int, vec_id long, copies long, embedding array<double>, level int, links binary, beam int"
FOUND = "vec_id long, links long, component long"


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Each row at length 1, in double precision, without overflow for very large or small numbers."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def in_crowd(near: np.ndarray) -> np.ndarray:
    """Whether most of what a query's beam holds is so near that links may lie beyond the beam."""
    return (near >= CROWD).sum(axis=1) > near.shape[1] // 2


class SmallWorld:
    """A hierarchical navigable small-world graph over unit vectors.

    ``links[level]`` has a row of neighbours for each vector, -1 where there
    are fewer.  Searches and insertions run for many vectors side by side.
    """

    def __init__(self, vectors: np.ndarray, levels: np.ndarray, links: list[np.ndarray]) -> None:
        self.vectors, self.levels, self.links = vectors.astype(np.float32), levels, links
        self.entry = int(levels.argmax()) if len(levels) else -1

    @classmethod
    def build(cls, vectors: np.ndarray, seed: int = 0, beam: int = 48) -> SmallWorld:
        count = len(vectors)
        draws = np.random.default_rng(seed).random(count)
        levels = np.minimum((-np.log(1 - draws) / np.log(NEIGHBOURS)).astype(int), 8)
        # The highest come first, so every search starts at the first vector.
        order = np.argsort(-levels, kind="stable")
        levels = levels[order]
        graph = cls(vectors[order], levels, [])
        graph.links = [np.full((count, NEIGHBOURS * (2 if k == 0 else 1)), -1, dtype=np.int32) for k in range(levels.max(initial=0) + 1)]
        graph.entry = 0
        done = 0
        while done < count:
            new = np.arange(done, min(count, done + max(32, min(512, done))))
            graph._insert(new, beam)
            done = new[-1] + 1
        back = np.empty(count, dtype=np.int32)
        back[np.arange(count)] = order
        graph.order = back
        return graph

    def _insert(self, new: np.ndarray, beam: int) -> None:
        """Link ``new`` vectors with those before them and with each other."""
        among = self.vectors[new] @ self.vectors[new].T
        np.fill_diagonal(among, -2)
        for level, links in enumerate(self.links):
            own = new[self.levels[new] >= level]
            if not len(own):
                continue
            here = among[np.ix_(own - new[0], own - new[0])]
            ids, near = np.tile(own, (len(own), 1)), here
            if new[0]:
                old, close = self.search(self.vectors[own], beam, level)
                ids, near = np.hstack([old, ids]), np.hstack([close, near])
            width = links.shape[1]
            best = np.argsort(-near, axis=1)[:, : width // 2]
            rows = np.arange(len(own))[:, None]
            chosen = np.where(near[rows, best] > -2, ids[rows, best], -1)
            links[own, : chosen.shape[1]] = chosen
            self._link_back(links, own, chosen)

    def _link_back(self, links: np.ndarray, own: np.ndarray, chosen: np.ndarray) -> None:
        """Add each link's way back; a full row keeps half its places for the nearest, half for the newest."""
        width = links.shape[1]
        for source, targets in zip(own.tolist(), chosen.tolist(), strict=True):
            for target in targets:
                if target < 0:
                    continue
                row = links[target]
                if source in row:
                    continue
                free = np.flatnonzero(row < 0)
                if len(free):
                    row[free[0]] = source
                else:
                    near = self.vectors[row] @ self.vectors[target]
                    worst = int(near.argmin())
                    if self.vectors[source] @ self.vectors[target] > near[worst] or source % width == 0:
                        row[worst] = source

    def search(self, queries: np.ndarray, beam: int, lowest: int = 0) -> tuple[np.ndarray, np.ndarray]:
        """The ids and cosines of about the ``beam`` nearest vectors on level ``lowest``; -1 and -2 where there are fewer."""
        queries = queries.astype(np.float32)
        ids = np.full((len(queries), 1), self.entry, dtype=np.int32)
        near = queries @ self.vectors[self.entry][:, None]
        for level in range(len(self.links) - 1, lowest - 1, -1):
            ids, near = self._widen(queries, ids, near, self.links[level], beam if level == lowest else 4)
        return ids, near

    def _widen(self, queries: np.ndarray, ids: np.ndarray, near: np.ndarray, links: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """Follow the nearest vectors not followed yet, some at a time, for each query, until the ``beam`` nearest all are."""
        pad = max(0, beam - ids.shape[1])
        ids = np.pad(ids, ((0, 0), (0, pad)), constant_values=-1)
        near = np.pad(near, ((0, 0), (0, pad)), constant_values=-2)
        open_ = ids >= 0
        seen = np.zeros((len(queries), len(self.vectors)), dtype=np.int32)
        known, place = np.nonzero(open_)
        seen[known, ids[known, place]] = 1
        some = max(1, beam // 8)
        going = np.flatnonzero(open_.any(axis=1))
        while len(going):
            rows = np.arange(len(going))[:, None]
            value = np.where(open_[going], near[going], -3.0)
            pick = np.argpartition(-value, some - 1, axis=1)[:, :some]
            followed = open_[going[:, None], pick]
            open_[going[:, None], pick] = False
            next_ids = np.where(followed[:, :, None], links[ids[going[:, None], pick]], -1).reshape(len(going), -1)
            row, place = np.nonzero((next_ids >= 0) & (seen[going[:, None], next_ids] == 0))
            new = next_ids[row, place]
            # A vector that several links lead to counts once: the last number written for it stays.
            number = np.arange(1, len(new) + 1, dtype=np.int32)
            seen[going[row], new] = number
            once = seen[going[row], new] == number
            row, place, new = row[once], place[once], new[once]
            new_ids = np.full(next_ids.shape, -1, dtype=ids.dtype)
            new_near = np.full(next_ids.shape, -2, dtype=near.dtype)
            new_ids[row, place] = new
            new_near[row, place] = np.einsum("nd,nd->n", queries[going[row]], self.vectors[new])
            all_ids = np.hstack([ids[going], new_ids])
            all_near = np.hstack([near[going], new_near])
            all_open = np.hstack([open_[going], new_ids >= 0])
            best = np.argpartition(-all_near, beam - 1, axis=1)[:, :beam]
            ids[going], near[going], open_[going] = all_ids[rows, best], all_near[rows, best], all_open[rows, best]
            going = going[open_[going].any(axis=1)]
        return ids, near

    def audited_beam(self, beam: int = BEAM, seed: int = 1) -> int:
        """The beam, doubled as often as it takes to answer ``RECALL`` of queries that barely link with one vector.

        A query is answered if the nearest vector is found, or if it lies in a
        crowd, as ``links_of`` then compares it with all vectors.
        """
        count, size = self.vectors.shape
        random = np.random.default_rng(seed)
        sample = random.permutation(count)[:AUDITED]
        own = self.vectors[sample].astype(float)
        noise = random.normal(size=own.shape)
        noise -= (noise * own).sum(axis=1, keepdims=True) * own
        length = np.linalg.norm(noise, axis=1, keepdims=True)
        asked = COSINE * own + np.sqrt(1 - COSINE**2) * np.divide(noise, length, out=np.zeros_like(noise), where=length > 1e-9)
        best = (asked.astype(np.float32) @ self.vectors.T).max(axis=1)
        near = self.search(asked, beam)[1]
        alone = ~in_crowd(near)
        near = near[alone]
        while beam < count and (near.max(axis=1) < best[alone] - 1e-5).sum() > (1 - RECALL) * len(asked):
            beam *= 2
            near = self.search(asked[alone], beam)[1]
        return min(beam, count)


def links_of(
    graph: SmallWorld, exact: np.ndarray, copies: np.ndarray, queries: np.ndarray, own: np.ndarray, beam: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How many vectors each query links with, and pairs (query, vector) that join all that do.

    The graph finds the candidates; their cosine, at least ``COSINE``, is taken
    in double precision.  A query in a crowd may have links beyond its beam:
    its beam becomes the whole shard, compared in blocks.  Of those links only
    as many are returned as join the vectors.  ``own`` is each query's own
    place among the vectors, or -1.
    """
    counts = np.zeros(len(queries), dtype=np.int64)
    asked: list[np.ndarray] = []
    found: list[np.ndarray] = []
    wide: list[np.ndarray] = []
    close = COSINE - 1e-4
    for part in np.array_split(np.arange(len(queries)), len(queries) // 256 + 1):
        ids, near = graph.search(queries[part], min(beam, BEAM))
        full = in_crowd(near)
        wide.append(part[full])
        part, ids, near = part[~full], ids[~full], near[~full]
        if beam > BEAM:
            ids, near = graph.search(queries[part], beam)
        row, column = np.nonzero((near >= close) & (ids != own[part][:, None]))
        q, v = part[row], ids[row, column]
        true = np.einsum("ij,ij->i", queries[q], exact[v]) >= COSINE
        np.add.at(counts, q[true], copies[v[true]])
        asked.append(q[true])
        found.append(v[true])
    waiting = np.concatenate(wide)
    anchor = np.arange(len(exact))
    for part in np.array_split(waiting, len(waiting) // 256 + 1):
        hit = queries[part] @ exact.T >= COSINE
        rows = np.flatnonzero(own[part] >= 0)
        hit[rows, own[part][rows]] = False
        counts[part] = hit @ copies
        for query, line in zip(part, hit, strict=True):
            anchors = np.unique(anchor[line])
            if len(anchors) > 1:
                anchor[np.isin(anchor, anchors)] = anchors[0]
            asked.append(np.full(len(anchors), query))
            found.append(anchors)
    return counts, np.concatenate(asked), np.concatenate(found)


def _build(nodes: pd.DataFrame) -> pd.DataFrame:
    nodes = nodes.sort_values("vec_id", ignore_index=True)
    graph = SmallWorld.build(unit_rows(np.array(nodes["embedding"].tolist(), dtype=float)))
    nodes = nodes.iloc[graph.order].reset_index(drop=True)
    links = np.hstack(graph.links[::-1])
    return nodes.assign(level=graph.levels, links=[row.tobytes() for row in links], beam=graph.audited_beam())


def _load(nodes: pd.DataFrame, vectors: np.ndarray) -> SmallWorld:
    links = np.array([np.frombuffer(row, dtype=np.int32) for row in nodes["links"]])
    upper = links.shape[1] // NEIGHBOURS - 2
    parts = np.split(links, [NEIGHBOURS * k for k in range(1, upper + 1)], axis=1)
    return SmallWorld(vectors, nodes["level"].to_numpy(), parts[::-1])


def _search(nodes: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
    """For each query its links into the graph, and what its links and others join in this task."""
    if nodes.empty or queries.empty:
        return pd.DataFrame({"vec_id": [], "links": [], "component": []}).astype("int64")
    nodes = nodes.sort_values(["level", "vec_id"], ascending=[False, True], ignore_index=True)
    vectors = unit_rows(np.array(nodes["embedding"].tolist(), dtype=float))
    asked = unit_rows(np.array(queries["embedding"].tolist(), dtype=float))
    query_ids, node_ids = queries["vec_id"].to_numpy(), nodes["vec_id"].to_numpy()
    own = pd.Index(node_ids).get_indexer(query_ids)
    counts, q, v = links_of(
        _load(nodes, vectors), vectors, nodes["copies"].to_numpy(), asked, own, int(nodes["beam"].iloc[0])
    )
    ids = np.unique(np.concatenate([query_ids, node_ids[v]]))
    a, b = np.searchsorted(ids, query_ids[q]), np.searchsorted(ids, node_ids[v])
    joined = np.arange(len(ids))
    while True:
        least = joined.copy()
        np.minimum.at(least, a, joined[b])
        np.minimum.at(least, b, joined[a])
        least = least[least]
        if (least == joined).all():
            break
        joined = least
    links = np.zeros(len(ids), dtype=np.int64)
    links[np.searchsorted(ids, query_ids)] = counts
    return pd.DataFrame({"vec_id": ids, "links": links, "component": ids[joined]})


def _usable(embedding: Column) -> Column:
    """Whether a vector has a direction: only finite numbers, and one that is not 0."""
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(embedding, lambda x: x != 0), F.lit(False))


def link_vectors(vectors: DataFrame) -> DataFrame:
    """The links and the component of each vector, within its label, by a cosine of at least ``COSINE``.

    Returns vec_id, n_links, component_id and kept.  A vector without label or
    direction (missing, empty, all 0, or with a missing or non-finite number)
    links with nothing; nor do vectors of different length.

    Equal vectors are one from the start, with their count.  Those of a label
    are dealt to shards of about ``SHARD``; each shard gets a graph, whose beam
    is widened until an audit finds the vectors it should, and each vector is
    looked up in every shard of its label.  A task returns a row per vector,
    never its pairs.
    """
    rows = vectors.select("vec_id", F.col("label").cast("int").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = rows.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & _usable(F.col("embedding")))
    same = ["label", "size", "h0", "h1"]
    hashed = usable.withColumns(
        {"size": F.size("embedding"), "h0": F.xxhash64(F.lit(0), "embedding"), "h1": F.xxhash64(F.lit(1), "embedding")}
    )
    firsts = hashed.groupBy(*same).agg(
        F.min("vec_id").alias("first"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")
    ).checkpoint()
    counts = firsts.groupBy("label", "size").agg(F.count(F.lit(1)).alias("count"))
    dealt = firsts.join(counts, ["label", "size"]).select(
        "label", "size", F.col("first").alias("vec_id"), "copies", "embedding",
        F.ceil(F.col("count") / SHARD).cast("int").alias("shards"), F.ceil(F.col("count") / QUERIES).cast("int").alias("blocks"),
    )
    hashed_id = F.xxhash64("vec_id")
    nodes = dealt.withColumn("shard", F.pmod(hashed_id, "shards").cast("int"))
    schema = NODES + ", blocks int"
    graphs = (
        nodes.select(*KEY, "vec_id", "copies", "embedding", "blocks").groupBy(*KEY)
        .applyInPandas(lambda pdf: _build(pdf)[[c.split()[0] for c in schema.split(", ")]], schema).checkpoint()
    )
    asked = dealt.select(
        "label", "size", "vec_id", "embedding", F.pmod(hashed_id, "blocks").cast("int").alias("block"),
        F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard"),
    )
    spread = graphs.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    found = (
        spread.groupBy(*KEY, "block").cogroup(asked.groupBy(*KEY, "block")).applyInPandas(_search, FOUND).checkpoint()
    )
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("vec_id").alias("a"), F.col("component").alias("b")))
    of_first = (
        firsts.drop("embedding").join(links, F.col("first") == F.col("vec_id"), "left").drop("vec_id")
        .join(joined, F.col("first") == F.col("id"), "left")
        .select(*same, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "first").alias("component_id"))
    )
    linked = hashed.select("vec_id", *same).join(of_first, same).select("vec_id", "n_links", "component_id")
    alone = rows.where(~(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & _usable(F.col("embedding")))).select(
        "vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")
    )
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The links and components of all embeddings of the folder."""
    return link_vectors(table(spark, folder, "embeddings"))
