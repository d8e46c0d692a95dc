"""Embeddings: current feature table, nearest neighbours, selection metrics,
coverage buckets, near-duplicate pairs and approximate neighbours.

All-pairs similarity is the one quadratic piece. It is computed in tiles:
inside each dataset, vectors are hashed into a few blocks, and every pair of
blocks (i <= j) meets in exactly one task, which keeps the top-k per row for
both sides. A vector is copied once for each block of its dataset, so there are only as many
blocks as it takes to spread the work, however many vectors there are, up to the size that a task can hold.
A task compares its blocks piece by piece: a float32 matrix product, whose rounding
error is bounded, finds the few pairs that can matter, and float64 scores them.
Per-sample candidates (at most ``blocks x k``) are then merged with a
``row_number`` window.

Cosine follows the platform rule: the dot product over the positions both
vectors have, divided by the product of both full-length norms, 0 when either
norm is 0. Vectors are scaled by their own full norm and zero-padded to a
common length, so one matrix product gives exactly that value.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kurate.session import checkpointed

PAIR_SCHEMA = T.StructType(
    [
        T.StructField("sample_id", T.LongType()),
        T.StructField("neighbour_id", T.LongType()),
        T.StructField("score", T.DoubleType()),
    ]
)

#: Rows that a block has at least, where its group has as many.
DEFAULT_BLOCK_ROWS = 2048
#: Blocks of a group that stands alone, and so copies of each vector, while no block exceeds LARGEST_BLOCK rows.
MAX_BLOCKS = 6
#: Two blocks of so many rows fit in a task's memory.
LARGEST_BLOCK = 131_072
#: Rows and columns of the pieces in which two blocks are compared.
PIECE = (512, 2048)
#: Pairs that wait for their exact score in one side of a tile.
MAX_WAITING = 2_000_000
# Cells per hash table are capped at 2^16; larger datasets get larger cells,
# which the tile kernel splits into blocks.
MAX_HASH_BITS = 16
MAX_HASH_TABLES = 16


# ---------------------------------------------------------------- features


def upsert_sample_features(sample_features: DataFrame) -> DataFrame:
    """One current embedding per sample: newest ``computed_at`` (null is
    oldest), then greater ``embed_model`` (null lowest), then the greater
    vector in element order. Idempotent: merging the result again, alone or
    with the log, changes nothing."""
    best = sample_features.groupBy("sample_id").agg(
        F.max(F.struct("computed_at", "embed_model", "embedding")).alias("_b")
    )
    return best.select("sample_id", "_b.embedding", "_b.embed_model", "_b.computed_at")


def embedding_candidates(
    samples: DataFrame, sample_features: DataFrame, embed_model: str = "enc-small-v2", force: bool = False
) -> DataFrame:
    """Per sample: 'current' (already embedded with ``embed_model``), 'no_image'
    or 'compute', with the URI an embedding run would read."""
    cur = upsert_sample_features(sample_features).select("sample_id", F.col("embed_model").alias("_model"))
    x = samples.select("sample_id", "dataset_id", "image_uris").join(cur, "sample_id", "left")
    current = F.lit(False) if force else F.coalesce(F.col("_model") == F.lit(embed_model), F.lit(False))
    action = F.when(current, "current").when(F.size("image_uris") == 0, "no_image").otherwise("compute")
    return x.select("sample_id", "dataset_id", action.alias("action"), F.try_element_at("image_uris", F.lit(1)).alias("uri"))


def vector_norm(vec: Column) -> Column:
    return F.sqrt(F.aggregate(vec, F.lit(0.0).cast("double"), lambda acc, x: acc + x.cast("double") * x.cast("double")))


def current_vectors(samples: DataFrame, sample_features: DataFrame) -> DataFrame:
    """(dataset_id, sample_id, embedding, norm) for samples with a non-empty
    current vector; the dataset is the sample's."""
    cur = upsert_sample_features(sample_features).select("sample_id", "embedding")
    v = cur.join(samples.select("sample_id", "dataset_id"), "sample_id", "inner").where(F.size("embedding") > 0)
    return v.select("dataset_id", "sample_id", "embedding", vector_norm(F.col("embedding")).alias("norm"))


def cosine(a: Column, b: Column) -> Column:
    """Cosine of two array columns (common-prefix dot over full norms, 0 if a norm is 0)."""
    dot = F.aggregate(
        F.zip_with(a, b, lambda x, y: x.cast("double") * y.cast("double")),
        F.lit(0.0).cast("double"),
        lambda acc, z: acc + F.coalesce(z, F.lit(0.0)),
    )
    na, nb = vector_norm(a), vector_norm(b)
    return F.when((na == 0) | (nb == 0), F.lit(0.0)).otherwise(dot / (na * nb))


def l2_normalize(vec: Column) -> Column:
    n = vector_norm(vec)
    return F.when(n == 0, F.transform(vec, lambda x: x.cast("double"))).otherwise(
        F.transform(vec, lambda x: x.cast("double") / n)
    )


# ---------------------------------------------------------------- tiles


def _unit_matrix(emb: pd.Series, norm: pd.Series, width: int) -> np.ndarray:
    """Stack vectors scaled by their full norm, zero-padded to ``width``."""
    m = np.zeros((len(emb), max(width, 1)), dtype=np.float64)
    for i, e in enumerate(emb):
        if len(e):
            m[i, : len(e)] = e
    nv = norm.to_numpy(dtype=np.float64)
    scale = np.divide(1.0, nv, out=np.zeros_like(nv), where=nv > 0)
    return m * scale[:, None]


def _row_topk(scores: np.ndarray, row_ids: np.ndarray, col_ids: np.ndarray, k: int, threshold: float | None):
    """Per row, the k best columns by (score desc, id asc); or, with a
    threshold, every column at or above it. Returns three flat arrays."""
    if scores.size == 0:
        e = np.empty(0)
        return e.astype(np.int64), e.astype(np.int64), e
    if threshold is not None:
        r, c = np.nonzero(scores >= threshold)
        return row_ids[r], col_ids[c], scores[r, c]
    kk = min(k, scores.shape[1])
    # Every column scoring at least the row's k-th best is a candidate, so
    # ties at the boundary are resolved by id below, not by partition order.
    kth = -np.partition(-scores, kk - 1, axis=1)[:, kk - 1]
    r, c = np.nonzero(scores >= kth[:, None])
    s = scores[r, c]
    order = np.lexsort((col_ids[c], -s, r))
    r, c, s = r[order], c[order], s[order]
    starts = np.searchsorted(r, np.arange(scores.shape[0]))
    pos = np.arange(len(r)) - starts[r]
    keep = pos < kk
    return row_ids[r[keep]], col_ids[c[keep]], s[keep]


class _Block:
    """The vectors of one side of a tile: ids, values, 1 / norm, and float32 unit vectors."""

    def __init__(self, rows: pd.DataFrame, width: int):
        self.ids = rows["sample_id"].to_numpy(dtype=np.int64)
        double = any(getattr(e, "dtype", None) == np.float64 for e in rows["embedding"])
        self.values = np.zeros((len(rows), max(width, 1)), dtype=np.float64 if double else np.float32)
        for i, e in enumerate(rows["embedding"]):
            self.values[i, : len(e)] = e
        norm = rows["norm"].to_numpy(dtype=np.float64)
        self.zero = norm == 0
        self.scale = np.divide(1.0, norm, out=np.zeros_like(norm), where=norm > 0)
        self.unit = np.empty(self.values.shape, dtype=np.float32)
        for at in range(0, len(rows), PIECE[1]):
            self.unit[at : at + PIECE[1]] = self.exact(slice(at, at + PIECE[1]))

    def exact(self, at) -> np.ndarray:
        """Unit vectors in float64."""
        return self.values[at] * self.scale[at][:, None]


def _cosines(a: _Block, at: np.ndarray, b: _Block, other: np.ndarray) -> np.ndarray:
    """Exact cosines of the pairs (a[at], b[other])."""
    step = 32_768
    parts = [np.einsum("ij,ij->i", a.exact(at[i : i + step]), b.exact(other[i : i + step])) for i in range(0, len(at), step)]
    return np.concatenate(parts) if parts else np.empty(0)


def _where(hits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the few true cells of a matrix in either memory order."""
    if not hits.flags.c_contiguous:
        return _where(hits.T)[::-1]
    flat = hits.ravel()
    if len(flat) % 8:
        return np.divmod(np.flatnonzero(flat), hits.shape[1])
    # Eight cells at a time, since most are false.
    some = np.flatnonzero(flat.view(np.uint64))
    word, cell = np.nonzero(flat.reshape(-1, 8)[some])
    return np.divmod(some[word] * 8 + cell, hits.shape[1])


def _least_cosines(a: _Block, b: _Block, k: int) -> np.ndarray:
    """For every vector of ``a`` a float32 cosine that ``k`` others of ``b`` reach: the k-th best in a part of ``b``."""
    least = np.full(len(a.ids), -np.inf, dtype=np.float32)
    part = min(len(b.ids), max(PIECE[1], len(b.ids) // 16))
    if part >= k:
        for i in range(0, len(a.ids), PIECE[0]):
            near = a.unit[i : i + PIECE[0]] @ b.unit[:part].T
            near[np.isnan(near) | (a.ids[i : i + PIECE[0], None] == b.ids[None, :part])] = -np.inf
            least[i : i + PIECE[0]] = np.partition(near, part - k, axis=1)[:, part - k]
    return least


class _Best:
    """The ``k`` best neighbours that the vectors of ``a`` have found among those of ``b``.

    Pairs whose float32 cosine can still matter wait until there are many of them; float64 then
    scores only those that no ``k`` others of the same vector surpass."""

    def __init__(self, a: _Block, b: _Block, k: int, slack: float):
        self.a, self.b, self.k, self.slack = a, b, k, slack
        self.scores = np.full((len(a.ids), k), -np.inf)
        self.found = np.full((len(a.ids), k), np.iinfo(np.int64).max)
        self.least = _least_cosines(a, b, k) - np.float32(2 * slack)
        self.waiting, self.count = [], 0
        # A zero vector has cosine 0 with everything, so the smallest ids are its neighbours.
        if a.zero.any():
            self.least[a.zero] = np.inf
            lowest = np.sort(b.ids[np.isfinite(b.unit).all(axis=1)])[: k + 1]
            for row in np.flatnonzero(a.zero):
                ids = lowest[lowest != a.ids[row]][:k]
                self.scores[row, : len(ids)], self.found[row, : len(ids)] = 0.0, ids

    def offer(self, near: np.ndarray, rows: slice, columns: slice) -> None:
        """Take in a piece, given its float32 cosines ``near``."""
        hits = near >= self.least[rows][:, None]
        count = np.count_nonzero(hits)
        if count > 4 * self.k * len(near):
            # Many equal scores.
            exact = self.a.exact(rows) @ self.b.exact(columns).T
            exact[np.isnan(exact) | (self.a.ids[rows][:, None] == self.b.ids[columns][None, :])] = -np.inf
            at, ids, scores = _row_topk(exact, np.arange(len(near)), self.b.ids[columns], self.k, None)
            at = at + rows.start
            kept = np.isfinite(scores) & ~self.a.zero[at]
            self._merge(at[kept], ids[kept], scores[kept])
        elif count:
            at, other = _where(hits)
            self.waiting.append((at + rows.start, other + columns.start, near[at, other]))
            self.count += count
            if self.count > MAX_WAITING:
                self._score()

    def _score(self) -> None:
        """Merge the waiting pairs."""
        if not self.waiting:
            return
        at, other, near = (np.concatenate(x) for x in zip(*self.waiting))
        self.waiting, self.count = [], 0
        kept = self.a.ids[at] != self.b.ids[other]
        at, other, near = at[kept], other[kept], near[kept]
        # By row, then from the highest cosine down.
        order = np.argsort((at << 32) + ((2 - near.astype(np.float64)) * 2**29).astype(np.int64))
        at, other, near = at[order], other[order], near[order]
        begin = np.flatnonzero(np.diff(at, prepend=-1))
        size = np.diff(begin, append=len(at))
        kth = near[np.minimum(begin + self.k, len(at)) - 1]
        kept = near >= np.repeat(np.where(size >= self.k, kth - np.float32(2 * self.slack), -np.inf), size)
        at, other = at[kept], other[kept]
        self._merge(at, self.b.ids[other], _cosines(self.a, at, self.b, other))

    def _merge(self, at: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        rows = np.unique(at)
        at = np.concatenate([np.repeat(rows, self.k), at])
        ids = np.concatenate([self.found[rows].ravel(), ids])
        scores = np.concatenate([self.scores[rows].ravel(), scores])
        order = np.lexsort((ids, -scores, at))
        at = at[order]
        order = order[np.arange(len(at)) - np.searchsorted(at, at) < self.k]
        self.scores[rows], self.found[rows] = scores[order].reshape(-1, self.k), ids[order].reshape(-1, self.k)
        self.least[rows] = np.maximum(self.least[rows], (self.scores[rows, -1] - 2 * self.slack).astype(np.float32))

    def rows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        self._score()
        row, rank = np.nonzero(np.isfinite(self.scores))
        return self.a.ids[row], self.found[row, rank], self.scores[row, rank]


def _pieces(a: _Block, b: _Block):
    """Float32 cosines of two blocks, piece by piece, with the rows and columns of each.

    A block meets itself in the pieces on its diagonal and those right of it, so each pair is computed once."""
    for i in range(0, len(a.ids), PIECE[0]):
        rows, begin = slice(i, i + PIECE[0]), 0
        if a is b:
            yield a.unit[rows] @ a.unit[rows].T, rows, rows
            begin = rows.stop
        for j in range(begin, len(b.ids), PIECE[1]):
            columns = slice(j, j + PIECE[1])
            yield a.unit[rows] @ b.unit[columns].T, rows, columns


def _tile_fn(k: int, threshold: float | None, carried: str | None = None):
    """The per-tile function: the best neighbours per row, or with a threshold every pair at or above it.
    With ``carried``, each neighbour brings its value of that column."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        width = max((len(e) for e in pdf["embedding"]), default=0)
        # Far above the rounding errors of a float32 cosine.
        slack = (width + 16) * 2.0**-23
        diagonal, emit_b = bool(pdf["_diag"].iloc[0]), bool(pdf["_both"].iloc[0])
        a = _Block(pdf[pdf["_side"] == 0], width)
        b = a if diagonal else _Block(pdf[pdf["_side"] == 1], width)
        if threshold is None:
            best = [_Best(a, b, k, slack)] + ([_Best(b, a, k, slack)] if emit_b else [])
            for near, rows, columns in _pieces(a, b):
                best[0].offer(near, rows, columns)
                if emit_b or (diagonal and columns != rows):
                    best[-1].offer(near.T, columns, rows)
            found = [x.rows() for x in best]
        else:
            found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
            for near, rows, columns in _pieces(a, b):
                at, other = _where(near >= np.float32(threshold - slack))
                at, other = at + rows.start, other + columns.start
                once = at < other if diagonal else a.ids[at] != b.ids[other]
                at, other = at[once], other[once]
                scores = _cosines(a, at, b, other)
                kept = scores >= threshold
                found.append((a.ids[at[kept]], b.ids[other[kept]], scores[kept]))
        pairs = pd.DataFrame({name: np.concatenate(x) for name, x in zip(PAIR_SCHEMA.names, zip(*found))})
        if carried:
            values = pdf.drop_duplicates("sample_id").set_index("sample_id")[carried]
            pairs[carried] = values.reindex(pairs["neighbour_id"]).to_numpy()
        return pairs

    return run


def compute_partitions(df: DataFrame) -> int:
    """Task count for compute-heavy grouped steps: a few tasks per core.

    Shuffles feeding matrix products are small in bytes but long in CPU, so
    they are not left to byte-based coalescing."""
    return max(8, df.sparkSession.sparkContext.defaultParallelism * 4)


def _blocked(vectors: DataFrame, group_cols: list[str], block_rows: int) -> DataFrame:
    """Attach a block number per group: blocks of about ``block_rows`` rows,
    assigned by hashing the sample id."""
    sizes = vectors.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    nb = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(block_rows))).cast("int")
    return vectors.join(sizes, group_cols).withColumn("_nb", nb).withColumn(
        "_blk", F.pmod(F.xxhash64("sample_id"), F.col("_nb")).cast("int")
    )


def _tiled(vectors: DataFrame, group_cols: list[str], block_rows: int) -> DataFrame:
    """Attach a block number per group. Blocks are about so large that a tile holds one part in ``MAX_BLOCKS`` squared of all
    pairs, but at most ``LARGEST_BLOCK`` rows: groups are cut, and their vectors copied, only where that spreads the work."""
    # The joins below drop vectors without a group. Dropped here too, they leave a single plan of the sizes, which then runs once.
    for name in group_cols:
        vectors = vectors.where(F.col(name).isNotNull())
    sizes = vectors.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    # Exact, so that blocks are the same each time they are computed.
    pairs = sizes.agg(F.sum(F.col("_n").cast("decimal(18,0)") * F.col("_n")).alias("_pairs"))
    rows = F.greatest(F.lit(block_rows), F.sqrt(F.col("_pairs").cast("double")) / MAX_BLOCKS)
    blocks = F.greatest(F.lit(1), F.round(F.col("_n") / rows), F.ceil(F.col("_n") / max(block_rows, LARGEST_BLOCK)))
    sizes = sizes.crossJoin(F.broadcast(pairs)).select(*group_cols, blocks.cast("int").alias("_nb"))
    # One row per dataset is small; cells of a hash table can be many.
    return vectors.join(F.broadcast(sizes) if group_cols == ["dataset_id"] else sizes, group_cols).withColumn(
        "_blk", F.pmod(F.xxhash64("sample_id"), F.col("_nb")).cast("int")
    )


def all_tiles(tiled: DataFrame, group_cols: list[str], carried: str | None = None) -> DataFrame:
    """Copies of every vector for each tile (``_ti`` <= ``_tj``) of its group: on the left
    side (0) where it owns the smaller block, else on the right one (1)."""
    vector = [*group_cols, "sample_id", "embedding", "norm", *([carried] if carried else [])]
    copies = tiled.select(*vector, "_blk", F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("_other"))
    return copies.select(
        *vector,
        F.least("_blk", "_other").alias("_ti"),
        F.greatest("_blk", "_other").alias("_tj"),
        F.when(F.col("_blk") <= F.col("_other"), 0).otherwise(1).alias("_side"),
    )


def all_pairs_topk(
    vectors: DataFrame,
    k: int | None = 5,
    group_cols: list[str] | None = None,
    threshold: float | None = None,
    block_rows: int = DEFAULT_BLOCK_ROWS,
    carried: str | None = None,
) -> DataFrame:
    """Candidate neighbour rows for every vector within its group.

    With ``k`` each returned row is among the k best of its sample within one
    tile (merge with :func:`rank_candidates`); with ``threshold`` every pair at
    or above it, once, as (smaller id, larger id). ``carried`` names a column of
    ``vectors`` whose value for the neighbour each row shall have."""
    group_cols = group_cols or ["dataset_id"]
    columns = [*group_cols, "sample_id", "embedding", "norm", *([carried] if carried else [])]
    rep = all_tiles(_tiled(vectors.select(*columns), group_cols, block_rows), group_cols, carried)
    rep = rep.withColumn("_both", F.col("_ti") != F.col("_tj")).withColumn("_diag", F.col("_ti") == F.col("_tj"))
    tiles = [*group_cols, "_ti", "_tj"]
    rep = rep.repartition(compute_partitions(rep), *tiles)
    schema = T.StructType([*PAIR_SCHEMA, *([vectors.schema[carried]] if carried else [])])
    return rep.groupBy(*tiles).applyInPandas(_tile_fn(k or 1, threshold, carried), schema)


def query_topk(
    queries: DataFrame, vectors: DataFrame, k: int, group_cols: list[str] | None = None,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Candidate rows for query vectors against every vector of their group;
    only the query side is scored."""
    group_cols = group_cols or ["dataset_id"]
    cols = [*group_cols, "sample_id", "embedding", "norm"]
    q = _tiled(queries.select(*cols), group_cols, block_rows).select(
        *cols, F.col("_blk").alias("_qb"), F.col("_nb").alias("_qn")
    )
    c = _tiled(vectors.select(*cols), group_cols, block_rows)
    q_blocks = q.select(*group_cols, "_qn").distinct()
    left = q.join(c.select(*group_cols, "_nb").distinct(), group_cols).select(
        *cols, F.col("_qb").alias("_ti"), F.explode(F.sequence(F.lit(0), F.col("_nb") - 1)).alias("_tj"),
        F.lit(0).alias("_side"),
    )
    right = c.join(q_blocks, group_cols).select(
        *cols, F.explode(F.sequence(F.lit(0), F.col("_qn") - 1)).alias("_ti"), F.col("_blk").alias("_tj"),
        F.lit(1).alias("_side"),
    )
    rep = left.unionByName(right).withColumn("_both", F.lit(False)).withColumn("_diag", F.lit(False))
    tiles = [*group_cols, "_ti", "_tj"]
    rep = rep.repartition(compute_partitions(rep), *tiles)
    return rep.groupBy(*tiles).applyInPandas(_tile_fn(k, None), PAIR_SCHEMA)


def rank_candidates(
    candidates: DataFrame, k: int, key: str = "sample_id", distinct: bool = True, carried: str | None = None
) -> DataFrame:
    """Best ``k`` neighbours per sample by (score desc, neighbour asc).

    ``distinct=False`` skips the de-duplication when every (sample, neighbour)
    pair is known to occur once (the exact tiling guarantees it); only then can
    a ``carried`` column be kept."""
    dedup = candidates.groupBy(key, "neighbour_id").agg(F.max("score").alias("score")) if distinct else candidates
    w = Window.partitionBy(key).orderBy(F.col("score").desc(), F.col("neighbour_id").asc())
    return (
        dedup.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select(key, F.col("rank").cast("int"), "neighbour_id", "score", *([carried] if carried else []))
    )


# ---------------------------------------------------------------- queries


def nearest_neighbours(
    vectors: DataFrame, k: int = 5, block_rows: int = DEFAULT_BLOCK_ROWS, carried: str | None = None
) -> DataFrame:
    """The k most similar other samples of the same dataset, for every vector.

    ``carried`` names a column of ``vectors``, such as a label, that each neighbour
    brings along; this saves a join of all neighbours."""
    return rank_candidates(all_pairs_topk(vectors, k, block_rows=block_rows, carried=carried), k, distinct=False, carried=carried)


def similarity_search(
    vectors: DataFrame, query_ids: DataFrame | None, k: int = 5, block_rows: int = DEFAULT_BLOCK_ROWS
) -> DataFrame:
    """Top-k neighbours of the listed query samples over their whole dataset.

    ``query_ids`` is a one-column DataFrame of sample ids (duplicates ignored);
    queries without a vector give no rows. With None every vector is a query, and
    each pair of vectors is compared once for both."""
    if query_ids is None:
        found = all_pairs_topk(vectors, k, block_rows=block_rows)
    else:
        q = vectors.join(query_ids.select(F.col(query_ids.columns[0]).alias("sample_id")).distinct(), "sample_id", "left_semi")
        found = query_topk(q, vectors, k, block_rows=block_rows)
    ranked = rank_candidates(found, k, distinct=False)
    return ranked.select(F.col("sample_id").alias("query_id"), "rank", "neighbour_id", "score")


def _clamp01(c: Column) -> Column:
    return F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0))


def selection_scores(vectors: DataFrame, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """Uniqueness (1 - best of top 5) and representativeness (mean of top 10),
    both clamped to [0, 1] and rounded to 4 decimals, from one k=10 pass."""
    nn = nearest_neighbours(vectors, 10, block_rows)
    agg = nn.groupBy("sample_id").agg(
        F.max(F.when(F.col("rank") <= 5, F.col("score"))).alias("_best"),
        F.avg("score").alias("_mean"),
    )
    x = vectors.select("sample_id", "dataset_id").join(agg, "sample_id", "left")
    return x.select(
        "sample_id",
        "dataset_id",
        F.when(F.col("_best").isNull(), F.lit(1.0)).otherwise(F.round(1.0 - _clamp01(F.col("_best")), 4)).alias("uniqueness"),
        F.when(F.col("_mean").isNull(), F.lit(0.0)).otherwise(F.round(_clamp01(F.col("_mean")), 4)).alias("representativeness"),
    )


def _hyperplanes(seed: int, tables: int, bits: int, width: int) -> np.ndarray:
    """Gaussian hyperplane normals, the same on every executor for a given
    (seed, width): shape (tables, bits, width)."""
    return np.random.default_rng([seed, width]).standard_normal((tables, bits, width))


def _simhash_fn(seed: int, tables: int):
    """Per Arrow batch: one matrix product per vector width gives every
    table's sign bits; each vector is emitted once per table with its cell."""

    def run(batches):
        for pdf in batches:
            out = []
            widths = pdf["embedding"].map(len).to_numpy()
            for width in np.unique(widths):
                part = pdf[widths == width]
                m = np.stack(part["embedding"].to_numpy()).astype(np.float64)
                planes = _hyperplanes(seed, tables, MAX_HASH_BITS, int(width))
                signs = np.einsum("nw,tbw->tnb", m, planes) > 0
                h = part["_h"].to_numpy()
                weights = (1 << np.arange(MAX_HASH_BITS)).astype(np.int64)
                mask = np.arange(MAX_HASH_BITS)[None, :] < h[:, None]
                for t in range(tables):
                    cell = (signs[t] & mask).astype(np.int64) @ weights
                    # An uncut dataset is one cell in every table; one is enough.
                    use = (h > 0) | (t == 0)
                    out.append(part.loc[use, ["dataset_id", "sample_id", "embedding", "norm"]].assign(_table=t, _cell=cell[use]))
            if out:
                yield pd.concat(out, ignore_index=True)

    return run


CELL_SCHEMA = T.StructType(
    [
        T.StructField("dataset_id", T.LongType()),
        T.StructField("sample_id", T.LongType()),
        T.StructField("embedding", T.ArrayType(T.FloatType())),
        T.StructField("norm", T.DoubleType()),
        T.StructField("_table", T.IntegerType()),
        T.StructField("_cell", T.LongType()),
    ]
)


def _choose_cells(pairs: pd.DataFrame, sizes: pd.DataFrame, least: int, recall: float, seed: int) -> tuple[int, int]:
    """The cheapest (cell size as a power of two, number of tables) that keeps
    at least ``recall`` of the true neighbour ``pairs`` together in some cell.

    ``pairs`` has both embeddings (a, b) and the dataset's size as a power of two; ``sizes`` has
    the number of vectors for each such power."""
    largest = max(least, int(sizes["power"].max()))
    together = np.zeros((len(pairs), MAX_HASH_TABLES, MAX_HASH_BITS + 1), bool)
    together[:, :, 0] = True
    widths = pairs["a"].map(len).to_numpy()
    alike = widths == pairs["b"].map(len).to_numpy()
    for width in np.unique(widths[alike]):
        at = np.flatnonzero(alike & (widths == width))
        planes = _hyperplanes(seed, MAX_HASH_TABLES, MAX_HASH_BITS, int(width))
        a, b = (np.einsum("nw,tbw->ntb", np.stack(pairs[side].to_numpy()[at]).astype(np.float64), planes) > 0 for side in "ab")
        together[at, :, 1:] = np.logical_and.accumulate(a == b, axis=2)
    met = np.logical_or.accumulate(together, axis=1)
    options = []
    for cell in range(least, largest + 1):
        bits = np.clip(pairs["power"].to_numpy() - cell, 0, MAX_HASH_BITS)
        found = met[np.arange(len(pairs)), :, bits].mean(axis=0)
        cut = np.clip(sizes["power"] - cell, 0, MAX_HASH_BITS)
        for tables in range(1, MAX_HASH_TABLES + 1):
            if found[tables - 1] >= recall:
                work = (sizes["rows"] * 2.0 ** (sizes["power"] - cut) * np.where(cut > 0, tables, 1)).sum()
                options.append((work, cell, tables))
    return min(options)[1:]


def approx_nearest_neighbours(
    vectors: DataFrame,
    k: int = 10,
    recall: float = 0.95,
    cell_rows: int = 1024,
    sample_rows: int = 512,
    seed: int = 17,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Approximate top-k by random-hyperplane hashing (SimHash).

    Hash tables cut each dataset into 2^h cells; candidates are the vectors
    sharing a cell in any table, scored exactly with the tile kernel and merged.
    How many tables, and how small the cells (at least ``cell_rows``), follows from the data:
    the true neighbours of ``sample_rows`` vectors are searched exactly, and the
    cheapest setting that finds a share ``recall`` of them is used. Well clustered vectors get
    small cells; for vectors without structure nothing short of the exact search may do, which is then run.
    A cell that collects many vectors (copies) is split into blocks like any group."""
    vectors = checkpointed(vectors.select("dataset_id", "sample_id", "embedding", "norm"))
    sizes = vectors.groupBy("dataset_id").agg(F.floor(F.log2(F.count(F.lit(1)))).cast("int").alias("power"), F.count(F.lit(1)).alias("_n"))
    v = vectors.select("dataset_id", "sample_id", "embedding", "norm").join(sizes, "dataset_id")
    least = int(np.log2(cell_rows))
    cell, tables = least, 1
    chosen = v.where(F.col("power") > least).select("sample_id").orderBy(F.xxhash64("sample_id"), "sample_id").limit(sample_rows)
    near = similarity_search(vectors, chosen, k, block_rows=block_rows)
    ends = v.select(F.col("sample_id").alias("query_id"), F.col("embedding").alias("a"), "power")
    others = v.select(F.col("sample_id").alias("neighbour_id"), F.col("embedding").alias("b"))
    # At most sample_rows * k pairs.
    pairs = near.join(ends, "query_id").join(others, "neighbour_id").select("a", "b", "power").toPandas()
    if len(pairs):
        rows = sizes.groupBy("power").agg(F.sum("_n").alias("rows")).toPandas()
        cell, tables = _choose_cells(pairs, rows, least, recall, seed)
    bits = F.least(F.greatest(F.col("power") - cell, F.lit(0)), F.lit(MAX_HASH_BITS))
    cells = v.withColumn("_h", bits).drop("power", "_n").mapInPandas(_simhash_fn(seed, tables), CELL_SCHEMA)
    found = all_pairs_topk(cells, k, group_cols=["dataset_id", "_table", "_cell"], block_rows=block_rows)
    return rank_candidates(found, k, distinct=tables > 1)


def coverage_buckets(vectors: DataFrame, current_labels: DataFrame, top: int = 5) -> DataFrame:
    """Coarse buckets of the first embedding element per dataset, their
    dominant current label and a review hint; the ``top`` largest buckets."""
    b = vectors.select(
        "dataset_id", "sample_id",
        F.concat(F.lit("c"), F.floor(F.abs(F.element_at("embedding", 1).cast("double")) * 10).cast("long").cast("string")).alias("bucket"),
    )
    lab = current_labels.select("sample_id", F.when(F.col("label") != "", F.col("label")).alias("label"))
    x = b.join(lab, "sample_id", "left")
    sizes = x.groupBy("dataset_id", "bucket").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= 3)
    per_label = x.where(F.col("label").isNotNull()).groupBy("dataset_id", "bucket", "label").agg(
        F.count(F.lit(1)).alias("n")
    )
    dominant = per_label.groupBy("dataset_id", "bucket").agg(
        F.min_by(F.struct("label", "n"), F.struct(-F.col("n"), F.col("label"))).alias("_d"),
    )
    y = sizes.join(dominant, ["dataset_id", "bucket"], "left")
    ratio = F.when(F.col("_d.label").isNull(), F.lit(0.0)).otherwise(F.col("_d.n") / F.col("size"))
    hint = (
        F.when(F.col("_d.label").isNull(), F.lit("cluster has embeddings but no annotations yet"))
        .when(ratio < 0.6, F.lit("cluster mixes labels; boundary review recommended"))
        .otherwise(F.format_string("cluster mostly '%s'", F.col("_d.label")))
    )
    w = Window.partitionBy("dataset_id").orderBy(F.col("size").desc(), F.col("bucket").asc())
    return (
        y.select("dataset_id", "bucket", "size", F.col("_d.label").alias("dominant_label"), ratio.alias("dominant_ratio"),
                 hint.alias("hint"))
        .withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("dataset_id", F.col("rank").cast("int"), "bucket", F.col("size").cast("long"), "dominant_label",
                "dominant_ratio", "hint")
    )


# Plain-SQL forms (quadratic self-joins), kept as the reference for tests.
_VEC_SQL = """
cur AS (SELECT sample_id, embedding FROM (SELECT *, row_number() OVER (PARTITION BY sample_id
          ORDER BY computed_at DESC NULLS LAST, embed_model DESC NULLS LAST, embedding DESC) rn FROM sample_features) WHERE rn = 1),
v AS (SELECT s.dataset_id, c.sample_id, CAST(c.embedding AS DOUBLE[]) AS e,
        sqrt(list_sum(list_transform(CAST(c.embedding AS DOUBLE[]), lambda x: x * x))) AS n
      FROM cur c JOIN samples s ON s.sample_id = c.sample_id WHERE len(c.embedding) > 0),
p AS (SELECT a.dataset_id, a.sample_id, b.sample_id AS neighbour_id,
        CASE WHEN a.n = 0 OR b.n = 0 THEN 0.0 ELSE
          list_sum(list_transform(range(1, least(len(a.e), len(b.e)) + 1), lambda i: a.e[i] * b.e[i])) / (a.n * b.n) END AS score
      FROM v a JOIN v b ON a.dataset_id = b.dataset_id AND a.sample_id <> b.sample_id)
"""

NEAREST_NEIGHBOURS_SQL = "WITH " + _VEC_SQL.strip() + """
SELECT sample_id, rank, neighbour_id, score FROM (
  SELECT sample_id, neighbour_id, score,
         CAST(row_number() OVER (PARTITION BY sample_id ORDER BY score DESC, neighbour_id) AS INT) AS rank FROM p)
WHERE rank <= 5
"""

SELECTION_SCORES_SQL = "WITH " + _VEC_SQL.strip() + """,
r AS (SELECT sample_id, score, row_number() OVER (PARTITION BY sample_id ORDER BY score DESC, neighbour_id) rk FROM p),
g AS (SELECT sample_id, max(score) FILTER (WHERE rk <= 5) AS best, avg(score) FILTER (WHERE rk <= 10) AS mean FROM r GROUP BY 1)
SELECT v.sample_id, v.dataset_id,
  CASE WHEN best IS NULL THEN 1.0 ELSE round(1 - least(greatest(best, 0), 1), 4) END AS uniqueness,
  CASE WHEN mean IS NULL THEN 0.0 ELSE round(least(greatest(mean, 0), 1), 4) END AS representativeness
FROM v LEFT JOIN g USING (sample_id)
"""

NEAR_DUPLICATES_SQL = "WITH " + _VEC_SQL.strip() + """
SELECT dataset_id, sample_id AS sample_a, neighbour_id AS sample_b, score FROM p
WHERE sample_id < neighbour_id AND score >= 0.98
"""

UPSERT_SAMPLE_FEATURES_SQL = """
SELECT sample_id, embedding, embed_model, computed_at FROM (SELECT *, row_number() OVER (PARTITION BY sample_id
  ORDER BY computed_at DESC NULLS LAST, embed_model DESC NULLS LAST, embedding DESC) rn FROM sample_features) WHERE rn = 1
"""

EMBEDDING_CANDIDATES_SQL = "WITH cur AS (" + UPSERT_SAMPLE_FEATURES_SQL + """)
SELECT s.sample_id, s.dataset_id,
  CASE WHEN c.embed_model = 'enc-small-v2' THEN 'current' WHEN len(s.image_uris) = 0 THEN 'no_image' ELSE 'compute' END AS action,
  s.image_uris[1] AS uri
FROM samples s LEFT JOIN cur c ON c.sample_id = s.sample_id
"""

SIMILARITY_SEARCH_SQL = "WITH " + _VEC_SQL.strip() + """
SELECT sample_id AS query_id, rank, neighbour_id, score FROM (
  SELECT sample_id, neighbour_id, score,
         CAST(row_number() OVER (PARTITION BY sample_id ORDER BY score DESC, neighbour_id) AS INT) AS rank FROM p)
WHERE rank <= 5
"""

COVERAGE_BUCKETS_SQL = "WITH " + _VEC_SQL.strip() + """,
lab AS (SELECT sample_id, CASE WHEN label <> '' THEN label END AS label FROM (SELECT *, row_number() OVER
         (PARTITION BY sample_id ORDER BY created_at DESC, annotation_id DESC) rn FROM annotations) WHERE rn = 1),
b AS (SELECT v.dataset_id, v.sample_id, 'c' || CAST(trunc(abs(CAST(v.e[1] AS DOUBLE)) * 10) AS BIGINT) AS bucket, l.label
      FROM v LEFT JOIN lab l ON l.sample_id = v.sample_id),
sz AS (SELECT dataset_id, bucket, count(*) AS size FROM b GROUP BY 1, 2 HAVING count(*) >= 3),
dom AS (SELECT dataset_id, bucket, label, n FROM (SELECT dataset_id, bucket, label, count(*) AS n,
          row_number() OVER (PARTITION BY dataset_id, bucket ORDER BY count(*) DESC, label) AS rk
        FROM b WHERE label IS NOT NULL GROUP BY 1, 2, 3) WHERE rk = 1),
j AS (SELECT sz.*, dom.label AS dominant_label, CASE WHEN dom.label IS NULL THEN 0.0 ELSE dom.n / sz.size END AS dominant_ratio
      FROM sz LEFT JOIN dom USING (dataset_id, bucket))
SELECT dataset_id, rank, bucket, size, dominant_label, dominant_ratio,
  CASE WHEN dominant_label IS NULL THEN 'cluster has embeddings but no annotations yet'
       WHEN dominant_ratio < 0.6 THEN 'cluster mixes labels; boundary review recommended'
       ELSE 'cluster mostly ''' || dominant_label || '''' END AS hint
FROM (SELECT *, CAST(row_number() OVER (PARTITION BY dataset_id ORDER BY size DESC, bucket) AS INT) AS rank FROM j)
WHERE rank <= 5
"""
