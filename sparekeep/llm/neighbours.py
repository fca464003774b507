"""Approximate nearest neighbour search by collision counting (Huang et al., query-aware LSH, 2015).

Each random projection of the vectors is stored as a sorted array. A vector collides with a query
in every projection where it falls inside the window centred on the query. The windows expand
iteratively, which emulates rehashing at a larger radius (virtual rehashing), and only candidates
that reach the collision threshold are scored exactly.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sparekeep.operators.tasks import get_shuffle_partitions

# Number of rows sampled from a block and compared with the rest to estimate the initial radius.
_NUM_PROBES = 16

# Approximate cost of one scatter-add, relative to checking one position against the window bounds.
_SCATTER_COST = 32

# Number of random offsets from a query that are projected to estimate the collision threshold.
_NUM_TRIALS = 8192


@dataclass(frozen=True)
class CollisionIndexConfig:
    """Tuning parameters for the collision index.

    At radius r, a window's half-width is `reach` standard deviations of the projected distance r,
    and r grows by a factor of at most `growth` per iteration. The collision threshold is calibrated
    per dimension so that a vector at distance r falls below it with a probability of at most about
    `miss_chance`. A search stops only once r covers all true neighbours, so this also bounds each
    neighbour's false negative rate; a lower value verifies more candidates. A task indexes about
    `block_rows` vectors and processes about the same number of queries.
    """

    projections: int = 64
    reach: float = 1.0
    growth: float = 1.2
    miss_chance: float = 0.05
    block_rows: int = 8192
    seed: int = 0


def find_nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    count: int,
    method: CollisionIndexConfig = CollisionIndexConfig(),
) -> DataFrame:
    """Return the approximate top `count` vectors by inner product for each query.

    Both DataFrames need `vec_id` and `embedding`. Returns `query_id`, `rank` (1-based), `vec_id`
    and the exact `score`; ties are broken by the smaller `vec_id`. A query is searched against all
    vectors of the same dimension except those with its own id. If there are at most `count` such
    vectors, all of them are returned.

    Rows are ignored if the id is null, or the vector is null, zero or has a null or non-finite
    component. If ids are duplicated, each pair of ids appears once, with its highest score.
    """
    queries, vectors = _filter_valid_vectors(queries), _filter_valid_vectors(vectors)
    num_query_blocks, num_vector_blocks = (
        df.count() // method.block_rows + 1 for df in (queries, vectors)
    )
    num_pairs = num_query_blocks * num_vector_blocks
    num_tasks = min(num_pairs, get_shuffle_partitions(vectors.sparkSession))

    def group_by_block(
        df: DataFrame, own_col: str, num_own: int, other_col: str, num_other: int
    ):
        """Hash each row into one block and replicate it for every block of the other side."""
        pair_id = F.col("query_block").cast("long") * num_vector_blocks + F.col(
            "vector_block"
        )
        # Each task gets consecutive block pairs, which mostly share the same queries.
        task_id = F.floor(pair_id * num_tasks / num_pairs).cast("int")
        return (
            df.withColumn(own_col, F.pmod(F.xxhash64("vec_id"), num_own).cast("int"))
            .withColumn(
                other_col, F.explode(F.sequence(F.lit(0), F.lit(num_other - 1)))
            )
            .withColumns({"task": task_id, "dimension": F.size("embedding")})
            .repartitionById(num_tasks, F.col("task"))
            .groupBy("task", "query_block", "vector_block")
        )

    def search(query_block: pa.Table, vector_block: pa.Table) -> pa.Table:
        return _search_block(query_block, vector_block, count, method)

    # Spark also applies the rank limit before the shuffle, so each task writes `count` rows per
    # query regardless of how many blocks it searched.
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        group_by_block(
            queries, "query_block", num_query_blocks, "vector_block", num_vector_blocks
        )
        .cogroup(
            group_by_block(
                vectors,
                "vector_block",
                num_vector_blocks,
                "query_block",
                num_query_blocks,
            )
        )
        .applyInArrow(search, "query_id long, vec_id long, score double")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= count)
    )


class CollisionIndex:
    """An LSH index holding the sorted projections of one block of vectors.

    Vectors are scaled into the unit ball and mapped onto the unit sphere with one extra coordinate.
    This reduces maximum inner product search to nearest neighbour search on the normalized query.
    """

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, method: CollisionIndexConfig
    ) -> None:
        self.ids = ids
        self.vectors = vectors
        self.method = method
        norms = _norms(vectors)
        self.scale = norms.max()
        extra_coordinate = np.sqrt(np.maximum(1 - (norms / self.scale) ** 2, 0))
        self.points = np.column_stack([vectors / self.scale, extra_coordinate])
        self.directions = _sample_projection_directions(self.points.shape[1], method)
        self.threshold = _estimate_collision_threshold(self.directions, method)
        projected = self.directions @ self.points.T
        order = np.argsort(projected, axis=1)
        self.rows = order.ravel().astype(np.min_scalar_type(len(ids)))
        self.places = np.empty(order.shape, self.rows.dtype)
        np.put_along_axis(self.places, order, np.arange(len(ids)), 1)
        self.origins = np.arange(method.projections) * len(ids)
        # Shift the projections into disjoint ranges so that one binary search covers all of them.
        self.extent = math.sqrt(self.points.shape[1]) + 1
        self.shifts = 3 * self.extent * np.arange(method.projections)
        self.keys = (
            np.take_along_axis(projected, order, 1) + self.shifts[:, None]
        ).ravel()
        self.verified = 0

    def first_radius(self, count: int) -> float:
        """Return a radius one growth step below the median distance to the `count`-th neighbour."""
        probes = self.points[:: len(self.points) // _NUM_PROBES + 1]
        cosines = np.sort(probes @ self.points.T)[:, -min(count + 1, len(self.points))]
        return max(_chord_length(np.median(cosines)) / self.method.growth, 1e-3)

    def search(
        self, query_id: int, query: np.ndarray, count: int, radius: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `count` ids and scores, expanding the radius until it covers them all."""
        norm = _norms(query[None])[0]
        centres = self.directions[:, :-1] @ (query / norm)
        windows = self.windows(centres, 0)
        collisions = np.zeros(
            len(self.ids), np.min_scalar_type(self.method.projections)
        )
        unverified = self.ids != query_id
        ids, scores = np.empty(0, np.int64), np.empty(0)
        while unverified.any():
            new_windows = self.windows(centres, self.method.reach * radius)
            collisions = self.widened(collisions, windows, new_windows)
            windows = new_windows

            candidates = np.flatnonzero(unverified & (collisions >= self.threshold))
            unverified[candidates] = False
            self.verified += len(candidates)
            # Sum row by row so that identical vectors get identical scores regardless of position.
            exact_scores = np.einsum(
                "ij,j->i", self.vectors.take(candidates, axis=0), query
            )
            if len(ids) == count:
                meets_cutoff = exact_scores >= scores[-1]
                candidates = candidates[meets_cutoff]
                exact_scores = exact_scores[meets_cutoff]
            if len(candidates):
                ids = np.append(ids, self.ids[candidates])
                scores = np.append(scores, exact_scores)
                ids, scores = _top_k(ids, scores, count)
            kth_distance = (
                _chord_length(scores[-1] / norm / self.scale)
                if len(ids) == count
                else math.inf
            )
            if kth_distance <= radius:
                break
            radius = min(radius * self.method.growth, kth_distance)
        return ids, scores

    def windows(self, centres: np.ndarray, half_width: float) -> np.ndarray:
        """Return each projection's window as indices into `keys`: row 0 starts, row 1 ends."""
        bounds = np.array([centres - half_width, centres + half_width]).clip(
            -self.extent, self.extent
        )
        return self.keys.searchsorted(bounds + self.shifts)

    def widened(
        self, collisions: np.ndarray, windows: np.ndarray, new_windows: np.ndarray
    ) -> np.ndarray:
        """Return each vector's collision count after expanding `windows` to `new_windows`.

        If few rows enter the windows, the counts are updated incrementally. Otherwise it is faster
        to check every row's positions against the window bounds, which gives the same counts.
        """
        (low, high), (new_low, new_high) = windows, new_windows
        if (low - new_low + new_high - high).sum() * _SCATTER_COST > self.places.size:
            starts, ends = (new_windows - self.origins).astype(self.places.dtype)[
                :, :, None
            ]
            # Positions are unsigned, so any before the start wrap around to beyond the end.
            in_window = self.places - starts < ends - starts
            return in_window.view(np.uint8).sum(axis=0, dtype=collisions.dtype)
        added_ranges = zip(
            np.append(new_low, high).tolist(), np.append(low, new_high).tolist()
        )
        added_rows = np.concatenate(
            [self.rows[start:end] for start, end in added_ranges]
        )
        return collisions + np.bincount(added_rows, minlength=len(self.ids)).astype(
            collisions.dtype
        )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return F.abs(value) < math.inf

    return df.select(F.col("vec_id").cast("long"), "embedding").filter(
        F.isnotnull("vec_id")
        & F.forall("embedding", is_finite)
        & F.exists("embedding", lambda value: value != 0)
    )


def _search_block(
    queries: pa.Table, vectors: pa.Table, count: int, method: CollisionIndexConfig
) -> pa.Table:
    """Return the top `count` matches in one block for each query id, deduplicated by id pair."""
    top_k_by_query = {}
    for dimension in np.intersect1d(queries["dimension"], vectors["dimension"]):
        index = CollisionIndex(*_to_ids_and_matrix(vectors, dimension), method)
        radius = index.first_radius(count)
        for query_id, query in zip(*_to_ids_and_matrix(queries, dimension)):
            nearest = index.search(query_id, query, count, radius)
            if query_id in top_k_by_query:
                nearest = _top_k(
                    *map(np.concatenate, zip(top_k_by_query[query_id], nearest)), count
                )
            top_k_by_query[query_id] = nearest
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for query_id, (ids, scores) in top_k_by_query.items():
        results.append((np.full(len(ids), query_id), ids, scores))
    return pa.table(
        list(map(np.concatenate, zip(*results))), names=["query_id", "vec_id", "score"]
    )


def _to_ids_and_matrix(
    table: pa.Table, dimension: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and vectors of one dimension, sorted by id so task retries use the same probes."""
    table = table.filter(table["dimension"].to_numpy() == dimension).sort_by("vec_id")
    components = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), components.astype(np.float64).reshape(
        len(table), -1
    )


def _sample_projection_directions(
    dimension: int, method: CollisionIndexConfig
) -> np.ndarray:
    """Sample random directions in orthogonal sets, scaled to preserve distances on average.

    Orthogonal projections estimate distances with lower variance than independent ones.
    """
    rng = np.random.default_rng(method.seed)
    set_size = min(dimension, method.projections)
    orthogonal_sets = [
        np.linalg.qr(rng.normal(size=(dimension, set_size)))[0].T
        for _ in range(math.ceil(method.projections / set_size))
    ]
    return np.vstack(orthogonal_sets)[: method.projections] * math.sqrt(dimension)


def _estimate_collision_threshold(
    directions: np.ndarray, method: CollisionIndexConfig
) -> int:
    """Estimate the `miss_chance` quantile of the collision count for random unit-length offsets.

    The less of the space the directions span, the higher the variance of the count. Offsets are
    sampled within that span; for the remaining components only the sum of squares matters.
    """
    rng = np.random.default_rng([method.seed, 1])
    subspace_directions = np.linalg.qr(directions.T, mode="r")
    offsets = rng.normal(size=(_NUM_TRIALS, len(subspace_directions)))
    residual_sq_norms = rng.gamma(
        (directions.shape[1] - len(subspace_directions)) / 2, 2, _NUM_TRIALS
    )
    norms = np.sqrt((offsets**2).sum(axis=1) + residual_sq_norms)
    collisions = (
        np.abs(offsets @ subspace_directions) < method.reach * norms[:, None]
    ).sum(axis=1)
    return int(np.quantile(collisions, method.miss_chance, method="lower"))


def _top_k(
    ids: np.ndarray, scores: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top `count` distinct ids and their scores, sorted by descending score."""
    order = np.argsort(-scores)
    if len(np.unique(ids[order[:count]])) == count:
        order = order[scores[order] >= scores[order[count - 1]]]
    order = order[np.lexsort((ids[order], -scores[order]))]
    _, first_indices = np.unique(ids[order], return_index=True)
    top_indices = order[np.sort(first_indices)[:count]]
    return ids[top_indices], scores[top_indices]


def _norms(vectors: np.ndarray) -> np.ndarray:
    """Compute L2 norms, rescaling first to avoid overflow or underflow when squaring."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def _chord_length(cosine: float) -> float:
    return math.sqrt(max(2 - 2 * cosine, 0))
