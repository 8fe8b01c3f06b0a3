"""Coarse quantizer for an IVF vector index: a random rotation and one centroid per inverted list."""

from dataclasses import dataclass
from io import BytesIO

import numpy as np
import pyarrow as pa

from hoopmill.llm.arrays import (
    unpack_list_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
)

BLOCK_DIMENSIONS = 16

_KMEANS_ITERATIONS = 8
_ROW_BATCH_SIZE = 2048


@dataclass(frozen=True)
class VectorBatch:
    """Vectors as rows of ``values``, with their ``norms`` and unit-length ``rotated`` copies."""

    values: np.ndarray
    norms: np.ndarray
    rotated: np.ndarray

    def column_blocks(self) -> np.ndarray:
        """Return the rotated vectors as a contiguous (block, vector, dimension) array."""
        num_vectors, dim = self.rotated.shape
        blocks = self.rotated.reshape(
            num_vectors, dim // BLOCK_DIMENSIONS, BLOCK_DIMENSIONS
        )
        return np.ascontiguousarray(blocks.swapaxes(0, 1))


@dataclass(frozen=True)
class Lists:
    """Inverted lists that assign each vector to its nearest centroid after applying ``rotation``.

    Lists are range-partitioned across shards, with list ``i`` spanning ``edges[i]`` to
    ``edges[i + 1]``. Small lists therefore share a shard, while a large one spans many.
    """

    rotation: np.ndarray
    centroids: np.ndarray
    edges: np.ndarray

    def __len__(self) -> int:
        return len(self.centroids)

    @classmethod
    def from_table(cls, table: pa.Table) -> "Lists":
        """Deserialize the rows produced by :meth:`to_table`, in any order."""
        rows = zip(table["name"].to_pylist(), table["content"].to_pylist())
        return cls(**{name: np.load(BytesIO(content)) for name, content in rows})

    def to_table(self) -> pa.Table:
        """Serialize each array as a row with its ``name`` and its ``content`` in NPY format."""
        buffers = {name: BytesIO() for name in vars(self)}
        for name, buffer in buffers.items():
            np.save(buffer, getattr(self, name))
        return pa.table(
            {
                "name": list(buffers),
                "content": [buf.getvalue() for buf in buffers.values()],
            }
        )

    def read(self, embeddings: pa.Array | pa.ChunkedArray) -> VectorBatch:
        """Convert a column of finite, non-zero vectors to a :class:`VectorBatch`."""
        return _read(embeddings, self.rotation)

    def homes(self, vectors: VectorBatch) -> np.ndarray:
        """Return the id of the list that each vector is assigned to."""
        return _nearest_centroids(vectors.rotated, self.centroids)

    def by_nearness(self, vectors: VectorBatch) -> np.ndarray:
        """Return all list ids for each vector, sorted by ascending centroid distance."""
        return np.argsort(vectors.rotated @ -self.centroids.T, axis=1)

    def shards(self, list_ids: np.ndarray, fractions: np.ndarray | float) -> np.ndarray:
        """Return the shard at the given fractional position in each list's range."""
        starts = self.edges.take(list_ids)
        ends = self.edges.take(list_ids + 1)
        return np.minimum(
            starts + fractions * (ends - starts), np.ceil(ends) - 1
        ).astype(np.int64)


def fit_ivf_lists(
    sample: pa.ChunkedArray, dim: int, max_lists: int, num_shards: int, seed: int
) -> Lists:
    """Fit up to ``max_lists`` centroids by spherical k-means, for up to ``dim`` dimensions."""
    rng = np.random.default_rng(seed)
    dim += -dim % BLOCK_DIMENSIONS
    q, r = np.linalg.qr(rng.standard_normal((dim, dim)))
    rotation = (q * np.sign(r.diagonal())).astype(np.float32)

    rotated = _read(sample, rotation).rotated
    points = np.unique(rotated, axis=0)
    centroids = rng.permutation(points)[:max_lists]
    for _ in range(_KMEANS_ITERATIONS):
        assignments = _nearest_centroids(points, centroids)
        cluster_offsets = lengths_to_offsets(
            np.bincount(assignments, minlength=len(centroids))
        )
        sums = row_sums(
            points[np.argsort(assignments, kind="stable")].T,
            cluster_offsets,
            np.float32,
        ).T
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)

    edges = lengths_to_offsets(
        np.bincount(_nearest_centroids(rotated, centroids), minlength=len(centroids))
        + 1
    )
    return Lists(rotation, centroids, edges / edges[-1] * num_shards)


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(points, len(points) // _ROW_BATCH_SIZE + 1)
    return np.concatenate([(batch @ centroids.T).argmax(axis=1) for batch in batches])


def _read(embeddings: pa.Array | pa.ChunkedArray, rotation: np.ndarray) -> VectorBatch:
    """Normalize and rotate a column of embeddings.

    Components beyond the rotation's dimension, which no indexed vector has, count toward the norm.
    """
    components, offsets = unpack_list_array(embeddings)
    values = np.zeros((len(embeddings), np.diff(offsets).max(initial=len(rotation))))
    values[offsets_to_row_indices(offsets), concat_ranges(0, np.diff(offsets))] = (
        components.to_numpy()
    )
    # Scaling by a power of two preserves cosine similarity and keeps the squares within range.
    values = np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])
    norms = np.sqrt((values * values).sum(axis=1))
    values = values[:, : len(rotation)]
    return VectorBatch(
        values, norms, (values / norms[:, None] @ rotation).astype(np.float32)
    )
