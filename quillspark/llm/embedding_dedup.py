"""Near-duplicate vectors by cosine, without comparing all pairs of clustered data.

Spherical k-means, fitted on a bounded sample, cuts the space into cells.
Every vector is compared with all vectors of its own cell, and with those of
other cells that a linked vector could lie in: a link is a distance of at most
``sqrt(2 - 2 * least_cosine)``, so a vector visits a cell only if the plane
between its own and that cell's centre is no farther.  This loses no link.
The better the data is clustered, the fewer cells are visited; with vectors
spread evenly in all directions nearly all are.

A large cell is split into blocks.  A task holds the vectors of one block and
streams the visitors past it as matrix products in double precision.  It gives
each vector's number of links and, instead of the links themselves, edges that
connect what they connect: at most one for each visitor and vector of a block.

Equal vectors are compared as one, which counts as many times as it occurs.  Only
vectors of the same length can link; each length has cells of its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillspark.llm.batches import map_batches, pieces
from quillspark.operators.graph import connected_components
from quillspark.session import new_output_dir

SAMPLE_ROWS, MAX_CELLS, ROUNDS = 10_000, 512, 8
#: Vectors of a cell on average, of a block at most on average, and visitors that are compared at once.
CELL_ROWS, BLOCK_ROWS, VISITORS = 4096, 4096, 1024


def spherical_kmeans(vectors: np.ndarray, n_cells: int) -> np.ndarray:
    """Unit centres of at most ``n_cells`` cells of unit vectors."""
    rng = np.random.default_rng(5)
    centres = vectors[rng.choice(len(vectors), min(n_cells, len(vectors)), replace=False)]
    for _ in range(ROUNDS):
        cell = (vectors @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, vectors)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-9, sums / np.maximum(norms, 1e-9), centres)
    return centres


def cells_to_visit(vectors: np.ndarray, centres: np.ndarray, least_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and as a matrix of booleans the cells where linked vectors may lie."""
    near = vectors @ centres.T
    own = near.argmax(axis=1)
    apart = np.sqrt(np.maximum(0.0, 2 - 2 * centres @ centres.T))[own]
    reach = np.sqrt(2 - 2 * least_cosine) * apart + 1e-9
    return own, near.max(axis=1, keepdims=True) - near <= reach


def _unit_vectors(rows: DataFrame) -> DataFrame:
    """``vec_id, copies, unit``: rows that can have links, with their unit vectors as bytes of doubles."""
    def run(batch):
        kept, found = [], []
        for place, values in enumerate(batch["embedding"].to_pylist()):
            vector = np.array(values, float)
            largest = np.abs(vector).max()
            if np.isfinite(largest) and largest > 0:
                vector /= largest
                kept.append(place)
                found.append((vector / np.linalg.norm(vector)).tobytes())
        ids, copies = (batch[c].take(pa.array(kept, pa.int64())) for c in ("vec_id", "copies"))
        return pa.RecordBatch.from_arrays([ids, copies, pa.array(found, pa.binary())], ["vec_id", "copies", "unit"])

    whole = (F.size("embedding") > 0) & ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x))
    return map_batches(rows.where(whole), run, "vec_id long, copies long, unit binary")


def _matrix(column: pa.Array) -> np.ndarray:
    """The rows of ``column`` as a matrix; all are equally long."""
    return np.frombuffer(b"".join(column.to_pylist()), float).reshape(len(column), -1)


class _Block:
    """The vectors of one block, their links so far and which of them are connected."""

    def __init__(self, ids: np.ndarray, copies: np.ndarray, units: np.ndarray, least_cosine: float):
        self.ids, self.units, self.least = ids, units, least_cosine
        self.links, self.root = copies - 1, np.arange(len(ids))

    def _find(self, i: int) -> int:
        while self.root[i] != i:
            self.root[i] = self.root[self.root[i]]
            i = self.root[i]
        return i

    def meet(self, ids: np.ndarray, copies: np.ndarray, units: np.ndarray) -> pa.RecordBatch:
        """Compare visitors with the block; edges from visitors to a vector that they link with."""
        linked = self.units @ units.T >= self.least
        linked &= self.ids[:, None] != ids[None, :]
        self.links += linked @ copies
        visitors = np.flatnonzero(linked.any(axis=0))
        first = linked.argmax(axis=0)
        owner, visitor = np.nonzero(linked[:, visitors])
        for pair in np.unique(owner * len(self.ids) + first[visitors][visitor]).tolist():
            a, b = map(self._find, divmod(pair, len(self.ids)))
            self.root[max(a, b)] = min(a, b)
        return _rows(ids[visitors], self.ids[first[visitors]])

    def result(self) -> pa.RecordBatch:
        roots = np.array([self._find(i) for i in range(len(self.ids))], int)
        return _rows(self.ids, self.ids[roots], self.links)


def _rows(a: np.ndarray, b: np.ndarray, links: np.ndarray | None = None) -> pa.RecordBatch:
    n_links = pa.nulls(len(a), pa.int64()) if links is None else pa.array(links, pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), n_links], ["a", "b", "n_links"])


def _compare(placed: DataFrame, least_cosine: float) -> DataFrame:
    """``a, b, n_links``: edges, and with n_links one row for every vector."""
    def run(batches):
        block, number, held = None, None, []
        for batch in pieces(batches, VISITORS):
            blocks, visits = batch["block"].to_numpy(), batch["visitor"].to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(blocks) != 0) | (np.diff(visits.astype(int)) != 0)) + 1
            for lo, hi in zip([0, *cuts], [*cuts, len(blocks)]):
                rows = batch["vec_id"].to_numpy()[lo:hi], batch["copies"].to_numpy()[lo:hi], _matrix(batch["unit"].slice(lo, hi - lo))
                if blocks[lo] != number:
                    if block is not None:
                        yield block.result()
                    block, number, held = None, blocks[lo], []
                if not visits[lo]:
                    held.append(rows)
                    continue
                if block is None and held:
                    block, held = _Block(*map(np.concatenate, zip(*held)), least_cosine), []
                if block is not None:
                    yield block.meet(*rows)
        if block is not None:
            yield block.result()

    tasks = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (placed.repartition(tasks, "block").sortWithinPartitions("block", "visitor")
            .mapInArrow(run, "a long, b long, n_links long"))


def vector_links(vectors: DataFrame, least_cosine: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every vec_id of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other vectors with a cosine of at least
    ``least_cosine``; ``component_id`` is the smallest vec_id reachable by
    links, the vector's own included; ``kept`` marks that one.  Vectors that
    are null, zero or hold null or non-finite components link with nothing, and
    vectors of different lengths do not link with each other.  Rows of one vec_id count as one vector, the
    largest; rows without vec_id are left out.
    """
    spark = vectors.sparkSession
    folder = new_output_dir(spark, "vector_links")
    (vectors.where("vec_id is not null").groupBy(F.col("vec_id").cast("long").alias("vec_id"))
     .agg(F.max(F.col("embedding").cast("array<double>")).alias("embedding")).write.parquet(f"{folder}/vectors"))
    same = F.struct(F.xxhash64("embedding").alias("a"), F.xxhash64(F.lit(1), "embedding").alias("b"))
    rows = spark.read.parquet(f"{folder}/vectors").withColumn("same", same)
    (_unit_vectors(rows.groupBy("same").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding")))
     .withColumn("length", (F.length("unit") / 8).cast("int")).write.parquet(f"{folder}/units"))
    units = spark.read.parquet(f"{folder}/units")
    centres = {}  # of each length that occurs
    for length, count in units.groupBy("length").count().orderBy("length").collect():
        centres[length] = np.zeros((1, length))
        if count > CELL_ROWS:
            sample = [x[0] for x in units.where(F.col("length") == length).orderBy(F.xxhash64("vec_id")).limit(SAMPLE_ROWS)
                      .select("unit").collect()]
            centres[length] = spherical_kmeans(np.frombuffer(b"".join(sample), float).reshape(-1, length),
                                               min(MAX_CELLS, -(-count // CELL_ROWS)))
    n_cells = np.array([len(c) for c in centres.values()], int)
    shared = spark.sparkContext.broadcast({length: (start, c) for start, (length, c) in zip(
        (np.cumsum(n_cells) - n_cells).tolist(), centres.items())})  # at most MAX_CELLS vectors of each length

    def place(batch):
        lengths, found = batch["length"].to_numpy(), []
        for length in np.unique(lengths):
            part, (start, own_centres) = batch.filter(pa.array(lengths == length)), shared.value[length]
            own, visits = cells_to_visit(_matrix(part["unit"]), own_centres, least_cosine)
            cells = pa.array([(start + np.flatnonzero(v)).tolist() for v in visits], pa.list_(pa.int32()))
            found.append(pa.RecordBatch.from_arrays([part["vec_id"], part["copies"], part["unit"], pa.array(start + own, pa.int32()), cells],
                                                    ["vec_id", "copies", "unit", "cell", "visits"]))
        return pa.Table.from_batches(found).combine_chunks().to_batches()[0]

    (map_batches(units, place, "vec_id long, copies long, unit binary, cell int, visits array<int>")
     .write.parquet(f"{folder}/placed"))
    placed = spark.read.parquet(f"{folder}/placed")
    sizes = dict(placed.groupBy("cell").count().collect())  # one row for each cell
    blocks = np.array([-(-sizes.get(c, 0) // BLOCK_ROWS) for c in range(max(n_cells.sum(), 1))])
    starts = F.array(*(F.lit(int(x)) for x in np.cumsum(blocks) - blocks))
    counts = F.array(*(F.lit(int(x)) for x in blocks))
    own = starts[F.col("cell")] + F.pmod(F.xxhash64("vec_id"), counts[F.col("cell")]).cast("int")
    visited = F.flatten(F.transform(F.filter("visits", lambda c: counts[c] > 0),
                                    lambda c: F.sequence(starts[c], starts[c] + counts[c] - 1)))
    meetings = (placed.select("vec_id", "copies", "unit", own.alias("block"), F.lit(False).alias("visitor"))
                .unionByName(placed.select("vec_id", "copies", "unit", F.explode(visited).alias("block"), F.lit(True).alias("visitor"))))
    _compare(meetings, least_cosine).write.parquet(f"{folder}/links")
    found = spark.read.parquet(f"{folder}/links")
    links = found.where("n_links > 0").select(F.col("a").alias("vec_id"), "n_links")
    groups = connected_components(links.select(F.col("vec_id").alias("node")), found.select("a", "b"))
    # Equal vectors take over what the lowest of them found.
    first = rows.groupBy("same").agg(F.min("vec_id").alias("vec_id"))
    named = (first.join(links, "vec_id").join(groups.select(F.col("node").alias("vec_id"), "component"), "vec_id")
             .select("same", "n_links", "component"))
    return (rows.select("vec_id", "same").join(named, "same", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
