"""Near-duplicate embeddings by random-hyperplane tables and exact cosines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundrecon.llm.components import connected_components, local_roots
from fundrecon.llm.shared import saved

#: Tables and hyperplanes of each. Vectors of cosine 0.93 miss each other in all tables 3 times in 100,000.
TABLES, PLANES = 32, 10
#: Vectors in a block of a large bucket, and rows that a group of buckets should have.
BLOCK, GROUP_ROWS = 1024, 8192

_ROWS = "id long, copies long, label long, vector array<double>, sides array<int>, table int, bucket long"


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per vector and table, with the vector scaled to length one and its side of all planes."""
    for batch in batches:
        values = batch.column("vector")
        sizes = np.diff(values.offsets.to_numpy())
        for size in np.unique(sizes).tolist():
            part = batch.filter(pa.array(sizes == size))
            vectors = part.column("vector").flatten().to_numpy().astype(np.float64).reshape(-1, size)
            vectors = vectors / np.abs(vectors).max(1, keepdims=True)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            planes = np.random.default_rng(size).standard_normal((size, TABLES * PLANES))
            sides = ((vectors @ planes) > 0).reshape(-1, TABLES, PLANES) @ (1 << np.arange(PLANES))
            rows = np.repeat(np.arange(len(vectors)), TABLES)
            table = np.tile(np.arange(TABLES), len(vectors))
            columns = [part.column(c).take(pa.array(rows)) for c in ("id", "copies", "label")]
            bucket = (size * TABLES + table << PLANES) + sides.ravel()
            yield pa.RecordBatch.from_arrays([*columns, _lists(vectors[rows]), _lists(sides[rows].astype(np.int32)),
                                              pa.array(table, pa.int32()), pa.array(bucket)],
                                             [field.split()[0] for field in _ROWS.split(", ")])


def _lists(rows: np.ndarray) -> pa.Array:
    ends = np.arange(0, rows.size + 1, rows.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))


def _compare(least: float):
    def run(table: pa.Table) -> pa.Table:
        """Vectors of a group of buckets: how many others each links with, and the smallest id it reaches."""
        key = np.stack([table.column(c).to_numpy() for c in ("label", "bucket", "i", "j")])
        order = np.lexsort(key)
        starts = np.flatnonzero(np.append(True, (np.diff(key[:, order]) != 0).any(0)))
        ids, copies, side, number = (table.column(c).to_numpy() for c in ("id", "copies", "side", "table"))
        vectors, sides = table.column("vector").combine_chunks(), table.column("sides").combine_chunks()
        sides = sides.flatten().to_numpy().reshape(-1, TABLES)
        width = np.diff(vectors.offsets.to_numpy())
        begins, flat = np.cumsum(width) - width, vectors.flatten().to_numpy()
        a, b = [], []
        for rows in np.split(order, starts[1:]):
            if len(rows) < 2:
                continue
            held = flat[begins[rows][:, None] + np.arange(width[rows[0]])]
            first, second = np.flatnonzero(side[rows] != 2), np.flatnonzero(side[rows] != 1)
            x, y = np.nonzero(held[first] @ held[second].T >= least)
            x, y = rows[first[x]], rows[second[y]]
            new = (ids[x] < ids[y]) | (side[x] != 0) & (ids[x] != ids[y])
            x, y = x[new], y[new]
            earliest = (sides[x] == sides[y]).argmax(1) == number[x]
            a.append(x[earliest])
            b.append(y[earliest])
        a, b = np.concatenate([*a, order[:0]]), np.concatenate([*b, order[:0]])
        linked, place = np.unique(np.concatenate([ids[a], ids[b]]), return_inverse=True)
        links = np.bincount(place, np.concatenate([copies[b], copies[a]]), len(linked)).astype(np.int64)
        nodes, roots = local_roots(ids[a], ids[b])
        reached = linked.copy()
        reached[np.searchsorted(linked, nodes)] = roots
        return pa.table({"id": pa.array(linked, pa.int64()), "links": pa.array(links), "root": pa.array(reached, pa.int64())})
    return run


def near_duplicate_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                           label_column: str = "label", *, cosine: float = 0.93) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``cosine``; one row per vector.

    Returns the id column, ``n_links`` (other vectors linked directly), ``component_id`` (smallest
    id that links lead to, its own included) and ``kept`` (whether it is that vector).

    Equal vectors form one class that is compared once and counts as often as it occurs. Vectors
    that fall on the same side of all planes of a table share a bucket; large buckets are compared
    block against block, and a pair counts only in the first table that it shares. Links stay
    inside the tasks, which return a count and a root per vector.

    Vectors that are null, empty, zero or hold a null or non-finite number link with nothing, and
    so do rows without a label or an id. Vectors of different length don't link.
    """
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("long").alias("label"),
                          F.col(vector_column).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(F.col("id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0),
                        F.lit(False))
    rows = rows.withColumn("key", F.when(usable, F.sha2(F.to_json(F.struct("label", "vector")), 256)))
    classes = (rows.where("key is not null").groupBy("key")
               .agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.min_by(F.struct("label", "vector"), "id").alias("x"))
               .select("key", "id", "copies", "x.*"))
    classes = saved(classes)
    placed = classes.drop("key").select("id", "copies", "label", "vector").mapInArrow(_place, _ROWS)
    groups = max(1, classes.count() * TABLES // GROUP_ROWS)
    large = (placed.groupBy("label", "bucket").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 1"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks"))
    others = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda k: F.struct(
        F.least(own, k).alias("i"), F.greatest(own, k).alias("j"),
        F.when(own == k, 0).when(own < k, 1).otherwise(2).alias("side")))
    blocked = (placed.join(large, ["label", "bucket"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
               .select("*", F.inline(others)))
    found = saved(blocked.withColumn("group", F.pmod(F.xxhash64("label", "bucket", "i", "j"), F.lit(groups)))
                  .groupBy("group").applyInArrow(_compare(cosine), "id long, links long, root long"))
    reached = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    result = (classes.select("key", "id", "copies").join(links, "id", "left")
              .join(reached.withColumnRenamed("node", "id"), "id", "left")
              .select("key", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("component", "id").alias("component")))
    component = F.coalesce("component", "id")
    return rows.select("id", "key").join(result, "key", "left").select(
        F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(False)).alias("kept"))
