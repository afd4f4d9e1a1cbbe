"""Nearest neighbours by multiprobe p-stable hashing.

Vectors are projected on random Gaussian directions, and each projection is cut
into cells; the cells of one table's projections form a bucket.  A neighbour
that misses the query's own bucket most likely lies just over a cell border.
The squared distances from the query to the borders crossed, summed, rank all
other buckets by their estimated chance to hold neighbours.  A query visits
buckets in that order up to a stated limit, in several independent tables, and
the merged candidates are ranked by their exact inner product.  A query that
has too few candidates by then goes on, in the same order, until it has enough
or has seen all rows.

Largest inner product becomes smallest distance by one added coordinate that
gives all stored vectors the same length.

Each query first meets its own bucket.  The distance of the ``k``-th best row
found there says how far over the borders better ones may lie, and so which
perturbed buckets are worth a visit.  If these are few, as in clustered data,
the query is sent to them alone, and the work grows with the table.  Popular
buckets are split on both sides.

Queries whose neighbours may be nearly anywhere, as in data without structure,
meet the whole index, dealt over blocks by a hash of the id.  A block holds its
part of every bucket, and the limit decides which of them a query visits.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlab.session import stored

# Rows of an index block: the largest and smallest, and the blocks wanted at least.
BLOCK_ROWS, LEAST_ROWS, BLOCKS = 16_384, 512, 32
# Queries that meet a block at once.
QUERY_ROWS = 2_048
# A query for which a table has more buckets worth a visit than this meets the whole index.
MOST_PROBES = 64


class Hashing(NamedTuple):
    """Tables, projections per table, cell width and the largest border score visited.

    The width is in units of the vectors' largest length.  The default limit
    serves vectors with hardly any structure, whose neighbours are spread over
    most buckets; clustered vectors allow a much lower one.
    """

    tables: int = 3
    projections: int = 4
    width: float = 1.2
    limit: float = 1.5


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = pa.chunked_array(column).combine_chunks() if not isinstance(column, pa.ChunkedArray) else column.combine_chunks()
    return np.asarray(flat.flatten(), np.float64).reshape(len(flat), -1)


def hash_tables(dimensions: int, longest: float, hashing: Hashing) -> list[tuple[np.ndarray, np.ndarray]]:
    """Directions and shift of every table, in units of its cells; vectors have one coordinate more."""
    random = np.random.default_rng(7)
    return [
        (
            random.normal(size=(dimensions + 1, hashing.projections)) / (hashing.width * longest),
            random.uniform(size=hashing.projections),
        )
        for _ in range(hashing.tables)
    ]


def lengthened(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with the coordinate that gives all of them the same length."""
    return np.column_stack([vectors, np.sqrt(np.maximum(0, longest**2 - (vectors**2).sum(1)))])


def bucket_keys(cells: np.ndarray) -> np.ndarray:
    """One number per row of cells; a rare collision only adds candidates."""
    key = np.zeros(len(cells), np.int64)
    for column in cells.astype(np.int64).T:
        key = (key ^ column) * np.int64(0x100000001B3)
    return key


def probes(at: np.ndarray, reach: float) -> np.ndarray:
    """Cells around the position ``at`` whose border score is at most ``reach``, the most promising first.

    Stops early, with more than ``MOST_PROBES`` cells, if there are too many.
    """
    home = np.floor(at)
    steps = np.arange(-int(reach**0.5) - 1, int(reach**0.5) + 2)
    cells, score = np.zeros((1, 0)), np.zeros(1)
    for inside, cell in zip(at - home, home):
        gap = np.where(steps > 0, steps - inside, np.where(steps < 0, inside - steps - 1, 0))
        total = score[:, None] + gap**2
        row, step = np.nonzero(total <= reach)
        cells, score = np.column_stack([cells[row], cell + steps[step]]), total[row, step]
        if len(cells) > MOST_PROBES:
            break
    return cells[np.argsort(score, kind="stable")]


def ranked(best: np.ndarray, queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, longest: float, k: int):
    """Positions and exact scores of the ``k`` best candidates; ``best`` is -inf for rows that are none."""
    n = min(k, len(vectors))
    floor = -np.partition(-best, n - 1, axis=1)[:, n - 1]
    # Matrix products round differently in each block: rank by sums taken row by row.
    who, row = np.nonzero((best > -np.inf) & (best >= floor[:, None] - 1e-9 * longest**2))
    score = (queries[who] * vectors[row]).sum(1)
    order = np.lexsort((ids[row], -score, who))
    who, row, score = who[order], row[order], score[order]
    place = np.arange(len(who)) - np.searchsorted(who, who)
    return who[place < k], row[place < k], score[place < k]


def search_block(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, longest: float, k: int, hashing: Hashing):
    """The ``k`` best candidates of each query in one block: query positions, row positions and scores."""
    placed, asked = lengthened(vectors, longest), np.column_stack([queries, np.zeros(len(queries))])
    best = np.full((len(queries), len(vectors)), -np.inf)
    tables = []
    for directions, shift in hash_tables(vectors.shape[1], longest, hashing):
        cells, bucket = np.unique(np.floor(placed @ directions + shift), axis=0, return_inverse=True)
        at = (asked @ directions + shift)[:, None, :]
        borders = np.maximum(0, np.maximum(cells - at, at - cells - 1))
        crossed, bucket = (borders**2).sum(2), bucket.ravel()
        tables.append((crossed, bucket))
        visited = crossed <= hashing.limit
        order = np.argsort(bucket, kind="stable")
        for b, rows in enumerate(np.split(order, np.cumsum(np.bincount(bucket))[:-1])):
            who = np.flatnonzero(visited[:, b])
            if len(who):
                best[np.ix_(who, rows)] = queries[who] @ vectors[rows].T
    best[query_ids[:, None] == ids[None, :]] = -np.inf
    for q in np.flatnonzero((best > -np.inf).sum(1) < k):
        others = np.flatnonzero(ids != query_ids[q])
        if len(others):
            reach = np.min([crossed[q, bucket[others]] for crossed, bucket in tables], axis=0)
            rows = others[reach <= np.partition(reach, min(k, len(others)) - 1)[min(k, len(others)) - 1]]
            best[q, rows] = vectors[rows] @ queries[q]
    return ranked(best, queries, vectors, ids, longest, k)


def _same_bucket(asked: DataFrame, held: DataFrame, longest: float, k: int) -> DataFrame:
    """The ``k`` best rows in each bucket that a query visits; both sides are ``(table, bucket, id, vector)``.

    A bucket with many rows or queries is split, and each part of one side meets every part of the other.
    """
    key = ["table", "bucket"]

    def parts(rows: DataFrame, most: int, name: str) -> DataFrame:
        return rows.groupBy(*key).agg(F.ceil(F.count("*") / most).cast("int").alias(name)).where(F.col(name) > 1)

    split = [parts(held, BLOCK_ROWS, "row_parts"), parts(asked, QUERY_ROWS, "query_parts")]

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        for table in split:
            rows = rows.join(table, key, "left")
        rows = rows.fillna(1, ["row_parts", "query_parts"])
        part = F.pmod(F.xxhash64("id"), F.col(f"{own}_parts")).cast("int").alias(f"{own}_part")
        return rows.select(*key, "id", "vector", part, F.explode(F.sequence(F.lit(0), F.col(f"{other}_parts") - 1)).alias(f"{other}_part"))

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        query_ids, ids = np.asarray(left["id"]), np.asarray(right["id"])
        found = []
        if len(query_ids) and len(ids):
            queries, vectors = _matrix(left["vector"]), _matrix(right["vector"])
            for start in range(0, len(ids), LEAST_ROWS * 8):
                some = slice(start, start + LEAST_ROWS * 8)
                best = queries @ vectors[some].T
                best[query_ids[:, None] == ids[None, some]] = -np.inf
                who, row, score = ranked(best, queries, vectors[some], ids[some], longest, k)
                found.append((query_ids[who], ids[some][row], score))
        who, row, score = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return pa.table({"query_id": who, "id": row, "score": score})

    keys = [*key, "row_part", "query_part"]
    pairs = dealt(asked, "query", "row").groupBy(*keys).cogroup(dealt(held, "row", "query").groupBy(*keys))
    return pairs.applyInArrow(search, "query_id bigint, id bigint, score double")


def _best(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best rows of every query with their rank; rows met in several tables count once."""
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    once = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    return once.withColumn("rank", rank).where(F.col("rank") <= k)


def _search_buckets(rows: DataFrame, asked: DataFrame, longest: float, k: int, hashing: Hashing) -> tuple[DataFrame, DataFrame]:
    """Candidates of the queries that need few buckets, and the remaining queries."""
    hashed = "table int, bucket bigint, id bigint, vector array<double>"

    def placed(tables: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    vectors = lengthened(_matrix(batch["vector"]), longest)
                    for table, (directions, shift) in enumerate(hash_tables(vectors.shape[1] - 1, longest, hashing)[:tables]):
                        bucket = bucket_keys(np.floor(vectors @ directions + shift))
                        number = pa.array(np.full(len(bucket), table, np.int32))
                        yield pa.record_batch([number, pa.array(bucket), batch["id"], batch["vector"]], ["table", "bucket", "id", "vector"])

        return run

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Buckets worth a visit per table; table -1 marks a query with too many."""
        for batch in batches:
            if not batch.num_rows:
                continue
            queries = _matrix(batch["vector"])
            tables = hash_tables(queries.shape[1], longest, hashing)
            number, bucket, source = [], [], []
            for i, (query, reach) in enumerate(zip(queries, np.asarray(batch["reach"]))):
                cells = [probes(np.append(query, 0) @ directions + shift, reach) for directions, shift in tables]
                wide = max(map(len, cells)) > MOST_PROBES
                for table, near in [(-1, np.zeros((1, 1)))] if wide else enumerate(cells):
                    number += [table] * len(near)
                    bucket.append(bucket_keys(near))
                    source += [i] * len(near)
            taken = pa.array(source, pa.int64())
            columns = [pa.array(number, pa.int32()), pa.array(np.concatenate(bucket)), batch["id"].take(taken), batch["vector"].take(taken)]
            yield pa.record_batch(columns, ["table", "bucket", "id", "vector"])

    at_home = asked.withColumn("reach", F.lit(0.0)).mapInArrow(visits, hashed).where("table = 0")
    first = _best(_same_bucket(at_home, rows.mapInArrow(placed(1), hashed), longest, k), k).where(F.col("rank") == k)
    length = F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v)
    distance = F.greatest(length + longest**2 - 2 * F.col("score"), F.lit(0.0))
    # A row at this distance is as far away in each projection on average.
    reach = distance * hashing.projections / (hashing.width * longest) ** 2
    near = asked.join(first.select(F.col("query_id").alias("id"), "score"), "id", "left").select("id", "vector", reach.alias("reach"))
    known = stored(near.where("reach is not null").mapInArrow(visits, hashed), "bucket_visits")
    narrow = known.where("table >= 0")
    rest = asked.join(narrow.select("id").distinct(), "id", "left_anti")
    if narrow.isEmpty():
        return asked.sparkSession.createDataFrame([], "query_id bigint, id bigint, score double"), rest
    return _same_bucket(narrow, rows.mapInArrow(placed(hashing.tables), hashed), longest, k), rest


def nearest(index: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 20, hashing: Hashing = Hashing()) -> DataFrame:
    """The ``k`` nearest indexed rows of every query: ``(query_id, rank, <id_col>, score)``.

    ``score`` is the inner product in double precision; ties go to the smaller
    id.  A row is no candidate for a query with its own id; a query gets fewer
    than ``k`` rows only if there are no more candidates.  Rows with a NULL id,
    and vectors that are NULL, empty, zero or hold a NULL or non-finite component,
    take no part; all others must have one length.  A query id that occurs
    repeatedly is searched once, with its smallest vector.
    """

    def usable(df: DataFrame) -> DataFrame:
        vector = F.col(vector_col).cast("array<double>")
        rows = df.select(F.col(id_col).cast("bigint").alias("id"), vector.alias("vector")).dropna()
        finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        return rows.where(finite & F.exists("vector", lambda v: v != 0))

    stored_rows = usable(index)
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v))
    stats = stored_rows.agg(F.count("*").alias("n"), F.max(length).alias("longest")).first()
    longest = (stats["longest"] or 1.0) * (1 + 1e-12)
    blocks = max(1, math.ceil(stats["n"] / min(BLOCK_ROWS, max(LEAST_ROWS, stats["n"] // BLOCKS))))
    asked = usable(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    found = None
    if stats["n"] > BLOCK_ROWS:
        # More rows need finer buckets.
        finer = max(hashing.projections, math.ceil(math.log2(stats["n"] / BLOCK_ROWS)))
        found, asked = _search_buckets(stored_rows, asked, longest, k, hashing._replace(projections=finer))
        asked = stored(asked, "wide_queries")
    groups = max(1, math.ceil(asked.select("id").count() / QUERY_ROWS))

    def search(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        query_ids, ids = np.asarray(left["id"]), np.asarray(right["id"])
        if len(query_ids) and len(ids):
            who, row, score = search_block(_matrix(left["vector"]), query_ids, _matrix(right["vector"]), ids, longest, k, hashing)
        else:
            who = row = np.zeros(0, np.int64)
            score = np.zeros(0)
        return pa.table({"query_id": query_ids[who], "id": ids[row], "score": score})

    def dealt(name: str, count: int):
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int").alias(name)

    def every(name: str, count: int):
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(name)

    left = asked.select("id", "vector", dealt("group", groups), every("block", blocks)).groupBy("block", "group")
    right = stored_rows.select("id", "vector", dealt("block", blocks), every("group", groups)).groupBy("block", "group")
    scanned = left.cogroup(right).applyInArrow(search, "query_id bigint, id bigint, score double")
    found = scanned if found is None else found.unionByName(scanned)
    return _best(found, k).select("query_id", "rank", F.col("id").alias(id_col), "score")
