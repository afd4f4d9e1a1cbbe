"""SimHash near-duplicates by multi-index hashing.

A document's fingerprint takes the majority of each bit over the hashes of
its word shingles, so texts that share most shingles differ in few bits.  To
find all fingerprints within a given distance, the 64 bits are cut into
segments.  Two fingerprints that differ in at most ``d`` bits differ in at
most ``d // segments`` bits in at least one segment, so each fingerprint looks
up the small Hamming ball around each of its segments in a table of all
fingerprints' segments, and the complete distance is then checked.

Equal fingerprints are one table row.  Fingerprints that are one bit apart
are gathered first, through the values they share when one set bit is
cleared; the search then only reports links between such clusters.  A large
group of copies therefore yields about as many links as it has members, not
one for every pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlab.llm.batches import text_slices, texts
from basketlab.llm.components import component_labels, downward_links, hook_links
from basketlab.session import stored

BITS = 64


def text_fingerprint(text: str, words_per_shingle: int) -> int:
    """Fingerprint of one text as an unsigned number; 0 if it has no words.

    Words are separated by ASCII white space, A to Z are read as a to z.  A text
    of fewer words than a shingle is one shingle.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    n = min(words_per_shingle, len(words))
    hashes = np.array(
        [xxhash.xxh64_intdigest(s, 42) for s in map(b" ".join, zip(*(words[i:] for i in range(n))))], dtype=">u8"
    )
    ones = np.zeros(BITS, dtype=np.int64)
    for block in np.array_split(hashes, len(hashes) // 65536 + 1):
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 5) -> DataFrame:
    """``(<id_col>, fp bigint)`` for every row; the fingerprint's 64 bits as a signed number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            fps = [text_fingerprint(t, words_per_shingle) for t in texts(part, "text").to_pylist()]
            yield pa.record_batch([part["id"], pa.array(np.array(fps, dtype=np.uint64).view(np.int64))], ["id", "fp"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, fp bigint").withColumnRenamed("id", id_col)


def _segments(count: int) -> list[tuple[int, int]]:
    """First bit and width of each segment."""
    cuts = [BITS * i // count for i in range(count + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def cheapest_segments(fingerprints: int, max_distance: int) -> int:
    """Number of segments that needs the fewest lookups and comparisons for so many fingerprints.

    Fewer segments are longer: they need larger balls, but fewer fingerprints share a value.
    """

    def cost(segments: int) -> float:
        width = BITS // segments
        lookups = segments * sum(comb(width, r) for r in range(max_distance // segments + 1))
        return lookups * (1 + fingerprints / 2**width)

    return min(range(2, max(max_distance, 2) + 1), key=cost)


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def _one_bit_links(fps: DataFrame) -> DataFrame:
    """Links ``(src, dst)`` that join fingerprints one bit apart.

    They share a value: the one fingerprint itself, the other with a set bit
    cleared.  Every member of a value's group is within two bits of the others.
    """
    masks = F.array(*[F.lit(_signed(1 << b)) for b in range(BITS)])
    cleared = F.transform(F.filter(masks, lambda m: F.col("fp").bitwiseAND(m) != 0), lambda m: F.col("fp").bitwiseXOR(m))
    near = fps.select("fp", F.explode(F.concat(F.array("fp"), cleared)).alias("shared"))
    hubs = near.groupBy("shared").agg(F.min("fp").alias("src"), F.max("fp").alias("most")).where("src != most")
    # Spark estimates exploded rows by the few bytes they come from and would broadcast them, hence the hint.
    return near.hint("merge").join(hubs.select("shared", "src"), "shared").where("fp != src").select("src", F.col("fp").alias("dst"))


def _near_links(clusters: DataFrame, max_distance: int, segments: int) -> DataFrame:
    """Links ``(src, dst)`` between clusters ``(fp, cluster)`` with members within ``max_distance`` bits."""
    radius = max_distance // segments
    parts = _segments(segments)

    def segment(col: Column, at: int, width: int) -> Column:
        return F.shiftrightunsigned(col, at).bitwiseAND(F.lit((1 << width) - 1))

    table = F.array(*[F.struct(F.lit(i).alias("part"), segment(F.col("fp"), *p).alias("value")) for i, p in enumerate(parts)])
    def ball(i: int, at: int, width: int) -> Column:
        """Values within the radius of one segment."""
        masks = [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
        near = F.transform(
            F.array(*[F.lit(m).cast("bigint") for m in masks]), lambda m: segment(F.col("fp"), at, width).bitwiseXOR(m)
        )
        return F.transform(near, lambda value: F.struct(F.lit(i).alias("part"), value.alias("value")))

    balls = F.array(*[ball(i, at, width) for i, (at, width) in enumerate(parts)])
    table_rows = clusters.select(F.col("fp").alias("b"), F.col("cluster").alias("dst"), F.inline(table))
    looked_up = clusters.select(F.col("fp").alias("a"), F.col("cluster").alias("src"), F.inline(F.flatten(balls)))
    return (
        looked_up.hint("merge").join(table_rows, ["part", "value"])
        .where((F.col("src") < F.col("dst")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
        .select("src", "dst")
        .distinct()
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words_per_shingle: int = 5,
    max_distance: int = 3,
    segments: int | None = None,
) -> DataFrame:
    """Groups of near-duplicate texts: ``(<id_col>, fp bigint, component_id)``.

    Texts link if their fingerprints differ in at most ``max_distance`` bits;
    ``component_id`` is the smallest id reachable over links.  One row per input
    row, repeated rows and ids included.  NULL and blank texts have fingerprint
    0 and link like any other.  ``segments`` is chosen by the number of
    fingerprints if not given.  A NULL id keeps its row and never names a group,
    unless the group has no other id.
    """
    found = stored(fingerprints(docs, id_col, text_col, words_per_shingle).withColumnRenamed(id_col, "id"))
    fps = stored(found.groupBy("fp").agg(F.min("id").alias("first_id")))
    keys = fps.select("fp")
    if max_distance > 1:
        # Two rounds gather most close fingerprints; the search for components below settles the rest.
        close = hook_links(hook_links(downward_links(_one_bit_links(keys))))
        heads = close.groupBy(F.col("v").alias("fp")).agg(F.min("u").alias("head"))
        joined = keys.hint("merge").join(heads, "fp", "left")
        clusters = stored(joined.select("fp", F.coalesce("head", "fp").alias("cluster")))
    else:
        # Members of such a cluster may be two bits apart.
        close, clusters = None, keys.withColumn("cluster", F.col("fp"))
    links = _near_links(clusters, max_distance, segments or cheapest_segments(fps.count(), max_distance))
    if close is not None:
        links = links.unionByName(close.select(F.col("u").alias("src"), F.col("v").alias("dst")))
    # Every join is between tables that grow with the documents, so none may be broadcast.
    groups = stored(component_labels(keys, links, "fp").hint("merge").join(fps, "fp"))
    ids = groups.groupBy("label").agg(F.min("first_id").alias("component_id"))
    by_fp = groups.hint("merge").join(ids, "label").select("fp", "component_id")
    return found.hint("merge").join(by_fp, "fp").select(F.col("id").alias(id_col), "fp", "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **search) -> DataFrame:
    """The row with the smallest id of each group of near-duplicates, with all its columns.

    ``search`` are the remaining arguments of :func:`near_duplicates`.  Rows that
    repeat an id count as one document, of which one row stays.  A row without an
    id stays only if its group has no other.
    """
    groups = near_duplicates(docs, id_col, text_col, **search)
    kept = groups.where(F.col(id_col).eqNullSafe(F.col("component_id"))).select(F.struct(id_col).alias("_key")).distinct()
    # The join leaves the rows of an id together and in order, so numbering them moves nothing.
    copy = F.row_number().over(Window.partitionBy("_key").orderBy("_key"))
    rows = docs.withColumn("_key", F.struct(id_col)).hint("merge").join(kept, "_key", "left_semi")
    return rows.withColumn("_copy", copy).where("_copy = 1").select(*[F.col(f"`{c}`") for c in docs.columns])
