"""Hard negatives of anchor vectors, from blocks of candidates along a Hilbert curve.

Vectors are written to Parquet in the order of a Hilbert curve, so a row group
(a block) holds vectors that lie together.  A zone map keeps the least and
greatest value of each dimension in each block.  From it, interval arithmetic
bounds the scores that an anchor can have with any vector of a block, and a task
reads only blocks whose bounds reach what its anchors still look for.  Anchors
are written in the same order, so those of one task look for similar blocks.

A search goes over all blocks in spans of bounded size.  Spark merges what the
spans find for an anchor, at most a few rows from each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellscope.llm.files import locate, new_folder, one_per_task, write_files

#: Vectors in a block of candidates, and anchors that one task searches for.
BLOCK_ROWS = 1024
TILE_ROWS = 128
#: Candidates in a span, which one task goes through block by block.
SPAN_ROWS = 1_000_000
#: Components are multiplied by this and rounded down, so scores are whole numbers.
SCALE = 256
#: Bits of a place on the curve, shared by all dimensions.
KEY_BITS = 128
#: Scores are exact up to this size of components.
REACH = 2**22

FILES_SCHEMA = "n_rows long, n_blocks long, dims long, lows binary, highs binary"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places along a Hilbert curve through a grid of ``2 ** bits`` cells a side, one row of bytes for each point.

    ``cells`` has a row for each point.  The curve is built from the Gray code
    of the axes' bits, turned in each cell so that its parts join.
    """
    x = cells.T.astype(np.uint32)
    for bit in range(bits - 1, 0, -1):
        side, below = np.uint32(1 << bit), np.uint32((1 << bit) - 1)
        for axis in x:
            turned = (axis & side) > 0
            swapped = np.where(turned, 0, (x[0] ^ axis) & below).astype(np.uint32)
            axis ^= swapped
            x[0] ^= np.where(turned, below, swapped)
    x = np.bitwise_xor.accumulate(x, axis=0)
    flips = np.zeros(x.shape[1], np.uint32)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where((x[-1] >> bit) & 1, np.uint32((1 << bit) - 1), np.uint32(0))
    x ^= flips
    planes = np.concatenate([(x >> bit) & 1 for bit in range(bits - 1, -1, -1)])
    return np.packbits(planes.astype(np.uint8), axis=0).T


def usable(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id, label, v`` of the rows with a label and a whole, finite vector; ``v`` holds scaled whole numbers."""
    value = F.col(vector_col).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    scaled = F.transform(value, lambda x: F.least(F.greatest(F.floor(x * SCALE), F.lit(-REACH)), F.lit(REACH)).cast("int"))
    kept = vectors.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull() & value.isNotNull() & finite)
    return kept.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), scaled.alias("v"))


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    """A batch's vectors as rows; shorter ones end in zeros."""
    rows = np.zeros((len(column), dims), np.int32)
    sizes = np.diff(column.offsets.to_numpy())
    rows[np.arange(dims)[None, :] < sizes[:, None]] = column.flatten().to_numpy()
    return rows


def write_blocks(rows: DataFrame, folder: str, dims: int, reach: int, block_rows: int) -> DataFrame:
    """``id, label, v`` in files along the curve; returns their list with the zone maps of their blocks."""
    bits = max(1, min(8, KEY_BITS // max(dims, 1)))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column(2), dims)
            cells = ((vectors.astype(np.int64) + reach) << bits) // (2 * reach + 1)
            keys = [k.tobytes() for k in hilbert_keys(cells, bits)] if dims else [b""] * len(vectors)
            held = pa.array([v.tobytes() for v in vectors], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), held, pa.array(keys, pa.binary())], ["id", "label", "v", "key"])

    def write(batches: Iterator[pa.RecordBatch], store: fs.FileSystem, path: str) -> dict | None:
        lows, highs, n, held = [], [], 0, []
        schema = pa.schema([("id", pa.int64()), ("label", pa.int64()), ("v", pa.binary())])
        with pq.ParquetWriter(path, schema, filesystem=store) as out:

            def block(table: pa.Table) -> None:
                out.write_table(table, row_group_size=len(table))
                values = np.frombuffer(b"".join(table["v"].to_pylist()), np.int32).reshape(len(table), dims)
                lows.append(values.min(axis=0))
                highs.append(values.max(axis=0))

            for batch in batches:
                held.append(pa.Table.from_batches([batch.select(["id", "label", "v"])]).cast(schema))
                n += batch.num_rows
                if sum(map(len, held)) >= block_rows:
                    table = pa.concat_tables(held)
                    whole = len(table) // block_rows * block_rows
                    for at in range(0, whole, block_rows):
                        block(table.slice(at, block_rows))
                    held = [table.slice(whole)]
            if sum(map(len, held)):
                block(pa.concat_tables(held))
        if n == 0:
            return None
        return {"n_rows": n, "n_blocks": len(lows), "dims": dims, "lows": np.concatenate(lows).tobytes(), "highs": np.concatenate(highs).tobytes()}

    ordered = rows.mapInArrow(keyed, "id long, label long, v binary, key binary").repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    return write_files(ordered, folder, ".parquet", write, FILES_SCHEMA)


class Best:
    """The ``k`` highest scores of each group so far; of equal scores the smallest id comes first."""

    def __init__(self, groups: int, k: int):
        self.k, self.least = k, np.full(groups, -np.inf)
        self.group, self.score, self.id = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)

    def add(self, group: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        group, score, ids = np.concatenate([self.group, group]), np.concatenate([self.score, score]), np.concatenate([self.id, ids])
        order = np.lexsort((ids, -score, group))
        group, score, ids = group[order], score[order], ids[order]
        place = np.arange(len(group)) - np.searchsorted(group, group)
        kept = place < self.k
        self.group, self.score, self.id = group[kept], score[kept], ids[kept]
        full = place[kept] == self.k - 1
        self.least[self.group[full]] = self.score[full]


def _block(store: fs.FileSystem, path: str, i: int, dims: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    with pq.ParquetFile(path, filesystem=store) as f:
        table = f.read_row_group(i)
    vectors = np.frombuffer(b"".join(table["v"].to_pylist()), np.int32).reshape(len(table), dims)
    return table["id"].to_numpy(), table["label"].to_numpy(), vectors.astype(np.float64)


def _search(files: list[dict], anchors: np.ndarray, of: np.ndarray, best: Best, low: np.ndarray, high: np.ndarray, fits: Callable) -> int:
    """Fill ``best`` from the files' blocks, those with the highest bounds first; returns how many were read.

    Group ``g`` looks for vectors whose score with anchor ``of[g]`` lies
    between ``low[g]`` and ``high[g]`` and that ``fits(g, labels, ids)``.
    """
    above, below = np.maximum(anchors, 0), np.minimum(anchors, 0)
    blocks = []
    for f in files:
        lows, highs = (np.frombuffer(f[x], np.int32).reshape(f["n_blocks"], f["dims"]).astype(np.float64).T for x in ("lows", "highs"))
        greatest, least = above @ highs + below @ lows, above @ lows + below @ highs
        blocks += [(greatest[:, i].max(), f["path"], i, f["dims"], greatest[:, i], least[:, i]) for i in range(f["n_blocks"])]
    blocks.sort(key=lambda b: (-b[0], b[1], b[2]))
    read = 0
    for _, path, i, dims, greatest, least in blocks:
        wanted = np.flatnonzero((greatest[of] >= np.maximum(low, best.least)) & (least[of] <= high))
        if not len(wanted):
            continue
        read += 1
        ids, labels, vectors = _block(*locate(path), i, dims)
        rows, at = np.unique(of[wanted], return_inverse=True)
        scores = (anchors[rows] @ vectors.T)[at]
        found = (scores >= np.maximum(low, best.least)[wanted, None]) & (scores <= high[wanted, None]) & fits(wanted, labels, ids)
        group, column = np.nonzero(found)
        best.add(wanted[group], scores[group, column], ids[column])
    return read


def _tasks(tiles: DataFrame, files: DataFrame, extra: DataFrame | None = None) -> DataFrame:
    """One row for each tile of anchors and span of candidates: where the tile lies, and the span's files."""
    # One row a file reaches this window.
    before = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    span = F.floor(F.coalesce(F.sum("n_rows").over(before), F.lit(0)) / SPAN_ROWS)
    spans = files.withColumn("span", span).groupBy("span").agg(F.collect_list(F.struct("path", "n_blocks", "dims", "lows", "highs")).alias("files"))
    n = (files.agg(F.sum("n_rows")).first()[0] or 0) // SPAN_ROWS + 1
    rows = tiles if extra is None else tiles.join(extra, ["tile_path", "tile"])
    return one_per_task(rows.withColumn("span", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n).cast("long")))).join(spans, "span"))


def hard_negatives(
    rows: DataFrame, is_anchor, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90), block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score`` for the anchors among ``rows``.

    ``rows`` has ``id, label, v`` as :func:`usable` gives them; ``is_anchor``
    is a condition on them.  A score is an inner product.  The positives of an
    anchor are the highest scored other rows of its label; for each, the
    highest scored rows of other labels whose score lies between
    the two percentages of the positive's are returned.  Equal scores go by the smaller id.  Ids
    should be unique: of anchors that repeat an id one counts, and no row
    with the anchor's id is its positive.
    """
    spark = rows.sparkSession
    largest = F.array_max(F.transform("v", lambda x: F.abs(x)))
    dims, reach = rows.agg(F.max(F.size("v")), F.max(largest)).first()
    dims, reach = dims or 0, reach or 1
    files = write_blocks(rows, new_folder(spark, "candidates"), dims, reach, block_rows)
    anchors = write_blocks(rows.where(is_anchor).dropDuplicates(["id"]), new_folder(spark, "anchors"), dims, reach, TILE_ROWS)
    tiles = anchors.select(F.col("path").alias("tile_path"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1)).alias("tile"))

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for task in batch.to_pylist():
                ids, labels, vectors = _block(*locate(task["tile_path"]), task["tile"], dims)
                best, of = Best(len(ids), positives), np.arange(len(ids))
                bound = np.full(len(ids), np.inf)

                def fits(g: np.ndarray, other: np.ndarray, other_ids: np.ndarray) -> np.ndarray:
                    return (labels[g][:, None] == other) & (ids[g][:, None] != other_ids)

                _search(task["files"], vectors, of, best, -bound, bound, fits)
                n = len(best.group)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([task["tile_path"]] * n, pa.string()), pa.array([task["tile"]] * n, pa.int64()), pa.array(best.group),
                     pa.array(ids[best.group]), pa.array(best.id), pa.array(best.score.astype(np.int64))],
                    ["tile_path", "tile", "place", "anchor_id", "positive_id", "positive_score"],
                )

    schema = "tile_path string, tile long, place long, anchor_id long, positive_id long, positive_score long"
    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    chosen = _tasks(tiles, files).mapInArrow(nearest, schema).withColumn("_n", F.row_number().over(by_score)).where(F.col("_n") <= positives)
    # A few rows for each of a tile's anchors.
    pairs = chosen.groupBy("tile_path", "tile").agg(F.collect_list(F.struct("place", "anchor_id", "positive_id", "positive_score")).alias("pairs"))

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for task in batch.to_pylist():
                _, labels, vectors = _block(*locate(task["tile_path"]), task["tile"], dims)
                of, anchor, positive, score = (np.array([p[x] for p in task["pairs"]], np.int64) for x in ("place", "anchor_id", "positive_id", "positive_score"))
                low, high = -(-percent[0] * score // 100), percent[1] * score // 100
                best = Best(len(of), negatives)
                _search(task["files"], vectors, of, best, low.astype(float), high.astype(float), lambda g, other, _: labels[of[g]][:, None] != other)
                g = best.group
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[g]), pa.array(positive[g]), pa.array(best.id), pa.array(score[g]), pa.array(best.score.astype(np.int64))],
                    ["anchor_id", "positive_id", "negative_id", "positive_score", "negative_score"],
                )

    found = _tasks(tiles, files, pairs).mapInArrow(
        within, "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
