"""Exact top-k search by integer inner product, with a uniform threshold in three phases.

The components are cut into parts, each with score lists of its own. Phase one gathers
the best entries of every part's local list and scores them in full: the k-th best is a
safe cutoff. A vector that reaches the cutoff must reach an equal share of it in one
part at least, so phase two collects only entries that do, and phase three adds up their
remaining parts exactly. Queries and candidates meet in cells of bounded size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PARTS = 4
QUERY_CELL, VECTOR_CELL = 2_048, 8_192
AT_ONCE = 128
SCALE = 256.0


def nearest_vectors(
    vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each of ``queries``.

    Every component counts as floor(256 x). Returns query_id, rank (from 1), ``key`` and
    score; ties go to the smaller key. A query's own key is no candidate. Vectors that are
    null, or hold a null or a non-finite component, and rows without a key take no part.
    Repeated rows count once; of a key's different vectors the greatest one does.
    Without queries or candidates there are no rows.
    A shorter vector counts as zero beyond its end. Fewer than ``k`` candidates are all
    returned; sums beyond a 64-bit integer stay at its limit.
    """
    sound = F.expr(f"`{key}` is not null and `{vector}` is not null and forall(`{vector}`, x -> x is not null and abs(x) < double('infinity'))")
    row = [F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("v")]
    vectors, queries = vectors.where(sound).select(*row), queries.where(sound).select(*row)
    down, across = -(-queries.count() // QUERY_CELL) or 1, -(-vectors.count() // VECTOR_CELL) or 1
    vectors, queries = (rows.groupBy("id").agg(F.max("v").alias("v")) for rows in (vectors, queries))
    query_cell = F.pmod(F.xxhash64("id"), F.lit(down))
    vector_cell = F.pmod(F.xxhash64("id"), F.lit(across))
    spread = vectors.select("id", "v", F.explode(F.sequence(F.lit(0), F.lit(down - 1))).alias("q"), vector_cell.alias("c"))
    spread = spread.select((F.col("q") * across + F.col("c")).alias("cell"), "id", "v")

    def meet(asked: DataFrame, first: bool) -> DataFrame:
        cells = asked.select("*", query_cell.alias("q"), F.explode(F.sequence(F.lit(0), F.lit(across - 1))).alias("c"))
        cells = cells.select((F.col("q") * across + F.col("c")).alias("cell"), "id", "v", "cutoff")

        def search(left: pa.Table, right: pa.Table) -> pa.Table:
            return _search(left, right, k, first)

        return cells.groupBy("cell").cogroup(spread.groupBy("cell")).applyInArrow(search, "query_id long, id long, score long")

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    local = meet(queries.withColumn("cutoff", F.lit(None).cast("long")), True)
    cutoffs = (
        local.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .groupBy("query_id").agg(F.min("score").alias("cutoff"), F.count("*").alias("n"))
        .where(F.col("n") == k).select(F.col("query_id").alias("id"), "cutoff")
    )
    found = meet(queries.join(cutoffs, "id", "left"), False)
    return (
        found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        .select("query_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias(key), "score")
    )


def _matrix(rows: pa.Table, width: int) -> np.ndarray:
    lists = rows["v"].combine_chunks()
    lists = lists if isinstance(lists, pa.Array) else pa.concat_arrays(lists.chunks)
    size = np.diff(lists.offsets.to_numpy())
    out = np.zeros((len(size), width))
    at = np.repeat(np.arange(len(size)), size)
    out[at, np.arange(len(at)) - np.repeat(np.cumsum(size) - size, size)] = np.floor(SCALE * lists.flatten().to_numpy())
    return out


def _search(left: pa.Table, right: pa.Table, k: int, first: bool) -> pa.Table:
    """One cell: its queries' local lists (``first``), or all that reaches their cutoffs."""
    none = pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "id", "score")})
    if not left.num_rows or not right.num_rows:
        return none
    right = right.sort_by("id")  # a stable order: ties go to the smaller id
    width = max(1, *(int(pc.max(pc.list_value_length(t["v"])).as_py()) for t in (left, right)))
    q, x = _matrix(left, width), _matrix(right, width)
    asked, ids = left["id"].to_numpy(), right["id"].to_numpy()
    if np.abs(q).max() * np.abs(x).max() * width >= 2**53:  # doubles would round: whole numbers of any size
        q, x = (np.array([[int(c) for c in row] for row in m], object) for m in (q, x))
    cutoffs = left["cutoff"].to_numpy(zero_copy_only=False).astype(float)
    cuts = np.linspace(0, width, PARTS + 1).astype(int)
    out = []
    for a in range(0, len(q), AT_ONCE):
        own = asked[a: a + AT_ONCE]
        parts = [q[a: a + AT_ONCE, lo:hi] @ x[:, lo:hi].T for lo, hi in zip(cuts, cuts[1:]) if hi > lo]
        chosen = np.zeros((len(own), len(ids)), bool)
        if first:
            most = min(k + 1, len(ids))  # one more, as the query's own row may be among them
            for part in parts:
                top = np.argpartition(-part.astype(float), most - 1, axis=1)[:, :most]
                np.put_along_axis(chosen, top, True, axis=1)
        else:
            cutoff = np.where(np.isnan(cutoffs[a: a + AT_ONCE]), -np.inf, cutoffs[a: a + AT_ONCE])[:, None]
            for part in parts:
                chosen |= part * len(parts) >= cutoff
        chosen &= own[:, None] != ids
        row, column = np.nonzero(chosen)
        score = sum(part[row, column] for part in parts)
        if score.dtype == object:
            score = np.array([min(max(s, -(2**63)), 2**63 - 1) for s in score], np.int64)
        score = score.astype(np.int64)
        if not first:
            enough = score >= cutoff[row, 0]
            row, column, score = row[enough], column[enough], score[enough]
        order = np.lexsort((column, -score.astype(float), row))
        row, column, score = row[order], column[order], score[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        top = place < k
        out.append(pa.table({"query_id": own[row[top]], "id": ids[column[top]], "score": score[top]}))
    return pa.concat_tables(out) if out else none
