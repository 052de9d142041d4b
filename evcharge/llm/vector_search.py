"""Exact top-k inner products by vector approximation.

Every vector is kept twice: as coarse cells and exactly. A query scans the cells
of a block for bounds on its inner products, then reads exact vectors in the
order of their bounds until no unread vector can enter the result.

Queries and candidates meet in packed blocks: every block of queries is sent
once to every group of candidate blocks, and the groups work side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

from evcharge.llm.common import with_workers

CELL_BITS = 3
BLOCK_ROWS = 2048


def quantised(vectors: DataFrame, id_column: str, vector_column: str, scale: int) -> DataFrame:
    """(id, v): components as floor(scale * x), x as double; vectors that are null or hold a null or non-finite component are left out."""
    x = F.col(vector_column)
    finite = x.isNotNull() & F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform(x, lambda c: F.floor(c.cast("double") * scale))
    return vectors.where(F.coalesce(finite, F.lit(False)) & F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), whole.alias("v"))


def _packed(rows: DataFrame, side: str) -> DataFrame:
    """Blocks of up to BLOCK_ROWS vectors of one length: (dims, <side>_ids, <side>_data) as little-endian longs."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, same in batch.groupby(batch["v"].map(len)):
                for start in range(0, len(same), BLOCK_ROWS):
                    part = same.iloc[start:start + BLOCK_ROWS]
                    data = np.stack(part["v"].to_list()).astype("<i8") if dims else np.empty((len(part), 0), "<i8")
                    yield pd.DataFrame({"dims": [dims], f"{side}_ids": [part["id"].to_numpy("<i8").tobytes()], f"{side}_data": [data.tobytes()]})

    return rows.mapInPandas(run, f"dims int, {side}_ids binary, {side}_data binary")


def block_top_k(query: np.ndarray, own_id: int, ids: np.ndarray, exact: np.ndarray, bound: np.ndarray, slack: float, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids, scores) of a query's k best in one block.

    bound[i] is an upper bound on the inner product with vector i and
    bound[i] - slack a lower one. Exact vectors are read from the highest upper
    bound down, k more at a time, until the k-th best score lies above all that is unread.
    """
    usable = np.flatnonzero(ids != own_id)
    if len(usable) > k:
        sure = np.partition(bound[usable], len(usable) - k)[len(usable) - k] - slack
        usable = usable[bound[usable] >= sure]
    order = usable[np.argsort(-bound[usable], kind="stable")]
    scores = np.empty(0, np.int64)
    for start in range(0, len(order), 4 * k):
        if len(scores) >= k and np.partition(scores, len(scores) - k)[len(scores) - k] > bound[order[start]]:
            break
        scores = np.concatenate((scores, exact[order[start:start + 4 * k]] @ query))
    read = ids[order[:len(scores)]]
    top = np.lexsort((read, -scores))[:k]
    return read[top], scores[top]


def top_k_inner_products(queries: DataFrame, candidates: DataFrame, k: int = 10, groups: int | None = None) -> DataFrame:
    """(query_id, rank, id, score): each query's k highest inner products over all candidates but its own id.

    Both frames hold (id, v), v an array of whole numbers; only vectors of the
    query's length are compared. Ties go to the smaller id, rank starts at 1,
    and a query with fewer candidates gets all. An empty side gives no rows;
    a repeated candidate row counts each time it occurs, a repeated query row once.
    """
    spark = queries.sparkSession
    parts = groups or int(spark.conf.get("spark.sql.shuffle.partitions"))
    with_workers(queries)
    right = _packed(candidates, "c").withColumn("part", F.pmod(F.xxhash64("c_ids"), F.lit(parts)))
    left = _packed(queries.distinct().coalesce(max(1, parts // 8)), "q").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<bigint>")))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dims, q_ids, q_data, c_ids, c_data in batch.itertuples(index=False):
                wanted, ids = np.frombuffer(q_ids, "<i8"), np.frombuffer(c_ids, "<i8")
                asked, exact = (np.frombuffer(d, "<i8").reshape(-1, dims) if dims else np.zeros((len(i), 0), np.int64) for d, i in ((q_data, wanted), (c_data, ids)))
                cells = (exact >> CELL_BITS).astype(np.float64)
                width = (1 << CELL_BITS) - 1
                q = asked.astype(np.float64)
                low = (q * (1 << CELL_BITS)) @ cells.T
                spread = np.abs(q).sum(axis=1) * width
                rounding = 1e-9 * (np.abs(low).max(axis=1, initial=0) + spread) + 1
                upper = low + (np.maximum(q, 0).sum(axis=1) * width + rounding)[:, None]
                found = [block_top_k(asked[i], wanted[i], ids, exact, upper[i], spread[i] + 2 * rounding[i], k) for i in range(len(wanted))]
                yield pd.DataFrame({"query_id": np.repeat(wanted, [len(f[0]) for f in found]),
                                    "id": np.concatenate([f[0] for f in found]), "score": np.concatenate([f[1] for f in found])})

    # Sent once to every group, the queries are many times larger than Spark expects, so they must not be broadcast.
    pairs = left.join(right.hint("merge"), ["part", "dims"]).select("dims", "q_ids", "q_data", "c_ids", "c_data")
    found = pairs.mapInPandas(search, "query_id long, id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
