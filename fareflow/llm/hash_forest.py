"""Approximate nearest neighbours by inner product with a forest of sorted hash strings.

Every tree gives a vector a string of symbols. A symbol names the axis (and its side) that
a random projection of the vector lies closest to, so near vectors share long prefixes. A
tree is the sorted array of these strings; the vectors below a prefix are one run of it. A
query descends to its longest matching prefixes and then ascends in all trees at once, one
symbol at a time, until the trees together offer ``least_candidates`` vectors and a fixed
share of the table. Its neighbours are the best of these by their exact inner products.
The share matters because evenly spread vectors have neighbours that are hardly closer
than the rest: a fixed number of candidates would miss more of them the larger the table.

Sorted arrays are cut into pieces of a few thousand vectors, by their first symbols and,
where one prefix holds more, by row: each piece is searched by itself, and only the best
few of each piece travel on. Equal vectors are indexed once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from fareflow.llm.common import stored

BITS = 5
AXES = 1 << (BITS - 1)
SYMBOLS = 6
PIECE = 8192


def _strings(points: np.ndarray, trees: int, seed: int) -> np.ndarray:
    """Vectors by trees: SYMBOLS symbols of BITS bits each, the first one highest."""
    size = points.shape[1]
    rng = np.random.default_rng(seed)
    labels = np.zeros((len(points), trees), dtype=np.int64)
    for tree in range(trees):
        axes = rng.normal(size=(SYMBOLS, max(size, AXES), AXES))
        for symbol in range(SYMBOLS):
            turned = points @ np.linalg.qr(axes[symbol])[0][:size]
            axis = np.abs(turned).argmax(axis=1)
            side = turned[np.arange(len(points)), axis] > 0
            labels[:, tree] = labels[:, tree] << BITS | axis << 1 | side
    return labels


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return np.asarray(column.flatten(), dtype=np.float64).reshape(-1, size)


def _usable(vectors: DataFrame, vector: str) -> DataFrame:
    number = F.col(vector)
    bad = F.exists(number, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(number.isNotNull() & (F.size(number) > 0) & ~F.coalesce(bad, F.lit(True))
                         & F.exists(number, lambda x: x != 0))


def _prefix(level: int, label: str = "label"):
    return F.shiftright(F.col(label), BITS * (SYMBOLS - level))


def _scores(matrix: np.ndarray, asked: np.ndarray, low: np.ndarray, high: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(row of ``asked``, its products with its run of ``matrix``); rows with the same run are multiplied together."""
    rows = np.lexsort((high, low))
    rows = rows[high[rows] > low[rows]]
    new = np.flatnonzero((np.diff(low[rows]) != 0) | (np.diff(high[rows]) != 0)) + 1
    for same in np.split(rows, new):
        for start in range(0, len(same), 128):
            some = same[start:start + 128]
            yield from zip(some.tolist(), asked[some] @ matrix[low[some[0]]:high[some[0]]].T)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, trees: int = 20, least_candidates: int = 20_000,
            id_column: str = "vec_id", vector_column: str = "embedding", seed: int = 5, least_share: float = 0.4) -> DataFrame:
    """The ``k`` nearest vectors of every query: (query_id, rank, vec_id, score), nearest first.

    ``queries`` has the same id and vector columns. Score is the inner product in double
    precision; ties go to the smaller id. A row with the query's own id is not its
    neighbour. Vectors that are null, empty, zero or hold a null or non-finite number take
    no part, nor do those whose length differs from the most common one, or rows without
    an id. Of rows that repeat an id and vector one counts. Up to ``least_candidates``
    vectors the search is exhaustive; beyond, the trees offer at least ``least_share`` of all
    distinct vectors, counted once per tree. A larger number or share finds more at more cost.
    """
    names = [F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")]
    points = _usable(vectors.select(*names).where("id is not null"), "vector")
    asked = _usable(queries.select(*names).where("id is not null"), "vector").dropDuplicates(["id"])
    sizes = points.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.max(F.sqrt(F.aggregate(
        "vector", F.lit(0.0), lambda total, x: total + x * x))).alias("longest")).orderBy(F.desc("n"), F.desc("size")).first()
    if sizes is None:
        return points.select(F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias("vec_id"),
                             F.lit(0.0).alias("score"))
    size, longest = sizes["size"], sizes["longest"]
    # one entry per distinct vector; a query takes at most k of its rows, besides its own
    order = W.partitionBy("vector").orderBy("id")
    distinct = (points.where(F.size("vector") == size).distinct().withColumn("place", F.row_number().over(order))
                .where(F.col("place") <= k + 1).groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))

    def index(as_query: bool):
        def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if not batch.num_rows:
                    continue
                matrix = _matrix(batch.column(1), size)
                # an extra coordinate makes all indexed vectors equally long, so that close means a large inner product
                norm = np.linalg.norm(matrix, axis=1, keepdims=True)
                scaled = matrix / (norm if as_query else longest)
                rest = 0 * norm if as_query else np.sqrt(np.maximum(0, 1 - (norm / longest) ** 2))
                labels = _strings(np.concatenate([scaled, rest], axis=1), trees, seed)
                rows = np.repeat(np.arange(len(matrix)), trees)
                packed = pa.array([row.tobytes() for row in matrix], pa.binary())
                yield pa.record_batch([batch.column(0).take(pa.array(rows)), packed.take(pa.array(rows)),
                                       pa.array(np.tile(np.arange(trees, dtype=np.int32), len(matrix))), pa.array(labels.ravel())],
                                      names=["ids", "vector", "tree", "label"])
        return strings

    forest = stored(distinct.select("ids", "vector").mapInArrow(index(False), "ids array<long>, vector binary, tree int, label long"),
                    "hash-forest")
    seekers = stored(asked.where(F.size("vector") == size).select(F.array("id").alias("ids"), "vector")
                     .mapInArrow(index(True), "ids array<long>, vector binary, tree int, label long")
                     .select(F.col("ids")[0].alias("query"), "vector", "tree", "label"), "hash-forest-queries")

    # ascend in all trees together: the deepest level at which they offer enough candidates
    enough_offered = max(least_candidates, least_share * forest.where("tree = 0").count())
    levels = F.explode(F.sequence(F.lit(1), F.lit(SYMBOLS))).alias("level")
    at_level = F.expr(f"shiftright(label, {BITS} * ({SYMBOLS} - level))").alias("prefix")
    runs = (forest.groupBy("tree", "label").agg(F.count("*").alias("n")).select("tree", "label", "n", levels)
            .groupBy("tree", "level", at_level).agg(F.sum("n").alias("n")))
    offered = (seekers.select("query", "tree", "label", levels).select("query", "tree", "level", at_level)
               .join(runs, ["tree", "level", "prefix"]).groupBy("query", "level").agg(F.sum("n").alias("n"))
               .where(F.col("n") >= enough_offered).groupBy("query").agg(F.max("level").alias("stop")))
    seekers = seekers.join(offered, "query", "left").withColumn("stop", F.coalesce("stop", F.lit(0)))
    seekers = seekers.where("stop > 0 or tree = 0")  # at the root every tree offers the same vectors

    # pieces of the sorted arrays: by first symbol, and by row where a symbol holds more than a piece
    first = _prefix(1)
    pieces = forest.groupBy("tree", first.alias("head")).agg(F.ceil(F.count("*") / PIECE).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("vector"), F.col("parts")).cast("int")
    shelved = (forest.withColumn("head", first).join(pieces, ["tree", "head"])
               .select("tree", "head", part.alias("part"), "ids", "vector", "label"))
    visits = (seekers.where("stop > 0").withColumn("head", first).join(pieces, ["tree", "head"])
              .unionByName(seekers.where("stop = 0").join(pieces, "tree").select("query", "vector", "tree", "label", "stop", "head", "parts"))
              .select("tree", "head", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "query", "vector", "label", "stop"))

    def search(shelf: pa.Table, visitors: pa.Table) -> pa.Table:
        found: list[list[np.ndarray]] = [[], [], []]
        if shelf.num_rows and visitors.num_rows:
            labels = shelf.column("label").to_numpy()
            rank = np.argsort(labels, kind="stable")
            labels = labels[rank]
            matrix = np.frombuffer(b"".join(shelf.column("vector").to_pylist()), np.float64).reshape(-1, size)[rank]
            ids = [shelf.column("ids")[int(i)].as_py() for i in rank]
            points_asked = np.frombuffer(b"".join(visitors.column("vector").to_pylist()), np.float64).reshape(-1, size)
            shift = BITS * (SYMBOLS - visitors.column("stop").to_numpy().astype(np.int64))
            own = visitors.column("label").to_numpy() >> shift
            low = np.searchsorted(labels, own << shift, side="left")
            high = np.searchsorted(labels, (own + 1) << shift, side="left")
            whole = visitors.column("stop").to_numpy() == 0
            low[whole], high[whole] = 0, len(labels)
            names = visitors.column("query").to_pylist()
            for row, scores in _scores(matrix, points_asked, low, high):
                run, query = matrix[low[row]:high[row]], names[row]
                enough = min(len(scores), k + 1)
                worst = np.partition(scores, len(scores) - enough)[len(scores) - enough]
                near = np.flatnonzero(scores >= worst - 1e-9)
                exact = (run[near] * points_asked[row]).sum(axis=1)
                pairs = sorted((-score, name) for score, place in zip(exact.tolist(), near.tolist())
                               for name in ids[low[row] + place] if name != query)[:k]
                found[0].append(np.full(len(pairs), query, dtype=np.int64))
                found[1].append(np.array([name for _, name in pairs], dtype=np.int64))
                found[2].append(np.array([-score for score, _ in pairs], dtype=np.float64))
        columns = [np.concatenate(x) if x else np.zeros(0, kind) for x, kind in zip(found, (np.int64, np.int64, np.float64))]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    place = ["tree", "head", "part"]
    best = (shelved.groupBy(*place).cogroup(visits.groupBy(*place))
            .applyInArrow(search, "query_id long, vec_id long, score double")
            .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    nearest_first = W.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
