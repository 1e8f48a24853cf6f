"""k-nearest training baskets by Euclidean distance on unscaled features, as a spatial join.

1. Among training baskets with identical features, only the k with the lowest ids can be
   neighbours, so the other duplicates are dropped before the shuffle.
2. A k-d tree over the basket columns and the most frequent items' counts partitions the training
   baskets into cells of similar size.
3. Every example is searched in its home cell, giving an upper bound on its neighbour distances.
4. It is then sent only to the other cells within that bound, and the results merge into a top k.

The splits come from a sample, but they only balance the load and never change the result. Skewed
cells are salted on both sides of the join, so the number of rows per task is bounded.

The cost of an exact search is superlinear in the data size, because outlier baskets have distant
neighbours. ``slack`` reduces that cost in exchange for a bounded approximation error.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillwise.models.cell_search import (
    SearchConfig,
    dense_vectors,
    search_cell,
    candidate_membership,
)
from tillwise.models.matches import MATCH_COLUMN_TYPES, Matches, merge_top_k
from tillwise.models.regions import CENTS, KDTree
from tillwise.operators.features import BASKET_FEATURES, item_frequencies
from tillwise.sizing import get_partition_count
from tillwise.workspace import materialize, materialize_all

NEIGHBOURS = 3
VECTOR_COLUMNS = ("candidates", "item_names", "item_counts", *BASKET_FEATURES)

# A tile's dense matrix has about 2**24 elements; the target cell size is half a tile.
TILE_CELLS = 1 << 24
MIN_CELL_ROWS = 2_000
MAX_CELLS = 1 << 17
SAMPLES_PER_CELL = 8
MIN_SAMPLES = 4_000
CUT_ITEMS = 58

# Maps matches and a candidate membership mask to (example indices, candidate indices, columns).
MatchReporter = Callable[
    [Matches, np.ndarray], Iterable[tuple[np.ndarray, np.ndarray, dict]]
]


def score(
    train: DataFrame,
    examples: DataFrame,
    keys: Sequence[str] = ("basket_id",),
    k: int = NEIGHBOURS,
    slack: float = 1.0,
) -> DataFrame:
    """Return the positive rate ``p`` of the :func:`nearest`, and ``last_distance`` to the k-th."""
    return _compute_votes(train, examples, keys, [k], slack).drop("model_size")


def scores_by_size(
    train: DataFrame, examples: DataFrame, keys: Sequence[str], k_values: Sequence[int]
) -> DataFrame:
    """Compute ``p`` for each ``model_size`` (number of neighbours) from a single search."""
    return _compute_votes(train, examples, keys, sorted(set(k_values)), 1.0).drop(
        "last_distance"
    )


def nearest(
    train: DataFrame,
    examples: DataFrame,
    keys: Sequence[str] = ("basket_id",),
    k: int = NEIGHBOURS,
    slack: float = 1.0,
) -> DataFrame:
    """Find the k nearest neighbours per example and candidate.

    Each row has ``rank``, ``neighbour_id`` and ``distance``; ties go to the lower id. A ``slack``
    above 1 makes the search approximate: the distance at each rank is guaranteed to be at most
    ``slack`` times the exact one.
    """

    def report_neighbours(matches: Matches, membership: np.ndarray):
        match_idx, candidate_idx = np.nonzero(matches.serves)
        columns = {
            "neighbour_id": matches.neighbour_id[match_idx],
            "neighbour_label": matches.neighbour_label[match_idx].astype(np.int32),
            "rank": matches.ranks()[match_idx, candidate_idx],
            "distance": np.sqrt(matches.squared[match_idx]) / CENTS,
        }
        yield matches.row[match_idx], candidate_idx, columns

    output_ddl = "neighbour_id bigint, neighbour_label int, rank int, distance double"
    return _merge_tile_matches(
        _find_matches(train, examples, keys, k, slack),
        keys,
        k,
        report_neighbours,
        output_ddl,
    )


def _compute_votes(
    train: DataFrame,
    examples: DataFrame,
    keys: Sequence[str],
    k_values: Sequence[int],
    slack: float,
) -> DataFrame:
    """Score each example, candidate and k; without neighbours, ``p`` is 0 and the distance null."""

    def report_votes(matches: Matches, membership: np.ndarray):
        match_idx, candidate_idx = np.nonzero(matches.serves)
        slot = matches.row[match_idx] * membership.shape[1] + candidate_idx
        rank = matches.ranks()[match_idx, candidate_idx]
        requested = np.flatnonzero(membership)
        for n_neighbours in k_values:
            top_slots = slot[rank <= n_neighbours]
            top_matches = match_idx[rank <= n_neighbours]
            count = np.bincount(top_slots, minlength=membership.size)[requested]
            positives = np.bincount(
                top_slots, matches.neighbour_label[top_matches], membership.size
            )[requested]
            max_squared = np.zeros(membership.size)
            np.maximum.at(max_squared, top_slots, matches.squared[top_matches])
            columns = {
                "model_size": np.full(len(requested), n_neighbours, np.int32),
                "p": positives / np.maximum(count, 1),
                "last_distance": pa.array(
                    np.sqrt(max_squared[requested]) / CENTS, mask=count == 0
                ),
            }
            yield *np.nonzero(membership), columns

    k = max(k_values)
    output_ddl = "model_size int, p double, last_distance double"
    return _merge_tile_matches(
        _find_matches(train, examples, keys, k, slack),
        keys,
        k,
        report_votes,
        output_ddl,
    )


def _merge_tile_matches(
    matches: DataFrame,
    keys: Sequence[str],
    k: int,
    report: MatchReporter,
    output_ddl: str,
) -> DataFrame:
    """Merge each example's ``matches`` across tiles and pass its top k to ``report``."""

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_example(batches):
            ids = table["example_no"].to_numpy()
            _, first_idx, example_idx = np.unique(
                ids, return_index=True, return_inverse=True
            )
            examples = table.select([*keys, "candidates", "label"]).take(first_idx)
            candidates, membership = candidate_membership(examples)
            top_k = merge_top_k([Matches.from_lists(table, example_idx, membership)], k)
            for row_idx, candidate_idx, columns in report(top_k, membership):
                base_columns = {key: examples[key].take(row_idx) for key in keys}
                base_columns |= {"candidate": candidates.take(candidate_idx)}
                base_columns |= {"label": examples["label"].take(row_idx)}
                yield from pa.table(base_columns | columns).to_batches()

    base_ddl = matches.selectExpr(
        *keys, "candidates[0] AS candidate", "label"
    ).schema.toDDL()
    partitioned = matches.repartition(get_partition_count(matches), "example_no")
    return partitioned.sortWithinPartitions("example_no").mapInArrow(
        merge_partition, f"{base_ddl}, {output_ddl}"
    )


def _rebatch_by_example(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch sorted input so that all rows of an example are in the same table."""
    pending = []
    for batch in filter(len, batches):
        ids = batch["example_no"].to_numpy()
        if last_example_start := int(np.searchsorted(ids, ids[-1])):
            yield pa.Table.from_batches([*pending, batch[:last_example_start]])
            pending = []
        pending.append(batch[last_example_start:])
    if pending:
        yield pa.Table.from_batches(pending)


def _find_matches(
    train: DataFrame, examples: DataFrame, keys: Sequence[str], k: int, slack: float
) -> DataFrame:
    """Return a row of matches per example and searched tile; every example has at least one row."""
    duplicate_rank = F.row_number().over(
        Window.partitionBy(*VECTOR_COLUMNS).orderBy("basket_id")
    )
    ranked = _to_vectors(train, ["basket_id"]).withColumn("copy_no", duplicate_rank)
    pruned = ranked.where(F.col("copy_no") <= k).drop("copy_no")
    points, queries = materialize_all(pruned, _to_vectors(examples, keys))

    vocabulary = [item for item, _ in item_frequencies(points).most_common()]
    split_items = vocabulary[:CUT_ITEMS]
    tile_rows = max(
        TILE_CELLS // (len(vocabulary) + len(BASKET_FEATURES)), 2 * MIN_CELL_ROWS
    )
    tree = _plan_cells(points, split_items, tile_rows // 2)
    cell = _assign_cell(tree, split_items)
    initial_state = {"cell": cell, "bound": F.lit(math.inf), "is_home": F.lit(True)}
    initial_state["example_no"] = F.monotonically_increasing_id()
    points, queries = materialize_all(
        points.withColumn("cell", cell), queries.withColumns(initial_state)
    )

    config = SearchConfig(vocabulary, split_items, tree, k, slack)
    search = partial(_search_cells, points, config, tile_rows)
    home_matches = materialize(search(queries))
    # Each home-cell tile gives an example one bound; use the tightest to search the other cells.
    bound_window = Window.partitionBy("example_no").orderBy("bound")
    cross_cell_queries = (
        home_matches.where(F.size("visits") > 0)
        .withColumn("tile_no", F.row_number().over(bound_window))
        .where("tile_no = 1")
        .withColumns({"cell": F.explode("visits"), "is_home": F.lit(False)})
    )
    matches = home_matches.unionByName(
        search(cross_cell_queries.select(queries.columns))
    )
    return matches.select(
        "example_no", *keys, "candidates", "label", *MATCH_COLUMN_TYPES
    )


def _to_vectors(examples: DataFrame, keys: Sequence[str]) -> DataFrame:
    vectors = examples.where(F.size("candidates") > 0).select(
        *keys, "label", *VECTOR_COLUMNS
    )
    return vectors.withColumn(
        "total_value", (F.col("total_value") * CENTS).cast("bigint")
    )


def _plan_cells(points: DataFrame, items: list[str], rows_per_cell: int) -> KDTree:
    """Build a median-split k-d tree from a sample whose size is bounded by the cell count."""
    n_points = max(points.count(), 1)
    cores = points.sparkSession.sparkContext.defaultParallelism
    n_cells = min(
        max(n_points / rows_per_cell, min(4 * cores, n_points / MIN_CELL_ROWS)),
        MAX_CELLS,
    )
    fraction = min(max(n_cells * SAMPLES_PER_CELL, MIN_SAMPLES) / n_points, 1.0)
    sample = points.select(*VECTOR_COLUMNS[1:]).sample(fraction, seed=0).toArrow()
    return KDTree(dense_vectors(sample, items), len(sample) / n_cells)


def _assign_cell(tree: KDTree, items: list[str]) -> Column:
    @F.arrow_udf("int")
    def find_cell(rows: pa.Array) -> pa.Array:
        vectors = dense_vectors(pa.Table.from_struct_array(rows), items)
        return pa.array(tree.containing(vectors), pa.int32())

    return find_cell(F.struct(*VECTOR_COLUMNS[1:]))


def _search_cells(
    points: DataFrame, search: SearchConfig, tile_rows: int, asking: DataFrame
) -> DataFrame:
    """Search the ``cell`` of each query in ``asking``, adding its matches and further ``visits``.

    A cell's points are hashed into tiles and its queries into lanes, and every tile is cogrouped
    with every lane. Unless the cell is skewed there is one of each.
    """

    def count_buckets(df: DataFrame, bucket_size: int, name: str) -> DataFrame:
        return df.groupBy("cell").agg(F.ceil(F.count("*") / bucket_size).alias(name))

    lanes = count_buckets(asking, tile_rows // 4, "lanes")
    tiles = count_buckets(points, tile_rows, "tiles")
    # Safe to collect and broadcast: there is one row per cell, and the number of cells is bounded.
    bucket_counts = lanes.join(tiles, "cell", "left").fillna(1).toArrow()
    grid = F.broadcast(asking.sparkSession.createDataFrame(bucket_counts))
    n_groups = int(np.dot(bucket_counts["lanes"], bucket_counts["tiles"]))
    n_partitions = min(max(n_groups, 1), 4 * get_partition_count(asking))
    group_keys = ["cell", "tile", "lane"]

    def salt_and_group(
        df: DataFrame, salt_column: str, replica_column: str
    ) -> GroupedData:
        # Both sides may share lineage; fresh aliases avoid ambiguous columns in the cogroup.
        salted = df.join(grid, "cell").selectExpr(
            *(f"{name} AS {name}" for name in df.columns),
            f"pmod(xxhash64(basket_id), {salt_column}s) AS {salt_column}",
            f"explode(sequence(0, {replica_column}s - 1)) AS {replica_column}",
        )
        return salted.repartition(n_partitions, *group_keys).groupBy(*group_keys)

    result_types = {"visits": "array<int>", **MATCH_COLUMN_TYPES}
    schema = asking.withColumns(
        {name: F.lit(None).cast(result_types[name]) for name in result_types}
    ).schema
    empty_result = to_arrow_schema(schema).empty_table()

    def search_group(lane: pa.Table, tile: pa.Table) -> pa.Table:
        return search_cell(search, lane, tile) if len(lane) else empty_result

    cogrouped = salt_and_group(asking, "lane", "tile").cogroup(
        salt_and_group(points, "tile", "lane")
    )
    return cogrouped.applyInArrow(search_group, schema)
