"""Approximate maximum inner product search (MIPS) over balanced posting lists.

Each vector is stored in the posting list of its nearest centroid, and boundary vectors are replicated to a few more.
A query finds its nearest centroids through an in-memory graph and scans the lists whose distance is within a ratio
of the smallest distance (Chen et al., "SPANN", 2021). An extra coordinate gives all vectors the same norm, which
reduces MIPS to nearest neighbour search (Bachrach et al., 2014).

The number of lists grows with the table, so the centroids form a tree of cells with one root per vector dimension.
Each cell's centroids are fitted on the executors, and vectors and queries are shuffled from one level to the next.
No part of the index is collected or broadcast.

The number of lists a query must probe depends on how clustered the data is, so the beam width and ratios are not
fixed: they are calibrated to a target recall using the exact neighbours of a bounded sample of the queries.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    hypot,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from barweave.llm.best_hits import (
    HITS_SCHEMA,
    TopKScanner,
    merge_hits,
    merged,
    explode_ranked_hits,
)
from barweave.llm.frames import (
    bounded_sample,
    salted_lookup_join,
    slice_batches,
    materialize,
)
from barweave.llm.index_cells import (
    CENTROIDS_SCHEMA,
    IndexCell,
    assign_children,
    fit_centroids,
)
from barweave.llm.vectors import to_matrix, select_vectors

_COMPONENT_BATCH_SIZE = 1 << 17

# An oversized cell may have up to this multiple of the configured fanout.
_OVERSIZE_FACTOR = 4


@dataclass(frozen=True)
class IndexSettings:
    """Index layout settings. Each cell's centroids are fitted on at most about ``sample_size`` vectors.

    Every vector is indexed. There is one posting list per ``list_size`` vectors, under as many levels of cells with
    ``fanout`` children as needed. A vector is assigned to at most ``replicas`` lists, whose centroids are within
    ``1 + slack`` times the nearest one's distance. A task processes about ``page_size`` vectors and queries at a time.
    """

    list_size: int = 64
    fanout: int = 128
    sample_size: int = 16_384
    replicas: int = 4
    slack: float = 0.1
    page_size: int = 16_384
    seed: int = 0

    def __post_init__(self):
        if self.fanout < 2 or self.sample_size < 100:
            raise ValueError(
                "A cell needs at least two children, and a sample of a hundred vectors"
            )


@dataclass(frozen=True)
class ProbeSettings:
    """Beam search settings: keep a cell's ``width`` nearest centroids and probe those within the level's ratio."""

    width: int
    ratios: Sequence[float]


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    recall: float = 0.96,
    settings: IndexSettings = IndexSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return ``k`` approximate nearest neighbours per query: ``query_id``, 1-based ``rank``, id and exact ``score``.

    The score is the double-precision inner product, with ties broken by ascending id. Candidates are all rows with
    the query's vector dimension, excluding its own id. If there are fewer than ``k``, all of them are returned.

    Rows are dropped if their id is null, or if their vector is null, all zeros, or has null or non-finite components.
    Results are deduplicated by id, keeping the highest score. Other columns are ignored. The result is empty if there
    are no candidates or no queries.
    """
    rows, valid_queries = (
        select_vectors(df, id_column, vector_column).dropna()
        for df in (embeddings, queries)
    )
    index = PostingIndex.build(rows, settings)
    return index.search(
        valid_queries, k, index.calibrate(valid_queries, k, recall)
    ).withColumnRenamed("id", id_column)


def exact_neighbours(rows: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Find the exact neighbours of a small query set in one full scan. Both inputs need ``id`` and ``vector``."""
    broadcast_queries = rows.sparkSession.sparkContext.broadcast(
        _group_by_dimension(queries)
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_hits = []
        for batch in slice_batches(batches, 1, _COMPONENT_BATCH_SIZE):
            for dimension, candidates in _group_by_dimension(batch).items():
                if query_group := broadcast_queries.value.get(dimension):
                    scanner = TopKScanner(*query_group, *candidates, k)
                    scanner.compare(
                        np.arange(len(query_group[0])), np.arange(len(candidates[0]))
                    )
                    top_hits = [
                        merge_hits(
                            pa.Table.from_batches([*top_hits, scanner.hits()]), k
                        )
                    ]
        yield from top_hits

    return explode_ranked_hits(
        merged(rows.select("id", "vector").mapInArrow(scan_partition, HITS_SCHEMA), k)
    )


@dataclass(frozen=True)
class PostingIndex:
    """A materialized index over rows with an ``id`` and a valid ``vector``, reusable across searches.

    Each DataFrame in ``levels`` has one row per cell. Each row of ``postings`` has its leaf ``cell`` and a ``path``
    of the children it was assigned to at each level. The children at the last level are its posting lists.
    """

    levels: Sequence[DataFrame]
    postings: DataFrame
    settings: IndexSettings

    @classmethod
    def build(
        cls, rows: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> "PostingIndex":
        """Build an index over all rows."""
        rows = materialize(
            _assign_root_cells(rows).withColumn(
                "path", array().cast("array<array<int>>")
            )
        )
        max_cell_size = rows.groupBy("cell").count().agg(F.max("count")).first()[0] or 0
        depth = next(
            num_levels
            for num_levels in count(1)
            if settings.list_size * settings.fanout**num_levels >= max_cell_size
        )
        levels = []
        for levels_below in reversed(range(depth)):
            centroids = materialize(
                _fit_cell_centroids(
                    rows, settings.list_size * settings.fanout**levels_below, settings
                )
            )
            assign = partial(
                assign_children,
                1 if levels_below else settings.replicas,
                settings.slack,
            )
            rows = materialize(
                _apply_per_cell(
                    rows,
                    centroids,
                    settings,
                    assign,
                    f"{rows.schema.toDDL()}, homes array<int>",
                )
            )
            child_counts = rows.groupBy("cell", col("homes")[0].alias("child")).count()
            sizes = sort_array(collect_list(struct("child", "count"))).alias("sizes")
            levels.append(
                materialize(
                    centroids.join(child_counts.groupBy("cell").agg(sizes), "cell")
                )
            )
            cell = xxhash64("cell", col("homes")[0]) if levels_below else col("cell")
            rows = rows.withColumns(
                {"cell": cell, "path": array_append("path", col("homes"))}
            ).drop("homes")
        return cls(levels, rows, settings)

    def calibrate(
        self, queries: DataFrame, k: int, recall: float, sample_size: int = 256
    ) -> ProbeSettings:
        """Return probe settings that reach the target ``recall`` on a sample of at most ``sample_size`` queries."""
        widths = [
            (k + 1) << shift
            for shift in range(
                (_OVERSIZE_FACTOR * self.settings.fanout // k).bit_length() + 1
            )
        ]
        required_ratios = self._ratios_needed(
            materialize(bounded_sample(queries, "id", queries.count(), sample_size)),
            k,
            widths,
        )
        if not len(required_ratios):
            return ProbeSettings(widths[0], [1.0] * len(self.levels))
        cutoff = min(int(recall * len(required_ratios)), len(required_ratios) - 1)
        width_index = np.flatnonzero(
            np.isfinite(required_ratios).all(axis=1).sum(axis=0) > cutoff
        )[0]
        reachable_ratios = required_ratios[
            np.isfinite(required_ratios[..., width_index]).all(axis=1), :, width_index
        ]
        # Drop the query-neighbour pairs whose ratio ranks highest at any level, to balance recall loss across levels.
        pair_order = (
            reachable_ratios.argsort(axis=0)
            .argsort(axis=0)
            .max(axis=1)
            .argsort(kind="stable")
        )
        return ProbeSettings(
            widths[width_index],
            reachable_ratios[pair_order[: cutoff + 1]].max(axis=0).tolist(),
        )

    def search(
        self, queries: DataFrame, k: int, probe_settings: ProbeSettings
    ) -> DataFrame:
        """Return ``query_id``, ``rank``, ``id`` and ``score`` for the top ``k`` rows in each query's probed lists."""

        def scan_lists(
            probes: pa.Table, postings: pa.Table, probed_lists: Iterator[tuple]
        ) -> pa.Table:
            scanner = TopKScanner(
                *_to_ids_and_matrix(probes), *_to_ids_and_matrix(postings), k
            )
            for probe_indices, posting_indices in probed_lists:
                scanner.compare(probe_indices, posting_indices)
            return pa.Table.from_batches([scanner.hits()])

        return explode_ranked_hits(
            merged(
                self._visit_lists(queries, k, probe_settings, scan_lists, HITS_SCHEMA),
                k,
            )
        )

    def comparisons(
        self, queries: DataFrame, k: int, probe_settings: ProbeSettings
    ) -> int:
        """Count the query-posting pairs a search would score. Brute force scores rows times queries."""

        def count_pairs(
            probes: pa.Table, postings: pa.Table, probed_lists: Iterator[tuple]
        ) -> pa.Table:
            return pa.table(
                {
                    "pairs": [
                        sum(
                            len(probe_indices) * len(posting_indices)
                            for probe_indices, posting_indices in probed_lists
                        )
                    ]
                }
            )

        return (
            self._visit_lists(queries, k, probe_settings, count_pairs, "pairs long")
            .agg(F.sum("pairs"))
            .first()[0]
            or 0
        )

    def _ratios_needed(
        self, queries: DataFrame, k: int, widths: Sequence[int]
    ) -> np.ndarray:
        """Return the distance ratio a query needs to reach each true neighbour, by neighbour, level and width."""
        ground_truth = materialize(
            exact_neighbours(self.postings, queries.toArrow(), k).select(
                "query_id", "id"
            )
        )
        paths = self.postings.select("id", "path", size("vector").alias("length")).join(
            broadcast(ground_truth), "id"
        )
        paths = paths.groupBy("query_id", col("id").alias("found"), "length").agg(
            F.min("path").alias("path")
        )
        join_condition = (col("query_id") == col("id")) & (
            col("length") == size("vector")
        )
        probes = (
            _build_probes(queries, k)
            .join(paths, join_condition)
            .withColumn("needed", array().cast("array<double>"))
        )

        def compute_ratios(probes: pa.Table, cell: pa.Table) -> pa.Table:
            ratios, reference = IndexCell(cell).ratios_needed(probes, widths)
            return probes.append_column("ratios", pa.array(list(ratios))).append_column(
                "nearest", pa.array(reference)
            )

        for depth, cells in enumerate(self.levels):
            probes = materialize(probes.withColumn("homes", col("path")[depth]))
            schema = f"{probes.schema.toDDL()}, ratios array<double>, nearest double"
            next_level_columns = {
                "cell": xxhash64("cell", col("homes")[0]),
                "reference": col("nearest"),
            }
            probes = _apply_per_cell(
                probes, cells, self.settings, compute_ratios, schema
            ).withColumns(next_level_columns)
            probes = probes.withColumn("needed", concat("needed", "ratios")).drop(
                "ratios", "nearest"
            )
        required_ratios = (
            probes.select(xxhash64("draw", "found").alias("pair"), "needed")
            .toArrow()
            .sort_by("pair")
        )
        return to_matrix(required_ratios["needed"]).reshape(
            -1, len(self.levels), len(widths)
        )

    def _visit_lists(
        self,
        queries: DataFrame,
        k: int,
        probe_settings: ProbeSettings,
        visitor: Callable,
        schema: str,
    ) -> DataFrame:
        """Route queries to leaf cells and call ``visitor`` on each pair of probe and posting partitions in a cell.

        ``visitor`` receives the probes, the postings, and the (probe indices, posting indices) of each probed list.
        """
        probes = materialize(_build_probes(queries, k))
        for cells, ratio in zip(self.levels[:-1], probe_settings.ratios):
            route = partial(_route_probes, probe_settings.width, ratio)
            routed_schema = f"{probes.schema.toDDL()}, child int"
            routed = _apply_per_cell(probes, cells, self.settings, route, routed_schema)
            probes = materialize(
                routed.withColumn("cell", xxhash64("cell", "child")).drop("child")
            )

        def process_tile(probes_and_cell: pa.Table, postings: pa.Table) -> pa.Table:
            is_probe = pc.is_valid(probes_and_cell["id"])
            probes = probes_and_cell.filter(is_probe)
            if not (len(probes) and len(postings)):
                return pa.table({})
            routes = IndexCell(probes_and_cell.filter(pc.invert(is_probe))).route(
                probes, probe_settings.width, probe_settings.ratios[-1]
            )
            probe_indices = routes["probe"].to_numpy()
            probed_list_ids = routes["child"].to_numpy()
            posting_indices, list_ids = (
                func(postings["homes"]).to_numpy()
                for func in (pc.list_parent_indices, pc.list_flatten)
            )
            probed_lists = (
                (
                    probe_indices[probed_list_ids == list_id],
                    posting_indices[list_ids == list_id],
                )
                for list_id in np.intersect1d(probed_list_ids, list_ids)
            )
            return visitor(probes, postings, probed_lists)

        postings = self.postings.withColumn("homes", element_at("path", -1)).drop(
            "path"
        )
        page_size = self.settings.page_size
        tile_keys = ["cell", "share", "page"]
        partition_counts = materialize(
            _count_partitions(probes, page_size, "shares").join(
                _count_partitions(postings, page_size, "pages"), "cell"
            )
        )
        probes = _assign_partitions(
            salted_lookup_join(probes, partition_counts, "cell", "draw"), "share"
        )
        probes_and_cells = probes.unionByName(
            _replicate_to_partitions(
                self.levels[-1].join(partition_counts, "cell"), "share"
            ),
            allowMissingColumns=True,
        )
        postings = _replicate_to_partitions(
            _assign_partitions(
                salted_lookup_join(postings, partition_counts, "cell", "draw"), "page"
            ),
            "share",
        )
        return (
            _replicate_to_partitions(probes_and_cells, "page")
            .groupBy(*tile_keys)
            .cogroup(postings.groupBy(*tile_keys))
            .applyInArrow(process_tile, schema)
        )


def _assign_root_cells(rows: DataFrame) -> DataFrame:
    """Deduplicate rows, assign a root ``cell`` by vector dimension, and add a ``draw`` hash for partitioning."""
    routing_columns = {
        "cell": size("vector").cast("long"),
        "draw": xxhash64("id", "vector"),
    }
    return rows.select("id", "vector").distinct().withColumns(routing_columns)


def _build_probes(queries: DataFrame, k: int) -> DataFrame:
    return _assign_root_cells(queries).withColumns(
        {"owed": lit(k + 1).cast("long"), "reference": lit(np.nan)}
    )


def _route_probes(
    width: int, ratio: float, probes: pa.Table, cell: pa.Table
) -> pa.Table:
    routes = IndexCell(cell).route(probes, width, ratio)
    routed = probes.drop_columns(["owed", "reference"]).take(routes["probe"])
    return pa.table(
        [*routed.columns, *routes.columns[1:]],
        [*routed.column_names, *routes.column_names[1:]],
    )


def _fit_cell_centroids(
    rows: DataFrame, rows_per_child: int, settings: IndexSettings
) -> DataFrame:
    num_children = least(
        ceil(F.count("*") / rows_per_child), lit(_OVERSIZE_FACTOR * settings.fanout)
    )
    cell_stats = rows.groupBy("cell").agg(
        num_children.alias("children"),
        ceil(F.count("*") / settings.sample_size).alias("parts"),
        F.max(aggregate("vector", lit(0.0), hypot)).alias("longest"),
    )

    def fit(sample: pa.Table) -> pa.Table:
        return fit_centroids(sample, settings.seed)

    sample = _assign_partitions(
        salted_lookup_join(rows, materialize(cell_stats), "cell", "draw"), "part"
    ).where(col("part") == 0)
    return sample.groupBy("cell").applyInArrow(fit, CENTROIDS_SCHEMA)


def _apply_per_cell(
    rows: DataFrame,
    cells: DataFrame,
    settings: IndexSettings,
    func: Callable,
    schema: str,
) -> DataFrame:
    """Split each cell's rows into pages and apply ``func`` to each page and its matching row from ``cells``."""
    page_counts = materialize(_count_partitions(rows, settings.page_size, "pages"))
    page_keys = ["cell", "page"]
    grouped_rows = _assign_partitions(
        salted_lookup_join(rows, page_counts, "cell", "draw"), "page"
    ).groupBy(*page_keys)

    def process_page(rows: pa.Table, cell: pa.Table) -> pa.Table:
        return (
            func(rows.drop_columns("page"), cell)
            if len(rows) and len(cell)
            else pa.table({})
        )

    return grouped_rows.cogroup(
        _replicate_to_partitions(cells.join(page_counts, "cell"), "page").groupBy(
            *page_keys
        )
    ).applyInArrow(process_page, schema)


def _count_partitions(
    rows: DataFrame, partition_size: int, output_column: str
) -> DataFrame:
    return rows.groupBy("cell").agg(
        ceil(F.count("*") / partition_size).alias(output_column)
    )


def _assign_partitions(rows: DataFrame, partition_column: str) -> DataFrame:
    return rows.withColumn(partition_column, pmod("draw", f"{partition_column}s")).drop(
        f"{partition_column}s"
    )


def _replicate_to_partitions(rows: DataFrame, partition_column: str) -> DataFrame:
    return rows.withColumn(
        partition_column, explode(sequence(lit(0), col(f"{partition_column}s") - 1))
    ).drop(f"{partition_column}s")


def _to_ids_and_matrix(
    rows: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray]:
    return rows["id"].to_numpy(), to_matrix(rows["vector"])


def _group_by_dimension(
    rows: pa.Table | pa.RecordBatch,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    dims = pc.list_value_length(rows["vector"])
    return {
        dim: _to_ids_and_matrix(rows.filter(pc.equal(dims, dim)))
        for dim in dims.unique().to_pylist()
    }
