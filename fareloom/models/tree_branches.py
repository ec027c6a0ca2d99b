"""Trees too large for one process: upper levels (trunks) stay in memory and subtrees (branches) in a table."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass
from functools import partial
from itertools import groupby
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.models.encoding import Encoding
from fareloom.models.tree_nodes import StoppingCriteria, TreeNodes
from fareloom.models.tree_rows import FeatureBins, build_binned_blocks
from fareloom.models.tree_splits import NODE_TYPES, RowRouter, Sprouts
from fareloom.sources import storage

BUNDLE_SCHEMA = "bundle int, node_count bigint, " + ", ".join(
    f"`{name}` binary" for name in NODE_TYPES
)
GROUPS_PER_TASK = 8

_SUMS_SCHEMA = "block bigint, carried binary, totals binary"
# Secondary sort keys: within a bundle, the input for building its branches sorts before the rows to score.
MATERIAL, _DESCENDING = 0, 1

# Maps a model name to its stopping criteria and per-tree weights.
ModelSpecs = Mapping[str, tuple[StoppingCriteria, Sequence[float]]]
# Builds a bundle's branches from its ID and input records.
BranchBuilder = Callable[[int, Iterable], Sprouts]


class Trunks:
    """The upper levels of each tree. Every trunk leaf is the root of a branch; branches are numbered in tree order.

    Adjacent branches totalling about ``bundle_rows`` training rows form a *bundle*, processed by one task. Rows are
    shuffled in *waves* of ``wave_bundles`` bundles, so the disk only holds shuffle data for a few trees at a time.
    """

    def __init__(
        self,
        trees: Sequence[Sprouts],
        bins: FeatureBins,
        bundle_rows: int,
        wave_bundles: int,
    ):
        self.trees = trees
        self.bins = bins
        self.bundle_rows = bundle_rows
        self.wave_bundles = wave_bundles
        self.roots = Sprouts(
            **{
                name: self.at_leaves([getattr(tree, name) for tree in trees])
                for name in NODE_TYPES
            }
        )
        row_offsets = np.cumsum(self.roots.size) - self.roots.size
        self._bundles = np.unique(row_offsets // bundle_rows, return_inverse=True)[1]

    @property
    def waves(self) -> list[range]:
        bundles = range(self._bundles[-1] + 1)
        return [
            bundles[start : start + self.wave_bundles]
            for start in bundles[:: self.wave_bundles]
        ]

    def at_leaves(self, node_values: Sequence[np.ndarray]) -> np.ndarray:
        """Select the leaf entries from each trunk's per-node array, giving one value per branch."""
        return np.concatenate(
            [values[tree.column < 0] for tree, values in zip(self.trees, node_values)]
        )

    def branches_of(self, bundle: int) -> slice:
        return slice(*np.searchsorted(self._bundles, [bundle, bundle + 1]).tolist())

    def dealt(
        self, codes: np.ndarray, wave: range
    ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Route rows to a wave's bundles, yielding (tree ID, bundle ID, row indices, branch IDs) tuples."""
        in_wave = (self._bundles >= wave.start) & (self._bundles < wave.stop)
        router = RowRouter(codes, self.bins)
        dtype = np.min_scalar_type(len(self._bundles))
        for tree_id in np.unique(self.roots.tree[in_wave]).tolist():
            tree_branches = np.flatnonzero(self.roots.tree == tree_id)
            leaves = router.leaf_numbers(self.trees[tree_id])
            order = np.argsort(leaves, kind="stable")
            branches = leaves.take(order).astype(dtype) + dtype.type(tree_branches[0])
            bundles, first_indices = np.unique(
                self._bundles[tree_branches], return_index=True
            )
            starts = np.searchsorted(
                branches, tree_branches[first_indices].astype(dtype)
            ).tolist()
            for bundle, start, end in zip(
                bundles.tolist(), starts, [*starts[1:], len(order)]
            ):
                if bundle in wave and start < end:
                    yield tree_id, bundle, order[start:end], branches[start:end]


@dataclass(frozen=True)
class Branches:
    """Trunks and their branch table, which has one row per bundle and is partitioned by ``wave``."""

    trunks: Trunks
    table: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, trunks: Trunks, path: str) -> Branches:
        return cls(
            trunks, spark.read.schema(f"{BUNDLE_SCHEMA}, wave int").parquet(path)
        )

    def save(self, folder: str) -> None:
        writer = self.table.write.mode("overwrite").partitionBy("wave")
        trunks = self.trunks
        writer.parquet(storage.join(folder, "branches"), compression="zstd")
        document = {
            "trees": [
                {name: values.tolist() for name, values in vars(tree).items()}
                for tree in trunks.trees
            ],
            "bins": asdict(trunks.bins),
            "bundle_rows": trunks.bundle_rows,
            "wave_bundles": trunks.wave_bundles,
        }
        storage.write_json(
            self.table.sparkSession, storage.join(folder, "trunks.json"), document
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Branches:
        document = storage.read_json(spark, storage.join(folder, "trunks.json"))
        parsed = {
            "trees": [Sprouts.of(**tree) for tree in document["trees"]],
            "bins": FeatureBins(**document["bins"]),
        }
        return cls.read(
            spark, Trunks(**document | parsed), storage.join(folder, "branches")
        )

    def gathered(self) -> TreeNodes:
        """Collect all branches to the driver and assemble the complete trees."""
        bundles = sorted(self.table.select("bundle", *NODE_TYPES).collect())
        return assemble_trees(
            self.trunks.trees,
            [_deserialize_bundle(row[1:]) for row in bundles],
            self.trunks.bins,
        )

    def gains(self) -> np.ndarray:
        """Return the total squared error reduction per tree and feature."""
        bins = self.trunks.bins
        shape = len(self.trunks.trees), bins.first_features[-1]

        def sum_gains(parts: Iterator[Sprouts]) -> Iterator[np.ndarray]:
            totals = np.zeros(shape)
            for part in parts:
                is_split = part.column >= 0
                features = bins.features(part.column[is_split], part.code[is_split])
                np.add.at(
                    totals,
                    (part.tree[is_split], features),
                    _compute_split_gains(part)[is_split],
                )
            yield totals

        bundles_rdd = self.table.select(*NODE_TYPES).rdd.map(_deserialize_bundle)
        return next(sum_gains(self.trunks.trees)) + bundles_rdd.mapPartitions(
            sum_gains
        ).treeReduce(add)

    def with_predictions(
        self, encoded_df: DataFrame, encoding: Encoding, models: ModelSpecs, folder: str
    ) -> DataFrame:
        """Add a prediction column per model by shuffling rows to their branches. The result reads from ``folder``."""
        column_names = ["_row", *models]

        def read_wave_bundles(wave_index: int) -> RDD:
            wave_df = self.table.where(F.col("wave") == wave_index).select(
                "bundle", *NODE_TYPES
            )
            return wave_df.rdd.map(lambda row: ((row[0], MATERIAL), row[1:]))

        def unpack_predictions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row_ids, totals in zip(batch["carried"], batch["totals"]):
                    columns = np.frombuffer(totals.as_py()).reshape(
                        len(column_names) - 1, -1
                    )
                    yield pa.record_batch(
                        [np.frombuffer(row_ids.as_py(), np.int64), *columns],
                        column_names,
                    )

        indexed_df = _materialize_to_parquet(
            encoded_df.withColumn("_row", F.monotonically_increasing_id()),
            storage.join(folder, "rows"),
        )
        blocks = build_binned_blocks(
            indexed_df, encoding, self.trunks.bins, _row="int64"
        )
        scorer = BranchScorer(
            self.trunks,
            read_wave_bundles,
            lambda _, parts: _deserialize_bundle(*parts),
            models,
        )
        sums_df = scorer.sums(encoded_df.sparkSession, blocks, folder)
        predictions_df = sums_df.mapInArrow(
            unpack_predictions,
            ", ".join(["_row bigint", *(f"`{name}` double" for name in models)]),
        )
        return indexed_df.join(predictions_df.hint("merge"), "_row").drop("_row")


@dataclass(frozen=True)
class BranchScorer:
    """Scores rows against branches, one wave at a time.

    ``material`` maps a wave index to a pair RDD of ``build`` inputs whose keys start with ``(bundle, MATERIAL)``.
    """

    trunks: Trunks
    material: Callable[[int], RDD]
    build: BranchBuilder
    models: ModelSpecs

    def sums(self, spark: SparkSession, blocks: RDD, folder: str) -> DataFrame:
        """Score blocks of bin codes and row IDs into per-model ``totals``; ``carried`` is each block's last array."""
        running_totals = blocks.map(
            lambda block: ((int(block[1][0]),), (block[-1].tobytes(), None))
        )
        score_partition = partial(_descend, self.trunks, self.build, self.models)
        block_count = blocks.count()
        for wave_index, wave in enumerate(self.trunks.waves):
            wave_inputs = self.material(wave_index).union(
                blocks.flatMap(partial(_route_rows_to_bundles, self.trunks, wave))
            )
            scores = repartition_and_sort(wave_inputs, len(wave)).mapPartitions(
                score_partition
            )
            sums = repartition_and_sort(
                running_totals.union(scores), block_count
            ).mapPartitions(partial(_sum_block_predictions, len(self.models)))
            sums_df = _materialize_to_parquet(
                spark.createDataFrame(sums, _SUMS_SCHEMA),
                storage.join(folder, f"sums_{wave_index % 2}"),
            )
            sums.cleanShuffleDependencies(blocking=True)
            running_totals = sums_df.rdd.map(
                lambda row: ((row.block,), (row.carried, row.totals))
            )
        return sums_df


def _materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _route_rows_to_bundles(
    trunks: Trunks, wave: range, block: tuple[np.ndarray, ...]
) -> Iterator[tuple]:
    codes, block_id = block[0], int(block[1][0])
    for tree_id, bundle, rows, branches in trunks.dealt(codes, wave):
        yield (bundle, _DESCENDING, block_id, tree_id), (
            codes.take(rows, axis=1),
            rows.astype(np.int32),
            branches,
        )


def _descend(
    trunks: Trunks, build: BranchBuilder, models: ModelSpecs, parts: Iterable[tuple]
) -> Iterator[tuple]:
    """Yield row indices and each bundle's contribution to their predictions, keyed by block."""
    model_criteria = [criteria for criteria, _ in models.values()]
    weights = [np.pad(w, (0, len(trunks.trees) - len(w))) for _, w in models.values()]
    ancestor_values = [
        trunks.at_leaves(
            [_pruned_ancestor_values(tree, criteria) for tree in trunks.trees]
        )
        for criteria in model_criteria
    ]
    for (bundle, record_type), group in groupby(parts, lambda part: part[0][:2]):
        if record_type == MATERIAL:
            nodes = build(bundle, (part for _, part in group))
            continue
        branch_slice, routing_table = trunks.branches_of(bundle), nodes.signposts(
            trunks.bins
        )
        pruned_values = np.array(
            [
                nodes.cut_values(criteria, values[branch_slice])
                for criteria, values in zip(model_criteria, ancestor_values)
            ]
        )
        values = np.where(np.isnan(pruned_values), nodes.value, pruned_values) * [
            w[nodes.tree] for w in weights
        ]
        for (_, _, block_id, tree_id), (codes, rows, branches) in group:
            leaves = routing_table.leaves(codes, branches - branch_slice.start)
            yield (block_id, bundle, tree_id), (rows, values.take(leaves, axis=1))


def _sum_block_predictions(
    model_count: int, parts: Iterable[tuple]
) -> Iterator[tuple[int, bytes, bytes]]:
    for block_id, group in groupby(parts, lambda part: part[0][0]):
        _, (passthrough, previous_totals) = next(group)
        totals = np.zeros((model_count, len(passthrough) // 8))
        if previous_totals:
            totals += np.frombuffer(previous_totals).reshape(totals.shape)
        for _, (row_indices, values) in group:
            for total, contribution in zip(totals, values):
                np.add.at(total, row_indices, contribution)
        yield block_id, passthrough, totals.tobytes()


def repartition_and_sort(parts: RDD, group_count: int) -> RDD:
    """Partition a pair RDD by the first key element and sort each partition by the full key."""
    partition_count = max(
        1,
        min(group_count, 2 * parts.context.defaultParallelism),
        math.ceil(group_count / GROUPS_PER_TASK),
    )
    # A prime modulus keeps consecutive IDs in different partitions and avoids skew when IDs are round numbers.
    return parts.repartitionAndSortWithinPartitions(
        partition_count, lambda key: key[0] % 99_991
    )


def serialize_bundle(bundle: int, nodes: Sprouts) -> tuple:
    """Serialize a bundle's nodes to a row matching ``BUNDLE_SCHEMA``."""
    return (
        bundle,
        len(nodes.tree),
        *(values.tobytes() for values in vars(nodes).values()),
    )


def assemble_trees(
    trunks: Sequence[Sprouts], bundles: Sequence[Sprouts], bins: FeatureBins
) -> TreeNodes:
    """Assemble complete trees, replacing trunk leaves with the branches in ``bundles``, if any."""
    parts = [*trunks, *bundles]
    starts = np.cumsum([0, *(len(part.tree) for part in parts)])
    nodes = Sprouts.joined(parts)
    is_root = np.zeros(starts[-1], bool)
    source_indices = np.arange(starts[-1])
    for bundle, start in zip(bundles, starts[len(trunks) :]):
        is_root[start : start + bundle.root_count] = True
    source_indices[np.flatnonzero(nodes.column < 0)[: is_root.sum()]] = np.flatnonzero(
        is_root
    )
    order = np.flatnonzero(~is_root)[np.argsort(nodes.tree[~is_root], kind="stable")]
    node_ids = np.zeros(starts[-1], np.int32)
    selected = source_indices[order]
    node_ids[order] = np.arange(len(order))

    first_child = np.concatenate(
        [part.first_child + start for part, start in zip(parts, starts)]
    )[selected]
    column = nodes.column[selected]
    code = nodes.code[selected]
    threshold = np.full(len(selected), 0.5)
    for index, values in enumerate(bins.thresholds):
        threshold[column == index] = np.array(values)[code[column == index]]
    return TreeNodes(
        tree=nodes.tree[selected],
        feature=np.where(column < 0, -1, bins.features(column, code)).astype(np.int32),
        threshold=threshold,
        low=np.where(column < 0, -1, node_ids[first_child]),
        high=np.where(column < 0, -1, node_ids[first_child + 1]),
        value=nodes.value[selected],
        size=nodes.size[selected],
        gain=np.concatenate([_compute_split_gains(part) for part in parts])[selected],
    )


def _deserialize_bundle(columns: Sequence[bytes]) -> Sprouts:
    return Sprouts(*map(np.frombuffer, columns, NODE_TYPES.values()))


def _compute_split_gains(nodes: Sprouts) -> np.ndarray:
    gains, (sizes, values) = np.zeros(len(nodes.tree)), (
        array[nodes.root_count :] for array in (nodes.size, nodes.value)
    )
    gains[nodes.column >= 0] = (values[::2] - values[1::2]) ** 2 / (
        1 / sizes[::2] + 1 / sizes[1::2]
    )
    return gains


def _pruned_ancestor_values(trunk: Sprouts, criteria: StoppingCriteria) -> np.ndarray:
    """Return, for each node, the value of the ancestor where ``criteria`` stops traversal, or NaN if there is none."""
    return np.append(
        np.nan,
        trunk.cut_values(criteria, np.full(1, np.nan))[trunk.column >= 0].repeat(2),
    )
