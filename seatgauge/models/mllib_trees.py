"""Conversion between ``Tree`` objects and MLlib models. Models are saved, packaged and explained in MLlib format."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence

from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import SparkSession

from seatgauge.models.tree_tasks import Node, Tree
from seatgauge.runtime import make_unique_path, create_local_df

MLLIB_PACKAGE = "org.apache.spark.ml.regression"
# Tree ID, metadata and weight.
TREE_METADATA_SCHEMA = "_1 int, _2 string, _3 double"
SAVED_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: bigint, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)
# Placeholder for node variance, which neither predictions nor feature importances need.
UNKNOWN = float("nan")
DEBUG_NODE_PATTERN = re.compile(r"If \(feature (\d+) (\S+) (\S+)\)|Predict: (\S+)")


def parse_trees(model: GBTRegressionModel, weight: float = 1.0) -> list[Tree]:
    """Parse a model's trees from its debug string, which has full precision. Features must be continuous."""
    matches = iter(DEBUG_NODE_PATTERN.findall(model.toDebugString))

    def parse_subtree(nodes: list[Node]) -> int:
        feature_idx, operator, threshold, value = next(matches)
        if feature_idx and operator != "<=":
            raise ValueError(f"input {feature_idx} is split by category")
        node_idx = len(nodes)
        nodes.append(
            Node(slot=int(feature_idx), cut=float(threshold))
            if feature_idx
            else Node(float(value))
        )
        if feature_idx:
            nodes[node_idx].children = (parse_subtree(nodes), parse_subtree(nodes))
        return node_idx

    trees = [Tree([], weight * tree_weight) for tree_weight in model.treeWeights]
    for tree in trees:
        parse_subtree(tree.nodes)
    return trees


def mllib_model(
    spark: SparkSession, trees: Sequence[Tree], regressor: GBTRegressor, width: int
) -> GBTRegressionModel:
    """Convert trees fitted with a regressor's params by writing them in MLlib's model format and loading them back."""
    path = make_unique_path(spark, "trees")
    impurity = {"impurity": regressor.getImpurity()}
    params = {
        param.name: regressor.getOrDefault(param)
        for param in regressor.params
        if regressor.isSet(param)
    }

    def build_metadata(name: str, param_map: dict[str, object]) -> str:
        header = {
            "class": f"{MLLIB_PACKAGE}.{name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": regressor.uid,
        }
        sizes = {"numFeatures": width, "numTrees": len(trees)}
        return json.dumps(
            {**header, **sizes, "paramMap": param_map | impurity, "defaultParamMap": {}}
        )

    # MLlib fits all trees but the first to twice the residual, and gives them half the weight.
    scaled_trees = [
        (tree_id, tree, 2.0 if tree_id else 1.0) for tree_id, tree in enumerate(trees)
    ]
    tree_metadata = build_metadata(
        "DecisionTreeRegressionModel", {"maxDepth": regressor.getMaxDepth()}
    )
    tree_rows = [
        (tree_id, tree_metadata, tree.weight / scale)
        for tree_id, tree, scale in scaled_trees
    ]
    node_rows = [
        (tree_id, node)
        for tree_id, tree, scale in scaled_trees
        for node in _serialize_nodes(tree, scale)
    ]
    metadata_df = create_local_df(
        spark, [(build_metadata("GBTRegressionModel", params),)], "value string"
    )
    metadata_df.coalesce(1).write.text(f"{path}/metadata")
    create_local_df(spark, tree_rows, TREE_METADATA_SCHEMA).coalesce(1).write.parquet(
        f"{path}/treesMetadata"
    )
    create_local_df(spark, node_rows, SAVED_NODE_SCHEMA).coalesce(1).write.parquet(
        f"{path}/data"
    )
    return GBTRegressionModel.read().session(spark).load(path)


def _serialize_nodes(tree: Tree, scale: float) -> Iterator[tuple]:
    """Yield a tree's nodes as MLlib ``nodeData`` tuples, with IDs assigned in depth-first preorder."""

    def traverse(node_idx: int) -> list[int]:
        return [
            node_idx,
            *(
                descendant
                for child in tree.nodes[node_idx].children
                for descendant in traverse(child)
            ),
        ]

    node_ids = {node_idx: node_id for node_id, node_idx in enumerate(traverse(0))}
    for node_idx, node_id in node_ids.items():
        node = tree.nodes[node_idx]
        value = scale * node.value
        children = [node_ids[child] for child in node.children] or [-1, -1]
        gain, thresholds = (
            (scale**2 * node.gain, [node.cut]) if node.children else (-1.0, [])
        )
        impurity_stats = [float(node.rows), node.rows * value, UNKNOWN]
        yield node_id, value, UNKNOWN, impurity_stats, node.rows, gain, *children, (
            node.slot,
            thresholds,
            -1,
        )
