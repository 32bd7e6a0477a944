"""Convert trained trees to an MLlib model for scoring and persistence."""

import json
from collections.abc import Iterator
from math import nan

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.models.trees import Node
from shelfcast.session import create_small_dataframe
from shelfcast.settings import ForestSettings
from shelfcast.sources.folders import working_folder

TREE_METADATA_SCHEMA = "treeID int, metadata string, weights double"
NODE_DATA_SCHEMA = """treeID int, nodeData struct<
    id int, prediction double, impurity double, impurityStats array<double>, rawCount long, gain double,
    leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>
>"""


def to_mllib(
    spark: SparkSession,
    trees: list[list[Node]],
    thresholds: list[list[float]],
    num_features: int,
    settings: ForestSettings,
) -> RandomForestRegressionModel:
    """Build a model that averages ``trees``. MLlib only accepts nodes via a saved model; node impurities are NaN."""
    params = {
        "impurity": "variance",
        "maxDepth": settings.max_depth,
        "maxBins": settings.max_bins,
        "minInstancesPerNode": settings.min_leaf_rows,
        "seed": settings.seed,
    }

    def build_metadata(class_name: str, **extra_params) -> dict:
        header = {
            "class": f"org.apache.spark.ml.regression.{class_name}",
            "uid": class_name,
            "sparkVersion": spark.version,
        }
        return {
            **header,
            "timestamp": 0,
            "paramMap": params | extra_params,
            "defaultParamMap": {},
        }

    forest_metadata = build_metadata("RandomForestRegressionModel", numTrees=len(trees))
    forest_metadata |= {"numFeatures": num_features, "numTrees": len(trees)}
    tree_metadata = [
        (tree_id, json.dumps(build_metadata("DecisionTreeRegressionModel")), 1.0)
        for tree_id in range(len(trees))
    ]
    schema = StructType.fromDDL(NODE_DATA_SCHEMA)
    node_table = pa.concat_tables(
        pa.Table.from_pylist(
            list(_iter_node_rows(tree_id, tree, thresholds)), to_arrow_schema(schema)
        )
        for tree_id, tree in enumerate(trees)
    )
    with working_folder(spark) as work_dir:
        (work_dir / "metadata/part-00000").write_bytes(
            json.dumps(forest_metadata).encode()
        )
        create_small_dataframe(
            spark, tree_metadata, TREE_METADATA_SCHEMA
        ).write.parquet((work_dir / "treesMetadata").path)
        spark.createDataFrame(node_table.combine_chunks(), schema).write.parquet(
            (work_dir / "data").path
        )
        return RandomForestRegressionModel.load(work_dir.path)


def _iter_node_rows(
    tree_id: int, nodes: list[Node], thresholds: list[list[float]]
) -> Iterator[dict]:
    for node_id, node in enumerate(nodes):
        is_leaf = node.slot < 0
        is_categorical = node.slot >= len(thresholds)
        if is_categorical:
            left_values = np.flatnonzero(np.frombuffer(node.goes_left, bool)).astype(
                float
            )
        else:
            left_values = (
                [] if is_leaf else [thresholds[node.slot][node.goes_left.count(1) - 1]]
            )
        node_data = {
            "id": node_id,
            "prediction": node.total / (node.weight or 1),
            "impurity": nan,
            "impurityStats": [node.weight, node.total, nan],
            "rawCount": int(node.weight),
            "gain": -1.0 if is_leaf else node.gain / node.weight,
            "leftChild": node.left,
            "rightChild": -1 if is_leaf else node.left + 1,
            "split": (
                node.slot,
                left_values,
                len(node.goes_left) if is_categorical else -1,
            ),
        }
        yield {"treeID": tree_id, "nodeData": node_data}
