"""Model persistence: one directory per country, containing its trees, reference booking curves and metadata."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial
from typing import Any

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatgauge.models.boosting import Ensemble, Model, ModelSet
from seatgauge.models.training_set import GroupSummary, OutlierReference
from seatgauge.operators.encoding import get_feature_kind
from seatgauge.operators.features import numeric_names
from seatgauge.runtime import collect_summary, run_concurrently, create_local_df
from seatgauge.sources.files import Location
from seatgauge.sources.schemas import to_ddl

METADATA_FILE = "model.json"
CURVE_COLUMN_TYPES = {
    "country": "string",
    "route": "string",
    "departure_date": "date",
    "flight_no": "bigint",
    "curve": "array<double>",
}

# The subset of fields read from the tree node table that MLlib saves with a model.
NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurityStats: array<double>, gain: double, "
    "leftChild: int, rightChild: int, split: struct<featureIndex: int>>"
)


class UnfitModel(ValueError):
    """Raised when a saved model does not match the requested configuration."""


@dataclass(frozen=True)
class ModelStore:
    """A directory of country models. Metadata is written last, so an interrupted save never exposes a partial model."""

    spark: SparkSession
    path: str

    def countries(self) -> list[str]:
        """List the countries that have a saved model."""
        return [
            name
            for name in Location(self.spark, self.path).names()
            if self._file(name, METADATA_FILE).exists()
        ]

    def save(self, models: ModelSet) -> None:
        """Save each country's model. Fails if the store already has a model for that country."""
        reference = models.yardstick
        thresholds = dict(collect_summary(reference.thresholds)) if reference else {}

        def save_country(country: str, model: Model) -> None:
            reference_metadata = None
            if country in thresholds:
                reference_metadata = {
                    "threshold": thresholds[country],
                    "folder": f"curves-{uuid.uuid4().hex}",
                }
                curves = reference.curves.where(F.col("country") == country).select(
                    *CURVE_COLUMN_TYPES
                )
                curves.write.parquet(
                    self._file(country, reference_metadata["folder"]).path
                )
            self._save(country, model, reference_metadata)

        run_concurrently(
            self.spark,
            [
                partial(save_country, *key, model)
                for key, model in models.models.items()
            ],
        )

    def yardstick(self, countries: Iterable[str]) -> OutlierReference:
        """Load the reference booking curves and outlier thresholds saved with these countries' models."""
        references = {
            country: metadata
            for country in countries
            if (metadata := self._describe(country).get("yardstick"))
        }
        paths = [
            self._file(country, metadata["folder"]).path
            for country, metadata in references.items()
        ]
        thresholds = [
            (country, metadata["threshold"]) for country, metadata in references.items()
        ]
        curves = self.spark.read.schema(to_ddl(CURVE_COLUMN_TYPES)).parquet(*paths)
        return OutlierReference(
            curves,
            create_local_df(self.spark, thresholds, "country string, threshold double"),
        )

    def load(self, lags: int, countries: Iterable[str] | None = None) -> ModelSet:
        """Load the saved models for these countries (default: all). They must have been trained with ``lags`` lags."""
        selected = (
            self.countries()
            if countries is None
            else sorted(set(self.countries()) & set(countries))
        )
        models = run_concurrently(
            self.spark, [partial(self._load, country, lags) for country in selected]
        )
        return ModelSet(
            self.spark,
            {(country,): model for country, model in zip(selected, models)},
            lags,
        )

    def nodes(self) -> DataFrame:
        """Return one row per node of every saved tree.

        ``tree`` indexes a country's trees across all its ensembles. ``output`` is what the node would add to an estimate
        if it were a leaf. Split nodes have the feature index as ``slot`` and the reduction in squared error as ``gain``.
        """
        tree_rows, paths = [], []
        for country in self.countries():
            country_trees = []
            for ensemble in self._describe(country)["ensembles"]:
                folder_name, weight = ensemble["folder"], ensemble["weight"]
                paths.append((self._file(country, folder_name) / "data").path)
                country_trees += [
                    (folder_name, tree_id, weight, step)
                    for tree_id, step in enumerate(ensemble["steps"])
                ]
            tree_rows += [
                (country, tree_idx, *tree_info)
                for tree_idx, tree_info in enumerate(country_trees)
            ]
        schema = "country string, tree int, folder string, treeID int, weight double, step double"
        raw_nodes = self.spark.read.schema(NODE_SCHEMA).parquet(*paths)
        folder = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -3)
        nodes = raw_nodes.select(folder.alias("folder"), "treeID", "nodeData.*")
        # The first tree of an ensemble is fitted to the residual, the others to twice the residual.
        scale = F.when(F.col("treeID") == 0, 1.0).otherwise(2.0)
        effective_weight = F.col("weight") * F.col("step")
        gain = (
            effective_weight
            * (2 / scale - effective_weight)
            * F.col("gain")
            * F.col("impurityStats")[0]
        )
        is_split = F.col("leftChild") >= 0
        return nodes.join(
            create_local_df(self.spark, tree_rows, schema), ["folder", "treeID"]
        ).select(
            "country",
            "tree",
            F.col("id").alias("node"),
            (effective_weight * F.col("prediction")).alias("output"),
            F.when(is_split, F.array("leftChild", "rightChild")).alias("children"),
            F.when(is_split, F.col("split.featureIndex").cast("long")).alias("slot"),
            F.when(is_split, gain).alias("gain"),
        )

    def _file(self, country: str, name: str) -> Location:
        return Location(self.spark, self.path) / country / name

    def _describe(self, country: str) -> dict[str, Any]:
        return self._file(country, METADATA_FILE).read_json()

    def _save(
        self, country: str, model: Model, reference_metadata: dict[str, Any] | None
    ) -> None:
        ensembles = []
        for ensemble in model.ensembles:
            folder = f"trees-{uuid.uuid4().hex}"
            ensemble.trees.write().session(self.spark).save(
                self._file(country, folder).path
            )
            ensembles.append(
                {
                    "folder": folder,
                    "run_date": ensemble.run_date.isoformat(),
                    "weight": ensemble.weight,
                    "steps": list(ensemble.trees.treeWeights),
                }
            )
        metadata = {
            "country": country,
            "recipe": model.recipe,
            "fitted_on": asdict(model.fitted_on),
            "errors": {
                "train_mae": model.train_mae,
                "baseline_mae": model.baseline_mae,
            },
            "ensembles": ensembles,
            "yardstick": reference_metadata,
        }
        self._file(country, METADATA_FILE).write_json(metadata)

    def _load(self, country: str, lags: int) -> Model:
        metadata = self._describe(country)
        if metadata["country"] != country:
            raise UnfitModel(
                f"the model of {country} in {self.path} was saved for {metadata['country']}"
            )
        feature_names = tuple(metadata["fitted_on"]["inputs"])
        if [
            name for name in feature_names if get_feature_kind(name) == "numeric"
        ] != numeric_names(lags):
            raise UnfitModel(
                f"the model of {country} in {self.path} was not trained with {lags} lags"
            )
        ensembles = tuple(
            Ensemble(
                GBTRegressionModel.read()
                .session(self.spark)
                .load(self._file(country, ensemble_info["folder"]).path),
                date.fromisoformat(ensemble_info["run_date"]),
                ensemble_info["weight"],
            )
            for ensemble_info in metadata["ensembles"]
        )
        training_summary = GroupSummary(
            **metadata["fitted_on"] | {"inputs": feature_names}
        )
        return Model(
            ensembles, training_summary, metadata["recipe"], **metadata["errors"]
        )
