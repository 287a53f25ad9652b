"""Segment model artifacts and their serialization to and from registry rows."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

import numpy as np
import pyarrow as pa

from sorthouse.learning.models import NODE, Forest, LinearModel
from sorthouse.operators.features import FeatureState, NumericStats
from sorthouse.operators.fields import CUSTOMER_ROLES, FieldRoles

LOGISTIC = "logistic"
ONE_VS_REST = "logistic_one_vs_rest"
BOOSTED = "boosted"


@dataclass(frozen=True)
class Artifact:
    """A fitted model with its preprocessing state and model selection results."""

    file_name: str
    class_labels: Sequence[str]
    state: FeatureState
    model: LinearModel | Forest
    cv_params: Mapping[str, float] = field(default_factory=dict)
    cv_score: float | None = None
    scoring: str = "accuracy"
    metadata: Mapping[str, Any] = field(default_factory=dict)

    @property
    def model_kind(self) -> str:
        if isinstance(self.model, Forest):
            return BOOSTED
        return ONE_VS_REST if self.model.one_vs_rest else LOGISTIC

    def to_row(self) -> dict[str, Any]:
        """Serialize the artifact to a registry table row."""
        state, model = self.state, self.model
        weights, trees = [], []
        if isinstance(model, Forest):
            trees = [
                (index, tree.tolist())
                for index, tree in zip(model.tree_classes, model.trees)
            ]
        else:
            weights = model.weights.tolist()
        return {
            "file_name": self.file_name,
            "model_kind": self.model_kind,
            "class_labels": list(self.class_labels),
            "feature_columns": list(state.feature_columns),
            "bool_modes": list(state.bool_modes.items()),
            "num_stats": [(name, *stats) for name, stats in state.num_stats.items()],
            "cat_levels": [
                (name, list(levels)) for name, levels in state.cat_levels.items()
            ],
            "intercepts": model.intercepts.tolist(),
            "weights": weights,
            "trees": trees,
            "cv_params": sorted(self.cv_params.items()),
            "cv_score": self.cv_score,
            "scoring": self.scoring,
            "roles_json": json.dumps(asdict(state.roles)),
            "metadata_json": json.dumps(self.metadata),
        }

    @classmethod
    def from_row(cls, table: pa.Table) -> Artifact:
        """Deserialize a single-row Arrow table. Missing roles default to ``CUSTOMER_ROLES``."""
        (row,) = table.drop_columns("trees").to_pylist()
        intercepts = np.array(row["intercepts"], dtype=float)
        if row["model_kind"] == BOOSTED:
            model = _read_forest(intercepts, table["trees"][0].values)
        elif row["model_kind"] in (LOGISTIC, ONE_VS_REST):
            weights = np.array(row["weights"], dtype=float)
            model = LinearModel(intercepts, weights, row["model_kind"] == ONE_VS_REST)
        else:
            raise ValueError(
                f"{row['file_name']} has the unknown kind {row['model_kind']!r}."
            )

        roles_json = row.get("roles_json")
        state = FeatureState(
            bool_modes={entry["field"]: entry["fill"] for entry in row["bool_modes"]},
            num_stats={
                entry.pop("field"): NumericStats(**entry) for entry in row["num_stats"]
            },
            cat_levels={entry["field"]: entry["levels"] for entry in row["cat_levels"]},
            feature_columns=row["feature_columns"],
            roles=(
                FieldRoles(**json.loads(roles_json)) if roles_json else CUSTOMER_ROLES
            ),
        )
        return cls(
            file_name=row["file_name"],
            class_labels=row["class_labels"],
            state=state,
            model=model,
            cv_params={entry["param"]: entry["setting"] for entry in row["cv_params"]},
            cv_score=row["cv_score"],
            scoring=row["scoring"],
            metadata=json.loads(row.get("metadata_json") or "{}"),
        )


def _read_forest(intercepts: np.ndarray, trees: pa.StructArray) -> Forest:
    node_lists = trees.field("nodes")
    arrow_nodes = node_lists.flatten()
    nodes = np.empty(len(arrow_nodes), dtype=NODE)
    for name in NODE.names:
        nodes[name] = arrow_nodes.field(name).fill_null(0).to_numpy()
    offsets = np.cumsum(node_lists.value_lengths().to_numpy())
    return Forest(
        intercepts,
        trees.field("class_index").to_pylist(),
        np.split(nodes, offsets)[:-1],
    )
