"""Registry of quarterly logistic models, each promoted only if it outperforms the champion.

A registry is a directory. `versions/<number>.json` stores a version's terms, training cutoff and
losses, and is immutable. `serving` stores the champion in the format read by `logistic.load`, and
`serving/_version` stores its version number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass
from datetime import date
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickflow.models import logistic
from tickflow.models.logistic import LogisticModel, Term
from tickflow.models.sums import as_matrix, sum_arrays
from tickflow.schemas import FEATURES, column_names
from tickflow.sources import folders
from tickflow.sources.tables import create_small_df

VERSION_SCHEMA = (
    "quarter_start date, version int, n_train bigint, n_test bigint, candidate_loss double, "
    "champion_version int, champion_loss double, promoted boolean"
)
_MAX_LOG_LOSS = -np.log(1e-15)


@dataclass(frozen=True)
class Version:
    """A model fitted to labels known before `cut_off` and tested on the quarter starting then."""

    version: int
    cut_off: str
    model: LogisticModel
    n_test: int
    candidate_loss: float
    champion_version: int | None = None
    champion_loss: float | None = None

    @property
    def quarter_start(self) -> date:
        """The first day of this version's test quarter."""
        return date.fromisoformat(self.cut_off)

    @property
    def n_train(self) -> int:
        """The number of training rows."""
        return self.model.n

    @property
    def promoted(self) -> bool:
        """Whether this version was promoted to champion."""
        return self.champion_loss is None or self.candidate_loss < self.champion_loss


def load_versions(spark: SparkSession, registry_path: str) -> list[Version]:
    """Load all registered versions, oldest first."""
    versions: list[Version] = []
    while record := folders.read_json(
        spark, f"{registry_path}/versions/{len(versions) + 1}.json"
    ):
        terms = [Term(**term) for term in record["model"]["terms"]]
        model = LogisticModel(**record["model"] | {"terms": terms})
        versions.append(Version(**record | {"model": model}))
    return versions


def register_versions(training_df: DataFrame, registry_path: str) -> list[Version]:
    """Add a version for each quarter after the last registered one, and return all versions.

    A quarter is skipped unless it has test rows (`bar_time` and `label_time` both within it) and
    the earlier data contains both classes. `training_df` is scanned several times, but all
    quarters share those passes.
    """
    spark = training_df.sparkSession
    versions = load_versions(spark, registry_path)
    test_df = training_df.where(
        _quarter_index("bar_time") == _quarter_index("label_time")
    )
    if versions:
        test_df = test_df.where(
            _quarter_index("bar_time")
            > _quarter_index(F.lit(versions[-1].quarter_start))
        )
    test_df, examples_df = (
        df.select(_quarter_index("label_time").alias("era"), "label", *FEATURES)
        for df in (test_df, training_df)
    )
    test_counts = dict(test_df.groupBy("era").count().collect())
    candidates = logistic.fit_folds(examples_df, sorted(test_counts))
    models = [*(version.model for version in versions), *candidates.values()]
    loss_sums = _sum_log_losses(test_df, models) if candidates else {}

    for quarter, model in candidates.items():
        losses = (loss_sums[quarter] / test_counts[quarter]).tolist()
        champion = serving(versions)
        champion_fields = (
            (champion.version, losses[champion.version - 1]) if champion else ()
        )
        version_id = len(versions) + 1
        cut_off = date(quarter // 4, quarter % 4 * 3 + 1, 1).isoformat()
        versions.append(
            Version(
                version_id,
                cut_off,
                model,
                test_counts[quarter],
                losses[version_id - 1],
                *champion_fields,
            )
        )
        folders.write_json_atomic(
            spark, f"{registry_path}/versions/{version_id}.json", asdict(versions[-1])
        )

    champion = serving(versions)
    marker_path = f"{registry_path}/serving/_version"
    if champion and champion.version != folders.read_json(spark, marker_path):
        logistic.save(spark, champion.model, f"{registry_path}/serving")
        folders.write_json_atomic(spark, marker_path, champion.version)
    return versions


def serving(versions: list[Version]) -> Version | None:
    """Return the most recently promoted version, if any."""
    return next((version for version in reversed(versions) if version.promoted), None)


def versions_to_df(spark: SparkSession, versions: list[Version]) -> DataFrame:
    """Return a DataFrame with one `VERSION_SCHEMA` row per version."""
    return create_small_df(
        spark,
        list(map(attrgetter(*column_names(VERSION_SCHEMA)), versions)),
        VERSION_SCHEMA,
    )


def _quarter_index(time_col: Column | str) -> Column:
    return F.year(time_col) * 4 + F.quarter(time_col) - 1


def _sum_log_losses(
    test_df: DataFrame, models: list[LogisticModel]
) -> dict[int, np.ndarray]:
    """Sum log loss per quarter for every model, since each quarter's champion is not yet known."""
    means = np.array([[term.mean for term in model.terms] for model in models])
    slopes = np.array([[term.slope for term in model.terms] for model in models])
    intercepts = np.array([model.intercept for model in models])

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for rows in map(as_matrix, batches):
            contributions = [
                (rows[:, 2:] - mean) @ slope for mean, slope in zip(means, slopes)
            ]
            negated_margins = (np.column_stack(contributions) + intercepts) * (
                1 - 2 * rows[:, 1:2]
            )
            losses = np.minimum(np.logaddexp(0, negated_margins), _MAX_LOG_LOSS)
            for quarter in np.unique(rows[:, 0]):
                yield int(quarter), losses[rows[:, 0] == quarter].sum(axis=0)

    return sum_arrays(test_df, compute_partial_sums)
