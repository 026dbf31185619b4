"""Online logistic regression per symbol: score each row, then train on it.

Each update depends on the previous one, but no task processes an entire long series. A series is
split into time slices (`Stretches`) that are trained in parallel. Their starting scalers are
computed exactly by aggregation, and their starting weights are estimated. Each slice also returns
the Jacobian of its end weights with respect to its starting weights, so Newton's method can correct
all estimates at once (multiple shooting). A few passes match sequential training to rounding error;
in the worst case, one more slice converges per pass. A short series is a single slice whose start
state is already known.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickflow.functions.columns import alias_columns
from tickflow.models.learner import (
    INTERCEPT,
    MODELS_SCHEMA,
    START_STATE_SCHEMA,
    TRIAL_SCHEMA,
    Head,
    Learner,
    Record,
    refine_start_states,
)
from tickflow.models.stretches import IS_LAST, Stretches
from tickflow.operators.series import SLICE
from tickflow.sources.tables import create_empty_df
from tickflow.sources.workspace import cached, materialize

MODEL_TERMS_SCHEMA = (
    "symbol string, term string, n bigint, weight double, mean_value double, std_value double, "
    "learned_until timestamp"
)

# Newton's method converges quadratically: after an update this small, only rounding error remains.
_CONVERGENCE_TOLERANCE = 1e-7


class OnlineTraining:
    """Trains each symbol's model for one epoch over its rows, ordered by `bar_time`.

    With a `delay`, the model trains on row i just before scoring row i + `delay`.
    `saved` holds models to resume from, as returned by `models`. Rows where the first head's
    label is null are scored but not used for training.
    """

    def __init__(
        self,
        slices: Stretches,
        features: Sequence[str],
        heads: Sequence[Head] = (Head(),),
        delay: int = 0,
        saved: DataFrame | None = None,
    ) -> None:
        if saved is None:
            saved = create_empty_df(slices.rows.sparkSession, MODELS_SCHEMA)
        elif delay > 1:
            raise ValueError(
                "saved models do not hold the rows that a delay left unlearned"
            )
        self._stretches = slices
        self._learner = Learner(tuple(features), tuple(heads), ahead=max(delay - 1, 0))
        self._starts = self._settle(saved)

    def predictions(self, *extra_cols: str) -> DataFrame:
        """Return each row's key, `extra_cols`, prior training row count and per-head outputs."""
        learner = self._learner
        passthrough_cols = ["bar_time", "symbol", *extra_cols]
        slices = self._stretches
        rows = (
            slices.with_neighbours(after=learner.ahead) if learner.ahead else slices
        ).rows
        schema = self._prediction_schema(passthrough_cols)
        return self._per_stretch(
            rows,
            self._starts,
            lambda group, state: learner.predict(group, state, passthrough_cols),
            schema,
        )

    def models(self) -> DataFrame:
        """Return each symbol's final model, including saved models with no new rows."""
        finish = self._learner.finish
        to_table = _make_table_builder(START_STATE_SCHEMA)
        last_slice_df = self._stretches.rows.where(IS_LAST)
        end_states = self._per_stretch(
            last_slice_df,
            self._starts,
            lambda group, state: to_table(finish(group, state)),
            START_STATE_SCHEMA,
        )
        return _get_latest_models(end_states)

    def answers_and_models(self, *extra_cols: str) -> tuple[DataFrame, DataFrame]:
        """Compute `predictions` for unlabeled rows and the final `models` in a single pass."""
        learner = self._learner
        passthrough_cols = ["bar_time", "symbol", *extra_cols]
        if learner.ahead:
            raise ValueError("with a delay, predictions and models need a pass each")
        to_table = _make_table_builder(START_STATE_SCHEMA)

        def score_and_train(group: pa.Table, start_state: pa.Table) -> pa.Table:
            scored = learner.predict(
                group, start_state, [*passthrough_cols, learner.label]
            )
            unlabeled = scored.filter(scored[learner.label].is_null()).drop_columns(
                learner.label
            )
            end_state = to_table(learner.finish(group, start_state))
            return pa.concat_tables([end_state, unlabeled], promote_options="default")

        schema = f"{START_STATE_SCHEMA}, {self._prediction_schema(['bar_time', *extra_cols])}"
        rows = self._stretches.rows
        combined_df = materialize(
            self._per_stretch(rows, self._starts, score_and_train, schema)
        )
        predictions_df = combined_df.where("model IS NULL").drop(
            "model", SLICE, "moved"
        )
        return predictions_df, _get_latest_models(
            combined_df.where("model IS NOT NULL")
        )

    def _prediction_schema(self, passthrough_cols: Sequence[str]) -> str:
        passthrough_ddl = (
            self._stretches.rows.select(*passthrough_cols).schema.toNullable().toDDL()
        )
        output_ddl = ", ".join(f"{head.output} double" for head in self._learner.heads)
        return f"{passthrough_ddl}, n_learned bigint, {output_ddl}"

    def _settle(self, saved: DataFrame) -> DataFrame:
        """Solve for the start state of every slice, given each symbol's initial model."""
        slices = self._stretches
        keys = self._stretches.slice_keys
        first_slice_states = saved.withColumn(SLICE, F.lit(0).cast("long"))
        if not slices.last:
            return first_slice_states
        slice_keys_df = slices.calendar.select(*keys).distinct()
        non_final_df = slices.of_long_symbols().where(~F.col(IS_LAST))
        labeled_df = non_final_df.dropna(subset=self._learner.label)
        # Partition, sort and cache once for reuse across all passes.
        with cached(
            labeled_df.repartition(*keys).sortWithinPartitions(*keys, "bar_time")
        ) as training_df:
            start_states = self._with_scalers(
                training_df, slice_keys_df.join(saved, "symbol", "left")
            )
            for last_exact_slice in range(slices.last):
                is_active = F.col(SLICE) >= last_exact_slice
                refined_states = self._improve(
                    training_df.where(is_active), start_states.where(is_active)
                )
                start_states = materialize(
                    refined_states.unionByName(start_states.where(~is_active))
                )
                unconverged = start_states.where(
                    (F.col(SLICE) > last_exact_slice + 1)
                    & (F.col("moved") > _CONVERGENCE_TOLERANCE)
                )
                if last_exact_slice < slices.last - 1 and unconverged.isEmpty():
                    break
        return first_slice_states.unionByName(
            start_states.where(F.col(SLICE) > 0).select(*first_slice_states.columns)
        )

    def _with_scalers(
        self, training_df: DataFrame, start_states: DataFrame
    ) -> DataFrame:
        """Initialize each slice with its exact scaler and the symbol's starting weights."""
        init_states = self._learner.first_guesses
        to_state_table = _make_table_builder(START_STATE_SCHEMA)
        n, keys = F.count("*"), self._stretches.slice_keys
        moments = alias_columns(
            n=n,
            mean=F.array(*map(F.avg, self._learner.features)),
            squares=F.array(*(F.var_pop(name) * n for name in self._learner.features)),
        )
        slice_stats = training_df.groupBy(*keys).agg(
            *alias_columns(seen=F.struct(*moments), until=F.max("bar_time"))
        )
        by_symbol = start_states.join(slice_stats, keys, "left").groupBy("symbol")
        return materialize(
            by_symbol.applyInArrow(
                lambda s: to_state_table(init_states(s)), START_STATE_SCHEMA
            )
        )

    def _improve(self, rows: DataFrame, start_states: DataFrame) -> DataFrame:
        """Run one Newton iteration: train slices in parallel, then refine states per symbol."""
        run_trial = self._learner.try_out
        to_trial_table = _make_table_builder(TRIAL_SCHEMA)
        to_state_table = _make_table_builder(START_STATE_SCHEMA)
        trials = self._per_stretch(
            rows,
            start_states,
            lambda group, state: to_trial_table(run_trial(group, state)),
            TRIAL_SCHEMA,
        )
        return trials.groupBy("symbol").applyInArrow(
            lambda t: to_state_table(refine_start_states(t)), START_STATE_SCHEMA
        )

    def _per_stretch(
        self,
        rows: DataFrame,
        start_states: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        keys = self._stretches.slice_keys
        # Both sides may share lineage; re-alias the columns to avoid ambiguous key references.
        start_states = start_states.toDF(*start_states.columns)
        return (
            rows.groupBy(*keys)
            .cogroup(start_states.groupBy(*keys))
            .applyInArrow(func, schema)
        )


def _get_latest_models(ends: DataFrame) -> DataFrame:
    return ends.groupBy("symbol").agg(F.max_by("model", SLICE).alias("model"))


def _make_table_builder(schema: str) -> Callable[[list[Record]], pa.Table]:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda records: pa.Table.from_pylist(records, arrow_schema)


def filter_unlearned_rows(rows: DataFrame, saved: DataFrame | None) -> DataFrame:
    """Return rows newer than the last row their symbol's saved model was trained on."""
    if saved is None:
        return rows
    return with_learned_until(rows, saved).where(~is_learned()).select(*rows.columns)


def with_learned_until(rows: DataFrame, saved: DataFrame) -> DataFrame:
    """Add `learned_until`, the timestamp of the last training row of each symbol's saved model."""
    return rows.join(saved.select("symbol", "model.learned_until"), "symbol", "left")


def is_learned() -> Column:
    """Return a predicate for rows at or before `learned_until` (see `with_learned_until`)."""
    return F.coalesce(F.col("bar_time") <= F.col("learned_until"), F.lit(False))


def to_terms(models: DataFrame, features: Sequence[str]) -> DataFrame:
    """Explode single-head models into one `MODEL_TERMS_SCHEMA` row per term."""
    term_index, n = F.col("at"), F.col("scaler.n")
    terms = F.posexplode(F.lit([*features, INTERCEPT])).alias("at", "term")
    value_cols = alias_columns(
        n=n,
        weight=F.get(F.get("weights", 0), term_index),
        mean_value=F.get("scaler.mean", term_index),
        std_value=F.sqrt(F.get("scaler.squares", term_index) / n),
    )
    exploded_df = models.select("symbol", "model.*", terms).where(n > 0)
    return exploded_df.select("symbol", "term", *value_cols, "learned_until")


def from_terms(terms: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rebuild models from `to_terms` output. Raises ValueError if the features do not match."""
    expected_terms = [*features, INTERCEPT]
    actual_terms = {row.term for row in terms.select("term").distinct().collect()}
    if actual_terms and actual_terms != set(expected_terms):
        raise ValueError(
            f"the saved models differ in the terms {sorted(actual_terms ^ set(expected_terms))}"
        )

    def pivot_to_array(value_expr: str, term_names: Sequence[str]) -> Column:
        elements_sql = ", ".join(
            f"max(if(term = '{name}', {value_expr}, NULL))" for name in term_names
        )
        return F.expr(f"array({elements_sql})")

    scaler = alias_columns(
        n=F.max("n"),
        mean=pivot_to_array("mean_value", features),
        squares=pivot_to_array("n * std_value * std_value", features),
    )
    model = alias_columns(
        scaler=F.struct(*scaler),
        weights=F.array(pivot_to_array("weight", expected_terms)),
        learned_until=F.max("learned_until"),
    )
    return terms.groupBy("symbol").agg(F.struct(*model).alias("model"))
