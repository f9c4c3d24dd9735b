"""In-play forecasts for limited-overs matches. Models train on matches before a cutoff date and score the rest.

Every feature is available at prediction time. The fitted model and its held-out error are saved to a new directory
given by the caller. A saved model expects a feature vector in the order listed here.
"""

from __future__ import annotations

import logging

from pyspark.ml import Estimator
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from scorelake.functions.expressions import with_sql_columns, named
from scorelake.plans.balls import INNINGS_KEY, latest_balls
from scorelake.plans.copies import latest_headers
from scorelake.plans.corrected import OVER_LIMIT
from scorelake.schemas import NOT_AVAILABLE, TableSpec, optional, required
from scorelake.sources.scratch import MaterializedFrame, save
from scorelake.sources.tables import Table

log = logging.getLogger(__name__)

TRAINING_CUTOFF = "2023-01-01"
WICKETS = 10

HELD_OUT_ERROR = TableSpec(
    "held_out_error",
    required(metric="string", training_rows="bigint", scored_rows="bigint")
    + optional(error="double", baseline_error="double"),
)

# Features for the state of a chase. The standard deviation of the remaining runs grows with the square root of the
# overs left, so both the required runs and the expected runs are divided by that square root.
CHASE_FEATURES = {
    "need": "runs_needed / sqrt(overs_left + 0.5)",
    "time": "overs_left / sqrt(overs_left + 0.5)",
    "time_at_own_rate": "run_rate * overs_left / sqrt(overs_left + 0.5) * over_no / (over_no + 6)",
    "time_at_target_rate": "target / greatest(over_limit, 1) * overs_left / sqrt(overs_left + 0.5)",
    "time_with_wickets": "sqrt(least(overs_left, 4 * wickets_left))",
    "log_need": "log1p(greatest(runs_needed, 0))",
    "log_overs_left": "log1p(overs_left)",
    "log_wickets_left": "log1p(wickets_left)",
    "log_over_limit": "log1p(over_limit)",
}
# Features for a first innings at its halfway point. The model predicts the remaining runs.
HALFWAY_FEATURES = {
    "scored": "halfway_runs",
    "length": "over_limit",
    "wickets_down": "halfway_wickets",
    "scored_by_wickets": "halfway_runs * halfway_wickets",
    "length_by_wickets": "over_limit * halfway_wickets",
    "scored_by_length": "halfway_runs * over_limit",
}


def _limited_overs_matches(headers: DataFrame, cutoff: str) -> DataFrame:
    matches = with_sql_columns(
        latest_headers(headers, "event_date", "overs", "winner"), over_limit=OVER_LIMIT
    )
    is_training = col("event_date") < lit(cutoff).cast("date")
    return matches.dropna(subset=["event_date", "over_limit"]).withColumn(
        "is_training", is_training
    )


def _prepare_examples(
    df: DataFrame, features: dict[str, str], label: str, *passthrough_cols: str
) -> MaterializedFrame:
    cast_exprs = {
        name: f"CAST({sql} AS double)"
        for name, sql in {**features, "label": label}.items()
    }
    return save(
        df.select(*passthrough_cols, "is_training", *named(**cast_exprs)),
        training_rows="count_if(is_training)",
    )


def _fit_linear_model(
    examples: MaterializedFrame,
    features: dict[str, str],
    estimator: Estimator,
    model_dir: str,
    baseline: str,
) -> str:
    """Fit and save a linear model, and return its formula as SQL. Return ``baseline`` if there are no training rows."""
    if not examples.measures["training_rows"]:
        log.warning(
            "no match before the cutoff to learn from; forecasting the baseline"
        )
        return baseline
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = estimator.fit(assembler.transform(examples.rows.filter("is_training")))
    model.save(f"{model_dir}/model")
    terms = [
        f"double('{float(weight)}') * {name}"
        for name, weight in zip(features, model.coefficients.toArray())
    ]
    return " + ".join([f"double('{model.intercept}')", *terms])


def _report_error(
    predictions: DataFrame,
    examples: MaterializedFrame,
    model_dir: str,
    metric: str,
    loss: str,
    baseline_loss: str,
) -> None:
    metric_exprs = named(
        metric=f"'{metric}'",
        training_rows=str(examples.measures["training_rows"]),
        scored_rows="count(*)",
        error=f"avg({loss})",
        baseline_error=f"avg({baseline_loss})",
    )
    metrics_row = (
        Table(predictions.sparkSession, model_dir, HELD_OUT_ERROR)
        .replace(predictions.agg(*metric_exprs))
        .first()
    )
    log.info(
        "held-out %(metric)s: %(error)s, against %(baseline_error)s for the baseline",
        metrics_row.asDict(),
    )


def _chase_states(matches: DataFrame, deliveries: DataFrame) -> DataFrame:
    balls = latest_balls(deliveries).filter("innings_no IN (1, 2)")
    overs = balls.groupBy(*INNINGS_KEY, "over_no", "team_name").agg(
        *named(runs="sum(score)", wickets="sum(wickets)")
    )
    cumulative_window = "PARTITION BY match_id, innings_no ORDER BY over_no"
    states = with_sql_columns(
        overs,
        target="1 + sum(IF(innings_no = 1, runs, NULL)) OVER (PARTITION BY match_id)",
        chaser="min(IF(innings_no = 2, team_name, NULL)) OVER (PARTITION BY match_id)",
        runs=f"sum(runs) OVER ({cumulative_window})",
        wickets=f"sum(wickets) OVER ({cumulative_window})",
    )
    chases = (
        states.filter("innings_no = 2 AND target IS NOT NULL")
        .drop("team_name")
        .distinct()
    )
    return with_sql_columns(
        chases.join(matches.filter(f"winner != '{NOT_AVAILABLE}'"), "match_id"),
        runs_needed="target - runs",
        chaser_won="winner = chaser",
        overs_left="greatest(over_limit - over_no, 0)",
        wickets_left=f"greatest({WICKETS} - wickets, 0)",
        run_rate="runs / greatest(over_no, 1)",
    )


def chase_win_probability(
    headers: DataFrame,
    deliveries: DataFrame,
    model_dir: str,
    cutoff: str = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the chasing team's win probability after each over with logistic regression. The baseline is 0.5."""
    output_cols = ("match_id", "over_no", "runs_needed", "chaser_won")
    states = _chase_states(_limited_overs_matches(headers, cutoff), deliveries)
    examples = _prepare_examples(states, CHASE_FEATURES, "chaser_won", *output_cols)
    estimator = LogisticRegression(regParam=0.001, maxIter=30, tol=1e-4)
    log_odds = _fit_linear_model(
        examples, CHASE_FEATURES, estimator, model_dir, baseline="0D"
    )
    predictions = with_sql_columns(
        examples.rows.filter("NOT is_training"),
        win_probability=f"1 / (1 + exp(-({log_odds})))",
    )
    losses = ("pow(win_probability - label, 2)", "pow(0.5 - label, 2)")
    _report_error(predictions, examples, model_dir, "mean_squared_error", *losses)
    return predictions.select(*output_cols, "win_probability")


def first_innings_forecast(
    headers: DataFrame,
    deliveries: DataFrame,
    model_dir: str,
    cutoff: str = TRAINING_CUTOFF,
) -> DataFrame:
    """Predict the first-innings total at halfway with ridge regression. The baseline doubles the halfway score."""
    in_first_half = "2L * over_no <= over_limit"
    innings = (
        latest_balls(deliveries)
        .filter("innings_no = 1")
        .join(_limited_overs_matches(headers, cutoff), "match_id")
        .groupBy("match_id", "over_limit", "is_training")
        .agg(
            *named(
                halfway_runs=f"sum(IF({in_first_half}, score, 0))",
                halfway_wickets=f"sum(IF({in_first_half}, wickets, 0))",
                final_runs="sum(score)",
                passed_halfway=f"NOT bool_and({in_first_half})",
            )
        )
        .filter("passed_halfway")
    )
    output_cols = ("match_id", "halfway_runs", "final_runs")
    examples = _prepare_examples(
        innings, HALFWAY_FEATURES, "final_runs - halfway_runs", *output_cols
    )
    estimator = LinearRegression(regParam=0.5, solver="normal")
    remaining_runs = _fit_linear_model(
        examples, HALFWAY_FEATURES, estimator, model_dir, baseline="halfway_runs"
    )
    predictions = with_sql_columns(
        examples.rows.filter("NOT is_training"),
        predicted_runs=f"halfway_runs + greatest({remaining_runs}, 0D)",
    )
    losses = ("abs(predicted_runs - final_runs)", "abs(2 * halfway_runs - final_runs)")
    _report_error(predictions, examples, model_dir, "mean_absolute_error", *losses)
    return predictions.select(*output_cols, "predicted_runs")
