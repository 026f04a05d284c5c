"""Predict ticket outcomes from features available at creation time.

Each model trains on tickets created before ``split_day`` and scores those created on or after it.
The actual outcome is returned with the prediction, so every run is also a holdout evaluation.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketmill.functions.missing import is_finite
from ticketmill.functions.quoting import Sql
from ticketmill.functions.words import distinct_words, normalize_text
from ticketmill.model.days import Day, parse_day
from ticketmill.operators.joins import salted_join
from ticketmill.plans.reports.tickets import undeleted_tickets
from ticketmill.scratch import create_app_temp_dir, materialize, observe_metrics

_LABEL_COLUMNS = ("category", "urgency", "service_first_level", "owner_team")
_CATEGORICAL_FEATURES = [
    f"'{column}=' || {normalize_text(column)}" for column in _LABEL_COLUMNS
]

# Each feature is hashed to two of this many buckets, so a single hash collision is harmless.
_NUM_FEATURES = 2**15

# L2 regularization strength, roughly equivalent to this many tickets that show no effect.
_PRIOR = 5

# Additive smoothing: each word gets this many pseudo-counts, distributed by the category priors. A
# plant name seen twice thus has little weight, while a word from a rare category gains it quickly.
_WORD_PRIOR = 30

_MODEL_CLASS_BY_ESTIMATOR = {
    LogisticRegression: LogisticRegressionModel,
    LinearRegression: LinearRegressionModel,
}


def predict_sla_breach(
    spark: SparkSession, data_dir: str, *, split_day: Day = "2023-09-01"
) -> DataFrame:
    """Predict each ticket's probability of breaching its solution SLA with logistic regression."""
    sla_time_feature = "concat_ws('=', 'time_allowed', floor(log2(sla_solution_time)))"
    train_df, test_df = _split(
        undeleted_tickets(spark, data_dir).filter("sla_solution_date IS NOT NULL"),
        split_day,
        _feature_terms_expr(*_CATEGORICAL_FEATURES, sla_time_feature),
        "resolved_in > sla_solution_date AS breached",
    )
    model = _fit_regression(
        train_df, "int(breached)", LogisticRegression(family="binomial")
    )
    if model is None:
        return test_df.selectExpr("id", "breached", "0.5D AS risk")
    risk = F.round(vector_to_array("probability")[1], 6).alias("risk")
    return model.transform(test_df).select("id", "breached", risk)


def estimate_service_cost(
    spark: SparkSession, data_dir: str, *, split_day: Day = "2023-09-01"
) -> DataFrame:
    """Estimate each ticket's service cost with ridge regression on the log cost.

    The log transform makes effects multiplicative, keeps estimates positive and targets the median.
    """
    is_valid_cost = f"service_cost > 0 AND {is_finite('service_cost')}"
    train_df, test_df = _split(
        undeleted_tickets(spark, data_dir),
        split_day,
        _feature_terms_expr(*_CATEGORICAL_FEATURES),
        f"if({is_valid_cost}, service_cost, NULL) AS actual_cost",
    )
    model = _fit_regression(
        train_df, "ln(actual_cost)", LinearRegression(solver="l-bfgs")
    )
    if model is None:
        return test_df.selectExpr("id", "actual_cost", "double(NULL) AS predicted_cost")
    predicted_cost_expr = "round(exp(prediction), 2) AS predicted_cost"
    return model.transform(test_df).selectExpr("id", "actual_cost", predicted_cost_expr)


def classify_ticket_category(
    spark: SparkSession, data_dir: str, *, split_day: Day = "2023-09-01"
) -> DataFrame:
    """Predict each ticket's category with naive Bayes over all words in its subject.

    The model is a table of word-category weights joined to the tickets, so it scales to any number
    of words or categories. A subject with no known words gets the most frequent category.
    """
    # Append an empty sentinel token to every ticket; its counts give the category frequencies.
    train_df, test_df = _split(
        undeleted_tickets(spark, data_dir),
        split_day,
        "nullif(lower(trim(category)), '') AS actual_category",
        f"explode(array_append({distinct_words('subject')}, '')) AS word",
    )
    weights = _compute_word_weights(
        train_df.selectExpr("word", "actual_category AS category").dropna()
    )
    return (
        salted_join(test_df, weights, ["word"], "id", "left")
        .groupBy("id", "actual_category", "category")
        .agg(F.expr("max(prior) + sum(weight) AS score"))
        .groupBy("id", "actual_category")
        .agg(F.expr("max_by(category, struct(score, category)) AS predicted_category"))
    )


def _split(
    tickets: DataFrame, split_day: Day, *columns: Sql
) -> tuple[DataFrame, DataFrame]:
    cutoff = f"TIMESTAMP_NTZ '{parse_day(split_day)} 00:00:00'"
    train_df = tickets.filter(f"created_date < {cutoff}")
    test_df = tickets.filter(f"created_date >= {cutoff}")
    return train_df.selectExpr(*columns), test_df.selectExpr("id", *columns)


def _feature_terms_expr(*features: Sql) -> Sql:
    return f"flatten(transform(array({', '.join(features)}), t -> array(t, '+' || t))) AS terms"


def _compute_word_weights(tokens: DataFrame) -> DataFrame:
    """Return ``(word, category, prior, weight)`` log odds, as decimals for deterministic sums.

    A word contributes nothing to a category it never appeared in. Among categories that share no
    word with a ticket, only the most frequent can score highest, so only it keeps a sentinel row.
    """
    counts, metrics = observe_metrics(
        tokens.groupBy("word", "category").count(),
        tickets="sum(if(word = '', count, 0))",
    )
    counts = materialize(counts)
    priors = counts.filter("word = ''").selectExpr(
        "category", f"count / {metrics.get['tickets'] or 1} AS share"
    )
    word_counts = salted_join(counts.filter("word <> ''"), priors, ["category"], "word")
    top_category = priors.orderBy(F.desc("share"), F.desc("category")).limit(1)
    return word_counts.unionByName(
        top_category.selectExpr("*", "'' AS word", "0 AS count")
    ).selectExpr(
        "word",
        "category",
        "CAST(ln(share) AS DECIMAL(9, 6)) AS prior",
        f"CAST(log1p(count / ({_WORD_PRIOR} * share)) AS DECIMAL(9, 6)) AS weight",
    )


def _fit_regression(
    tickets: DataFrame,
    label_expr: Sql,
    estimator: LogisticRegression | LinearRegression,
) -> PipelineModel | None:
    """Regress ``label_expr`` on the features in ``terms``. Return None if no ticket has a label.

    Tickets with identical features (and the same label, if binary) are aggregated into one weighted
    row. The fit is equivalent, and the tickets are scanned once rather than on every training pass.
    The mean uses decimal arithmetic, so it does not depend on row order.
    """
    weighted_df = (
        tickets.selectExpr("terms", f"CAST({label_expr} AS DECIMAL(9, 6)) AS outcome")
        .filter("outcome IS NOT NULL")
        .groupBy("terms", F.expr("outcome > 0"))
        .agg(F.expr("count(*) AS tickets"), F.expr("double(avg(outcome)) AS label"))
        .select("terms", "tickets", "label")
        .sortWithinPartitions("terms", "label")
    )
    weighted_df, metrics = observe_metrics(weighted_df, tickets="sum(tickets)")
    weighted_df = materialize(weighted_df)
    if not (num_tickets := metrics.get["tickets"]):
        return None
    estimator.setParams(
        weightCol="tickets", regParam=_PRIOR / num_tickets, standardization=False
    )
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="features", numFeatures=_NUM_FEATURES
    )
    # Save and reload the model to drop its training summary, which cannot be serialized to tasks.
    path = f"{create_app_temp_dir(tickets.sparkSession)}/model"
    estimator.fit(hashing_tf.transform(weighted_df)).save(path)
    return PipelineModel(
        [hashing_tf, _MODEL_CLASS_BY_ESTIMATOR[type(estimator)].load(path)]
    )
