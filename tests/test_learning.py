"""Test that the models beat simple baselines on held-out tickets and handle edge cases."""

from datetime import datetime, timedelta

import pytest

from tests.comparing import connect, collect_sorted_rows
from ticketmill.plans.learning.forecast import forecast_ticket_volume
from ticketmill.plans.learning.predictions import (
    classify_ticket_category,
    estimate_service_cost,
    predict_sla_breach,
)
from ticketmill.plans.learning.topics import cluster_ticket_topics
from ticketmill.sources.datasets import read_table
from ticketmill.sources.tables import Table
from ticketmill.statements import load_statement

PAST = datetime(2023, 5, 1)
NEW = datetime(2023, 9, 1)
PREDICTION_JOBS = [predict_sla_breach, classify_ticket_category, estimate_service_cost]


@pytest.fixture(scope="module")
def stored(large_sample):
    return connect(large_sample).sql(load_statement("undeleted_tickets")).df()


def test_sla_breach_model_meets_auc_threshold(spark, large_sample):
    scored = predict_sla_breach(spark, large_sample).toPandas()
    assert scored.risk.between(0, 1).all()
    labeled = scored.dropna()
    breached = labeled.breached.astype(bool)
    mean_rank = labeled.risk.rank()[breached].mean()
    auc = (mean_rank - (breached.sum() + 1) / 2) / (~breached).sum()
    assert auc >= 0.78


def test_category_classifier_meets_accuracy_threshold(spark, large_sample):
    scored = classify_ticket_category(spark, large_sample).toPandas()
    labeled = scored.dropna(subset="actual_category")
    assert (labeled.actual_category == labeled.predicted_category).mean() >= 0.78


def test_cost_estimates_beat_median_baseline(spark, large_sample, stored):
    labeled = (
        estimate_service_cost(spark, large_sample)
        .toPandas()
        .dropna(subset="actual_cost")
    )
    median = stored.service_cost[
        (stored.created_date < NEW) & (stored.service_cost > 0)
    ].median()
    mae = (labeled.actual_cost - labeled.predicted_cost).abs().mean(skipna=False)
    assert mae <= 0.6 * (labeled.actual_cost - median).abs().mean()


def test_forecast_beats_four_week_average_baseline(spark, large_sample, stored):
    days = forecast_ticket_volume(spark, large_sample).toPandas()
    recent = stored[
        stored.created_date.between("2023-12-04", "2024-01-01", inclusive="left")
    ]
    baseline = days.owner_team.map(recent.owner_team.value_counts() / 28).fillna(0)
    assert days.forecast.ge(0).all()
    assert ((days.actual - days.forecast) ** 2).sum() <= 0.5 * (
        (days.actual - baseline) ** 2
    ).sum()


@pytest.mark.parametrize("job", PREDICTION_JOBS)
def test_learns_synthetic_pattern_regardless_of_case_and_whitespace(spark, folder, job):
    late = {"resolved_in": NEW + timedelta(days=9), "service_cost": 900.0}
    on_time = {"resolved_in": PAST, "service_cost": 50.0}
    cases = [
        {"subject": "Inversor não liga", "category": "Defeito"} | late,
        {"subject": " INVERSOR NÃO LIGA\t", "category": "DEFEITO "} | late,
        {"subject": "Segunda via do boleto", "category": "Cobrança"} | on_time,
        {"subject": "boleto " * 5000, "category": "cobrança", "urgency": ""} | on_time,
    ]
    invalid = [
        {"service_cost": float("nan")},
        cases[0] | on_time | {"is_deleted": True},
    ]
    tickets = [
        case | {"created_date": PAST} for case in [cases[0], cases[2], *invalid] * 100
    ]
    tickets += [case | {"created_date": NEW} for case in cases]
    rows = [
        ticket | {"id": n, "sla_solution_date": NEW} for n, ticket in enumerate(tickets)
    ]
    scored = job(spark, folder.add(stored_tickets=rows)).collect()
    assert len(scored) == len(cases)
    for _, actual, predicted in scored:
        expected = (
            actual
            if isinstance(actual, str)
            else pytest.approx(float(actual), 0.1, 0.1)
        )
        assert predicted == expected


def test_forecasts_constant_volume_without_future_data_leakage(spark, folder):
    days = [datetime(2023, 1, 1) + timedelta(days=n) for n in range(365)]
    rows = [(day, None) for day in days * 2 + [datetime(2024, 1, 2)] * 50]
    rows.append((datetime(2024, 1, 2), "founded later"))
    tickets = [
        {"id": n, "created_date": t, "owner_team": team}
        for n, (t, team) in enumerate(rows)
    ]
    result = forecast_ticket_volume(
        spark, folder.add(stored_tickets=tickets)
    ).toPandas()
    assert list(result.forecast) == pytest.approx([2] * 28)
    assert (set(result.owner_team), result.actual.sum()) == ({""}, 50)


@pytest.mark.parametrize("job", PREDICTION_JOBS)
def test_predictions_are_deterministic(spark, sample, job):
    assert collect_sorted_rows(job(spark, sample)) == collect_sorted_rows(
        job(spark, sample)
    )


@pytest.mark.parametrize("job, expected", list(zip(PREDICTION_JOBS, [0.5, None, None])))
def test_empty_training_set_returns_default_prediction(spark, folder, job, expected):
    data_dir = folder.add(
        stored_tickets=[{"id": 1, "created_date": NEW, "sla_solution_date": NEW}]
    )
    assert collect_sorted_rows(job(spark, data_dir)) == [(1, None, expected)]


@pytest.mark.parametrize(
    "job, expected",
    list(
        zip(PREDICTION_JOBS, [pytest.approx(1, abs=0.4), "defeito", pytest.approx(80)])
    ),
)
def test_handles_single_training_row_and_unseen_values(spark, folder, job, expected):
    outcome = {"resolved_in": NEW, "category": " Defeito", "service_cost": 80.0}
    unseen = {
        "subject": "Nunca visto",
        "urgency": "Outra",
        "service_cost": float("nan"),
    }
    data_dir = folder.add(
        stored_tickets=[
            {"id": 1, "created_date": PAST, "sla_solution_date": PAST} | outcome,
            {"id": 2, "created_date": NEW, "sla_solution_date": NEW} | unseen,
        ]
    )
    assert collect_sorted_rows(job(spark, data_dir)) == [(2, None, expected)]


def test_clusters_similar_subjects_into_topics(spark, folder):
    subjects = (
        ["Inversor NÃO liga"] * 5 + ["inversor nao liga"] * 4 + ["Boleto vencido"] * 7
    )
    subjects += ["Limpeza dos módulos"] * 6
    tickets = [
        {"id": n, "subject": f"{text} - usina"} for n, text in enumerate(subjects)
    ]
    result = cluster_ticket_topics(spark, folder.add(stored_tickets=tickets), topics=3)
    assert collect_sorted_rows(
        result.groupBy("topic", "topic_tickets", "typical_words").count()
    ) == [
        (1, 9, "inversor, liga", 9),
        (2, 7, "boleto, vencido", 7),
        (3, 6, "limpeza, modulos", 6),
    ]


def test_topics_are_independent_of_file_layout(spark, sample, output_dir):
    repartitioned_df = read_table(spark, sample, "stored_tickets").repartition(5)
    Table(spark, output_dir, "stored_tickets").replace(repartitioned_df)
    first, second = (
        cluster_ticket_topics(spark, data_dir) for data_dir in (sample, output_dir)
    )
    assert collect_sorted_rows(first) == collect_sorted_rows(second)


def test_topic_is_null_without_recurring_words(spark, folder):
    data_dir = folder.add(stored_tickets=[{"id": 1}, {"id": 2, "subject": "único"}])
    assert collect_sorted_rows(
        cluster_ticket_topics(spark, data_dir), "id", "topic"
    ) == [(1, None), (2, None)]


@pytest.fixture(scope="module")
def lopsided(spark, tmp_path_factory):
    """50,000 skewed tickets: two large teams that sort after 601 small ones, one rare category."""
    category = "if(id % 500 = 499, 0, id % 7 + 1)"
    tickets_df = spark.range(50_000).selectExpr(
        "id",
        "false AS is_deleted",
        f"timestamp_ntz '{PAST}' + make_dt_interval(if(id < 42000, 0, 200)) AS created_date",
        "if(id % 4 < 2, 'z' || id % 4, 'a' || id % 601) AS owner_team",
        "double(array(10, 10000, 300, 300)[int(id % 4)]) AS service_cost",
        "created_date AS sla_solution_date",
        "60L AS sla_solution_time",
        "created_date + make_dt_interval(int(id % 2)) AS resolved_in",
        f"'kind ' || {category} AS category",
        f"'Falha ' || if({category} = 0, 'E031 CC', 'tipo' || {category}) || ' ' || id AS subject",
        *[
            f"'' AS {name}"
            for name in ("urgency", "service_first_level", "service_detail")
        ],
    )
    data_dir = str(tmp_path_factory.mktemp("lopsided"))
    Table(spark, data_dir, "stored_tickets").replace(tickets_df)
    return data_dir


def test_predicts_cost_and_risk_per_large_team_despite_high_cardinality(
    spark, lopsided
):
    costs = estimate_service_cost(spark, lopsided).where("id % 4 < 2").toPandas()
    assert list(costs.predicted_cost) == pytest.approx(
        list(costs.actual_cost), rel=0.05
    )
    risks = predict_sla_breach(spark, lopsided).where("id % 4 < 2").toPandas()
    assert (risks.risk - risks.breached).abs().max() < 0.05


def test_classifies_rare_category_from_short_tokens(spark, lopsided):
    scored = classify_ticket_category(spark, lopsided).toPandas()
    assert (scored.actual_category == "kind 0").sum() == 16
    assert (scored.actual_category == scored.predicted_category).all()


def test_rare_category_forms_topic_with_distinctive_terms(spark, lopsided):
    rare_df = cluster_ticket_topics(spark, lopsided).where("id % 500 = 499")
    assert set(collect_sorted_rows(rare_df, "topic_tickets", "typical_words")) == {
        (100, "cc, e031")
    }
