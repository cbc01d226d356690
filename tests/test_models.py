"""Test the ML models for data leakage from held-out seasons and for handling of degenerate input."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from annals.basketball.model import PLAYER_SPEC
from annals.models.archetypes import fit_archetypes
from annals.models.next_period import predict_inactivity, predict_next_value
from annals.queries.inputs import season_facts
from tests.league import season, seasons


def test_predictions_do_not_leak_future_data(spark, small_tables):
    def collect_predictions(input_df):
        points_df = predict_next_value(input_df, PLAYER_SPEC, "pts", 2017).filter(
            "season <= 2019"
        )
        risks_df = predict_inactivity(input_df, PLAYER_SPEC, 2016, 2022).filter(
            "season <= 2018"
        )
        return [row[-1] for df in (points_df, risks_df) for row in sorted(df.collect())]

    facts_df = season_facts(spark, small_tables)
    perturbed_pts = F.when(F.col("season") >= 2019, F.col("pts") + 9).otherwise(
        F.col("pts")
    )
    perturbed_df = facts_df.withColumn("pts", perturbed_pts).filter("season <= 2019")
    assert collect_predictions(perturbed_df) == pytest.approx(
        collect_predictions(facts_df)
    )


@pytest.mark.parametrize("years", [(2018, 2019), range(2015, 2020), (2014, 2018, 2019)])
def test_models_predict_with_little_or_no_training_data(spark, years):
    rows = [season("a", year, 5.0) for year in years]
    rows += [
        season("b", 2018, float("nan")),
        season("b", 2019, 1.0),
        season("c", 2018, None),
    ]
    facts_df = seasons(spark, rows)
    predictions = [
        row.predicted
        for row in predict_next_value(facts_df, PLAYER_SPEC, "pts", 2017).collect()
    ]
    assert predictions and all(0 <= value < float("inf") for value in predictions)
    risks = [
        row.risk
        for row in predict_inactivity(facts_df, PLAYER_SPEC, 2016, 2022).collect()
    ]
    assert risks and all(0 <= risk <= 1 for risk in risks)


@pytest.mark.parametrize(
    ("points", "n_types"), [([], 0), ([4.0, 4.0], 1), ([1.0, 9.0, 1.0, None], 2)]
)
def test_players_with_identical_stats_share_an_archetype(spark, points, n_types):
    facts_df = seasons(
        spark, [season(f"p{i}", 2000, value) for i, value in enumerate(points)]
    )
    archetypes_df = fit_archetypes(facts_df, PLAYER_SPEC, ("pts", "reb"), count=5)
    assert archetypes_df.select("archetype").distinct().count() == n_types
