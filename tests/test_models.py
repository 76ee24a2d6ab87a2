"""Tests for fitted models: holdout accuracy and absence of data leakage."""

from datetime import timedelta
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import at, day, line, make_lines_df, to_sorted_tuples
from tests.comparing import assert_same_rows
from tillbook.functions.calendar import latest_date
from tillbook.models import (
    baselines,
    categories,
    forecasts,
    outliers,
    segments,
    toppings,
)
from tillbook.models.lost_sales import estimate_lost_sales
from tillbook.operators import cooking, gaps
from tillbook.queries import estimates
from tillbook.scratch import materialize
from tillbook.sources.warehouse import Warehouse

# Maps each model query to its (output column, lower bound, upper bound).
OUTPUTS = {
    estimates.store_day_effects: ("expected", 0, np.inf),
    estimates.store_revenue_forecast: ("forecast", 0, np.inf),
    estimates.slot_demand_forecast: ("forecast", 0, np.inf),
    estimates.product_category_model: ("confidence", 0, 1),
    estimates.topping_propensity: ("probability", 0, 1),
    estimates.store_segments: ("segment", 1, 4),
    estimates.store_day_anomaly_scores: ("score", 0, np.inf),
    estimates.stockout_lost_sales: ("lost_portions", 0, np.inf),
}


@pytest.fixture(scope="module")
def lines(spark, sample_dir):
    return Warehouse(spark, sample_dir).lines()


def corrupt_from_date(df, start_date, column):
    should_corrupt = F.col("date") >= start_date
    return df.withColumn(column, F.when(should_corrupt, 1e6).otherwise(F.col(column)))


@pytest.mark.parametrize("query", OUTPUTS, ids=lambda query: query.__name__)
def test_model_handles_edge_cases_and_empty_input(spark, awkward_dir, empty_dir, query):
    column, lower, upper = OUTPUTS[query]
    values = query(spark, awkward_dir).toPandas()[column]
    assert (
        len(values) and np.isfinite(values).all() and values.between(lower, upper).all()
    )
    assert query(spark, empty_dir).collect() == []


def test_day_effects_match_least_squares_with_sparse_store_overlap(spark):
    rng = Random(1)
    staggered = [(store, store + step) for store in range(12) for step in (0, 1, 2)]
    disconnected = [(20, 40), (20, 41), (21, 40), (21, 41), (22, 400)]
    rows = [
        (
            f"S{store}",
            day("2026-01-01") + timedelta(days=offset),
            rng.uniform(600, 90_000),
        )
        for store, offset in staggered + disconnected
    ]
    daily_df = spark.createDataFrame(rows, "store string, date date, revenue double")
    fit = baselines.fit_day_effects(daily_df).toPandas()
    design = pd.get_dummies(fit[["store", "date"]].astype(str)).to_numpy(float)
    effects, *_ = np.linalg.lstsq(design, np.log(fit.revenue), rcond=None)
    assert len(fit) == len(rows)
    assert np.allclose(fit.expected, np.exp(design @ effects), rtol=1e-8)
    assert np.allclose(fit.ratio, fit.revenue / fit.expected)


def test_revenue_forecast_beats_naive_baseline_without_leakage(lines):
    daily_df = materialize(baselines.store_revenue(lines))
    last_day = latest_date(lines)
    result = forecasts.forecast_revenue(daily_df, last_day)
    holdout = result.toPandas()
    mae = holdout[["forecast", "naive"]].sub(holdout.revenue, axis=0).abs().mean()
    assert len(holdout) >= 100 and mae.forecast <= 0.9 * mae.naive
    corrupted_result = forecasts.forecast_revenue(
        corrupt_from_date(daily_df, holdout.date.min(), "revenue"), last_day
    )
    assert_same_rows(corrupted_result.drop("revenue"), result.drop("revenue"))


def test_naive_forecast_uses_same_weekday_or_falls_back_to_mean(spark):
    revenues = {
        "2026-02-16": 10.0,
        "2026-02-23": 30.0,
        "2026-03-09": 1.0,
        "2026-03-10": 1.0,
    }
    rows = [("A", day(date), revenue) for date, revenue in revenues.items()]
    rows.append(("New", day("2026-03-10"), 5.0))
    daily_df = spark.createDataFrame(rows, "store string, date date, revenue double")
    actual = to_sorted_tuples(
        forecasts.forecast_revenue(daily_df, day("2026-03-10")),
        "store",
        "date",
        "naive",
    )
    assert actual == [("A", day("2026-03-09"), 30), ("A", day("2026-03-10"), 20)]


def test_demand_forecast_has_90_percent_coverage_without_leakage(lines):
    demand = materialize(
        cooking.aggregate_slot_demand(cooking.filter_ingredient_lines(lines))
    )
    result = forecasts.forecast_demand(demand)
    all_demand = demand.toPandas()
    holdout = result.toPandas().merge(all_demand)
    history = all_demand[all_demand.date < holdout.date.min()]
    keys = list(cooking.PLAN_KEY)
    plan = holdout.join(
        history.groupby(keys).demand.quantile(0.9).rename("plan"), on=keys
    ).plan

    def pinball_loss(forecast):
        return np.maximum(
            0.9 * (holdout.demand - forecast), 0.1 * (forecast - holdout.demand)
        ).mean()

    assert (
        len(holdout) + len(history) == len(all_demand) and holdout.date.nunique() == 14
    )
    assert 0.85 <= (holdout.demand <= holdout.forecast).mean() <= 0.95
    assert pinball_loss(holdout.forecast) <= 1.05 * pinball_loss(
        plan.fillna(history.demand.quantile(0.9))
    )
    corrupted_result = forecasts.forecast_demand(
        corrupt_from_date(demand, holdout.date.min(), "demand")
    )
    assert_same_rows(corrupted_result.drop("demand"), result.drop("demand"))


def test_category_model_is_fitted_on_train_split_only(spark, sample_dir):
    result = materialize(estimates.product_category_model(spark, sample_dir))
    names = result.toPandas()
    holdout = names[names.split == "test"]
    assert len(holdout) >= 30 and (holdout.predicted == holdout.label).mean() >= 0.85
    assert names.groupby(names.name.str.lower()).predicted.nunique().max() == 1

    corrupted_label = F.when(F.col("split") == "test", "Wrong").otherwise(
        F.col("label")
    )
    names = result.select("name", corrupted_label.alias("label"), "split")
    corrupted_result = categories.predict_categories(names)
    assert to_sorted_tuples(corrupted_result, "name", "predicted") == to_sorted_tuples(
        result, "name", "predicted"
    )


@pytest.mark.parametrize(
    ("split", "expected"), [("train", ("Drink", 1.0)), ("test", (None, None))]
)
def test_category_model_handles_one_or_zero_training_labels(spark, split, expected):
    rows = [("Tea", "Drink", split), ("Pie", None, "unlabelled")]
    names = spark.createDataFrame(rows, "name string, label string, split string")
    assert (
        to_sorted_tuples(
            categories.predict_categories(names), "predicted", "confidence"
        )
        == [expected] * 2
    )


def test_topping_propensity_ranks_orders_without_label_leakage(lines):
    scored = toppings.predict_topping_propensity(lines).toPandas()
    positives = scored.has_topping.sum()
    negatives = (~scored.has_topping).sum()
    rank_sum = scored.probability.rank()[scored.has_topping].sum()
    roc_auc = (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)
    assert scored.date.nunique() == 28 and roc_auc >= 0.7
    assert scored.probability.mean() == pytest.approx(
        scored.has_topping.mean(), abs=0.03
    )

    masked_lines = lines.filter(
        ~F.col("is_topping") | (F.col("date") < scored.date.min())
    )
    merged = scored.merge(
        toppings.predict_topping_propensity(masked_lines).toPandas(),
        on=["store", "date", "order_number"],
    )
    assert len(merged) == len(scored) and np.allclose(
        merged.probability_x, merged.probability_y
    )


def test_segments_are_compact_and_assign_stores_to_nearest_centroid(spark, sample_dir):
    stores = estimates.store_segments(spark, sample_dir).toPandas()
    shares = stores.filter(like="_share")
    features = (shares - shares.mean()) / shares.std(ddof=0)
    centroids = features.groupby(stores.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == [1, 2, 3, 4]
    assert (distances.argmin(axis=1) + 1 == stores.segment).all()
    assert distances.min(axis=1).sum() <= 0.5 * (features**2).to_numpy().sum()


@pytest.mark.parametrize("kinds", [1, 2, 4])
def test_few_distinct_store_profiles_get_one_segment_each(spark, kinds):
    shares = [0.1, 0.11, 0.5, 0.9][:kinds] * 3
    rows = [(f"S{n}", share, 0.2) for n, share in enumerate(shares)]
    profiles = spark.createDataFrame(
        rows, "store string, cash_share double, night_share double"
    )
    assignments = set(
        to_sorted_tuples(segments.with_segments(profiles), "cash_share", "segment")
    )
    assert sorted(segment for _, segment in assignments) == list(range(1, kinds + 1))


def make_uniform_sales(num_days, make_sale):
    """Build lines with ``make_sale(day_index, time)`` every ten minutes from 10:00 to 18:00."""
    opening = at("2026-03-02 10:00")
    return [
        row
        for day_index in range(num_days)
        for minute in range(0, 8 * 60, 10)
        for row in make_sale(
            day_index, opening + timedelta(days=day_index, minutes=minute)
        )
    ]


def test_anomaly_scores_detect_days_missed_by_thresholds(spark):
    rng = Random(4)

    def make_sale(day_index, time):
        overrides = {
            "transaction_type": (
                "Cash" if day_index != 40 and rng.random() < 0.4 else "Card"
            ),
            "discount_amount": 60.0 if day_index == 30 else 2.0,
            "is_return": day_index == 35 and time.minute == 0,
        }
        return [line(time, rng.randint(180, 220), **overrides)]

    sales_df = make_lines_df(spark, make_uniform_sales(56, make_sale))
    scored = outliers.score_anomalies(outliers.build_day_profiles(sales_df))
    assert to_sorted_tuples(
        scored.filter("missed_rank <= 2"), "date", "main_signal"
    ) == [
        (day("2026-04-01"), "discount_share"),
        (day("2026-04-06"), "return_share"),
    ]
    flagged = to_sorted_tuples(
        scored.filter("caught"), "date", "main_signal", "missed_rank"
    )
    assert flagged == [(day("2026-04-11"), "cash_share", None)]


def test_lost_sales_estimate_real_stockout_and_downweight_random_gap(spark):
    def make_sale(day_index, time):
        rows = [line(time, 200, store_name=store) for store in ("Busy", "Quiet")]
        if not (day_index == 9 and 12 <= time.hour < 15):
            rows.append(line(time, 50, product="Тапиока", store_name="Busy"))
        if time.minute == 0 and time.hour in (10, 13):
            rows.append(line(time, 50, product="Тапиока", store_name="Quiet"))
        return rows

    losses = estimate_lost_sales(
        gaps.get_store_sales(make_lines_df(spark, make_uniform_sales(40, make_sale)))
    ).collect()
    (stockout,) = [loss for loss in losses if loss.store == "Busy"]
    assert stockout.stockout_probability > 0.99
    assert (stockout.lost_portions, stockout.lost_revenue) == pytest.approx(
        (18, 900), rel=0.1
    )
    assert max(loss.lost_portions for loss in losses if loss.store == "Quiet") < 0.1


def test_lost_sales_include_opening_closing_and_all_day_stockouts(spark):
    stockout_hours = {7: range(10, 13), 16: range(12, 18), 23: range(10, 18)}

    def make_sale(day_index, time):
        in_stock = time.hour not in stockout_hours.get(day_index, ())
        return [line(time, 200), *[line(time, 50, product="Тапиока")] * in_stock]

    losses = estimate_lost_sales(
        gaps.get_store_sales(make_lines_df(spark, make_uniform_sales(28, make_sale)))
    )
    assert to_sorted_tuples(
        losses, "date", "from_opening", "until_closing", "lost_portions"
    ) == [
        (day("2026-03-09"), True, False, pytest.approx(18)),
        (day("2026-03-18"), False, True, pytest.approx(36)),
        (day("2026-03-25"), True, True, pytest.approx(48)),
    ]


def test_days_with_mostly_or_only_returns_rank_first(spark):
    def make_sale(day_index, time):
        is_return = (
            day_index == 33 or day_index == 30 and (time.hour, time.minute) > (10, 10)
        )
        return [line(time, -200 if is_return else 200, is_return=is_return)]

    scored = outliers.score_anomalies(
        outliers.build_day_profiles(
            make_lines_df(spark, make_uniform_sales(56, make_sale))
        )
    )
    actual = to_sorted_tuples(scored.filter("missed_rank <= 2"), "date", "revenue")
    assert actual == [(day("2026-04-01"), 400), (day("2026-04-04"), 0)]


@pytest.mark.parametrize("stores", [1, 9])
def test_safety_margin_is_calibrated_out_of_sample_for_any_store_count(spark, stores):
    # Demand jumps from 8 to 27 in the last training week, which the calibration fit cannot predict.
    rows = [
        (
            f"S{store}",
            day("2026-01-05") + timedelta(days=n),
            "noon",
            8.0 if n < 28 else 27.0,
        )
        for store in range(stores)
        for n in range(49)
    ]
    demand = spark.createDataFrame(
        rows, "store string, date date, slot string, demand double"
    )
    fit = (
        forecasts.with_fit(demand, ["store", "slot"], "demand", day("2026-02-09"))
        .first()
        .fit
    )
    actual = [row.forecast for row in forecasts.forecast_demand(demand).collect()]
    assert actual == pytest.approx([(fit + 3 - 2) ** 3] * 14 * stores)
