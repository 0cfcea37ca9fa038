"""Test the models on holdout data and on synthetic sales with known ground truth."""

from collections import Counter
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.comparing import assert_matches_sql, assert_rows_equal, connect
from tests.made_up import DRINK, RICE_BALL, make_sale, write_tables
from tillroll.operators import filter_categories
from tillroll.operators.spellings import with_corrected_locations
from tillroll.plans.models import demand, jobs, naming, propensity, stores
from tillroll.sources import read_table
from tillroll.sql_statements import with_views

# Reference SQL for each model's expected rows, excluding the prediction columns.
EXPECTED_SQL_BY_JOB = {
    jobs.forecast_daily_sales: """
        WITH days AS (
            SELECT location, sale_date, sum(if(is_target, amount, 0)) AS actual_sales,
                sale_date > max(sale_date) OVER () - 14 AS is_held_out
            FROM till_lines
            WHERE location IS NOT NULL AND sale_date IS NOT NULL AND amount IS NOT NULL
            GROUP BY location, sale_date)
        SELECT location, sale_date, actual_sales,
            avg(actual_sales) FILTER (NOT is_held_out) OVER (PARTITION BY location)
                AS baseline_sales
        FROM days QUALIFY is_held_out AND baseline_sales IS NOT NULL""",
    jobs.target_purchase_propensity: """
        SELECT location, sale_date, receipt_id,
            bool_or(is_target AND quantity > 0) IS TRUE AS has_target
        FROM till_lines WHERE receipt IS NOT NULL GROUP BY location, sale_date, receipt_id
        QUALIFY sale_date > max(sale_date) OVER () - 28""",
    jobs.classify_item_categories: """
        WITH claims AS (
            SELECT item_name, nullif(category_name, '') AS category, count(*) AS lines,
                min(sale_date) AS first_sold, max(sale_date) AS last_sold
            FROM receipt_lines WHERE item_name <> '' AND sale_date IS NOT NULL GROUP BY ALL)
        SELECT item_name, any_value(category ORDER BY lines DESC, category) AS known_category
        FROM claims GROUP BY item_name
        QUALIFY known_category IS NULL OR min(first_sold) > max(max(last_sold)) OVER () - 56""",
    jobs.like_for_like_baseline: """
        SELECT location, sale_date, sum(quantity) AS units FROM receipt_lines
        WHERE quantity > 0 AND location IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL""",
}


def date_range(start: date, num_days: int) -> list[date]:
    return [start + timedelta(days=offset) for offset in range(num_days)]


@pytest.mark.parametrize("job", EXPECTED_SQL_BY_JOB)
def test_non_prediction_columns_match_reference_sql(spark, small_dir, job):
    prediction_cols = "forecast_sales probability predicted_category expected_units performance".split()
    assert_matches_sql(
        job(spark, small_dir).drop(*prediction_cols),
        with_views(EXPECTED_SQL_BY_JOB[job]),
        small_dir,
    )


@pytest.mark.parametrize(("scale", "limit"), [("sf0.001", 1.0), ("sf0.1", 0.9)])
def test_forecast_beats_store_mean_baseline(spark, data_dir, scale, limit):
    forecasts = jobs.forecast_daily_sales(spark, data_dir(scale)).toPandas()
    errors = (
        forecasts[["forecast_sales", "baseline_sales"]]
        .sub(forecasts.actual_sales, axis=0)
        .abs()
        .sum()
    )
    assert (
        np.isfinite(forecasts.forecast_sales).all()
        and (forecasts.forecast_sales >= 0).all()
    )
    assert errors.forecast_sales <= limit * errors.baseline_sales


def test_forecast_has_no_holdout_leakage(table):
    days = date_range(date(2024, 1, 1), 42)

    def run_backtest(holdout_price):
        lines = [make_sale(day, unit_price=100 * day.isoweekday()) for day in days[:28]]
        lines += [make_sale(days[0], location="refunds", quantity=-1)]
        lines += [make_sale(day, unit_price=holdout_price) for day in days[28:]]
        lines += [
            make_sale(days[-1], location=store) for store in ("refunds", "just opened")
        ]
        return demand.backtest_forecast(
            table("receipt_lines", lines), table("holiday_dates", [])
        )

    rows = run_backtest(1).drop("actual_sales").collect()
    assert_rows_equal(run_backtest(9999).drop("actual_sales"), rows)
    expected = [
        *(("オフィス街1", day, 400.0) for day in days[28:]),
        ("refunds", days[-1], -100.0),
    ]
    assert_rows_equal([row[:3] for row in rows], expected)
    assert min(row.forecast_sales for row in rows) == 0.0


@pytest.mark.parametrize(
    ("scale", "error_limit", "min_area"),
    [("sf0.001", 1.02, 0.5), ("sf0.1", 0.97, 0.65)],
)
def test_propensity_meets_brier_score_and_auc_thresholds(
    spark, data_dir, scale, error_limit, min_area
):
    visits = jobs.target_purchase_propensity(spark, data_dir(scale)).toPandas()
    positives = visits.has_target.sum()
    negatives = (~visits.has_target).sum()
    auc = (
        visits.probability.rank()[visits.has_target].mean() - (positives + 1) / 2
    ) / negatives
    brier_score = ((visits.probability - visits.has_target) ** 2).mean()
    assert visits.sale_date.nunique() == 28 and visits.probability.between(0, 1).all()
    assert brier_score <= error_limit * visits.has_target.var()
    assert auc >= min_area


def test_propensity_has_no_target_leakage(table):
    training_lines = [
        make_sale(
            date(2024, 1, 1),
            receipt_id=f"{hour}/{n}",
            hour=hour,
            category_name=category,
        )
        for hour, category in ((7, DRINK), (12, RICE_BALL))
        for n in range(50)
    ]
    holdout_lines = [
        make_sale(date(2024, 3, 1), receipt_id="drink", hour=7),
        make_sale(
            date(2024, 3, 1),
            receipt_id="rice",
            hour=7,
            category_name=RICE_BALL,
            quantity=9,
        ),
        make_sale(date(2024, 3, 1), receipt_id="noon", hour=12),
        make_sale(
            date(2024, 3, 1),
            receipt_id="odd",
            hour=None,
            buyer_sex=None,
            location="new",
        ),
    ]
    rows = propensity.predict_purchase_propensity(
        table("receipt_lines", training_lines + holdout_lines)
    ).collect()
    scores = {row.receipt_id: row.probability for row in rows}
    assert scores["drink"] == scores["rice"] > scores["odd"] > scores["noon"]


def test_propensity_with_empty_or_single_class_training_data(table):
    holdout_line = make_sale(date(2024, 3, 1))
    assert (
        propensity.predict_purchase_propensity(
            table("receipt_lines", [holdout_line])
        ).collect()
        == []
    )
    lines_df = table(
        "receipt_lines",
        [make_sale(date(2024, 1, 1), category_name=RICE_BALL), holdout_line],
    )
    scored_df = propensity.predict_purchase_propensity(lines_df)
    assert_rows_equal(scored_df.select("has_target", "probability"), [(True, 0.0)])


@pytest.mark.parametrize(
    ("scale", "limit"), [("sf0.001", 0.6), ("sf0.1", 0.3), (None, 0.3)]
)
def test_clustering_has_low_inertia_and_assigns_nearest_centroid(
    spark, data_dir, awkward_dir, scale, limit
):
    input_dir = data_dir(scale) if scale else awkward_dir
    cursor = connect(input_dir).execute(
        """SELECT location, category_name, count(*) AS lines FROM receipt_lines
        WHERE quantity > 0 AND location IS NOT NULL AND category_name IS NOT NULL GROUP BY ALL"""
    )
    counts = (
        cursor.df()
        .pivot(index="location", columns="category_name", values="lines")
        .fillna(0)
    )
    counts = counts[counts.sum(axis=1) >= 50]
    profiles = counts.div(counts.sum(axis=1), axis=0)
    assignments = jobs.cluster_locations_by_mix(spark, input_dir).toPandas()
    assignments = assignments.set_index("location").sort_index()
    assert assignments.line_count.to_dict() == counts.sum(axis=1).to_dict()
    clusters = profiles.groupby(assignments.cluster_name)
    assert len(clusters) <= 6 and all(
        name == min(members.index) for name, members in clusters
    )
    distances = np.linalg.norm(
        profiles.values[:, None] - clusters.mean().values, axis=2
    )
    assert assignments.distance.values == pytest.approx(distances.min(axis=1), abs=1e-7)
    assert (assignments.distance**2).sum() <= limit * (
        (profiles - profiles.mean()) ** 2
    ).values.sum()


@pytest.mark.parametrize("names", ["a", "ab"])
def test_stores_with_identical_profiles_form_one_cluster(table, names):
    lines_df = table(
        "receipt_lines",
        [make_sale(location=name) for name in names] * 50 + [make_sale()],
    )
    assert_rows_equal(
        stores.cluster_by_category_mix(lines_df),
        [(name, 50, "a", 0.0) for name in names],
    )


def test_clustering_handles_high_cardinality_categories(spark):
    lines_df = spark.range(240_000).selectExpr(
        "string(id % 2) AS location",
        "string(id % 120000) AS category_name",
        "1 AS quantity",
    )
    clusters_df = stores.cluster_by_category_mix(lines_df, starts=1).drop("distance")
    assert_rows_equal(clusters_df, [("0", 120_000, "0"), ("1", 120_000, "1")])


def test_recommends_top_active_peer_products_not_sold_by_store(spark, table):
    units_sold = {
        "a": {"x": 9},
        "b": {"x": 1, "y": 6, "z": 2},
        "c": {"y": 2, "w": 1},
        "d": {"v": 50},
    }
    lines = [
        make_sale(location=store, jan_code=code, quantity=units)
        for store in units_sold
        for code, units in units_sold[store].items()
    ]
    lines += [
        make_sale(date(2023, 1, 1), location="b", jan_code="discontinued", quantity=99)
    ]
    lines += [
        make_sale(
            location="b", jan_code="no nutrition", quantity=99, category_name=RICE_BALL
        )
    ]
    clusters_df = spark.createDataFrame(
        [("a", "a", 100), ("b", "a", 300), ("c", "a", 100), ("d", "d", 100)],
        "location string, cluster_name string, line_count long",
    ).withColumn("choice", F.lit(0))
    assert_rows_equal(
        stores.recommend_assortment(
            table("receipt_lines", lines), clusters_df, count=2
        ),
        [
            ("a", 1, "y", "a", 2, 2.0),
            ("a", 2, "z", "a", 1, 0.5),
            ("b", 1, "w", "a", 1, 1.5),
            ("c", 1, "x", "a", 2, 2.5),
            ("c", 2, "z", "a", 1, 0.5),
        ],
    )


def test_low_volume_singleton_and_misspelt_stores_get_recommendations(spark, tmp_path):
    lines = [
        make_sale(location=name, jan_code=name[0]) for name in ("a1", "a１", "b")
    ] * 60
    lines += [make_sale(location="tiny", jan_code="a")] * 5 + [
        make_sale(location="refunds", quantity=-1)
    ]
    lines += [make_sale(location="lonely", category_name=RICE_BALL)] * 60
    recommendations_df = jobs.recommend_store_assortment(
        spark, write_tables(tmp_path, receipt_lines=lines)
    )
    expected = {"a1": "b", "b": "a", "tiny": "b", "refunds": "ab", "lonely": "ab"}
    assert_rows_equal(
        recommendations_df.select("location", "rank", "jan_code"),
        [
            (store, *ranked)
            for store, codes in expected.items()
            for ranked in enumerate(codes, 1)
        ],
    )


def test_recommendations_recover_holdout_products(spark, data_dir, tmp_path):
    lines_df = with_corrected_locations(
        read_table(spark, data_dir("sf0.1"), "receipt_lines")
    )
    is_holdout = F.pmod(F.xxhash64("location", "jan_code"), F.lit(5)) == 0
    holdout_pairs = set(
        filter_categories(lines_df)
        .where(is_holdout)
        .select("location", "jan_code")
        .collect()
    )
    training_df = lines_df.where(~is_holdout)
    line_counts = dict(
        training_df.where("location != ''").groupBy("location").count().collect()
    )
    training_df.write.parquet(str(tmp_path / "receipt_lines.parquet"))
    recommendations = jobs.recommend_store_assortment(spark, str(tmp_path))
    recommendations = recommendations.select("location", "jan_code").collect()
    assert Counter(row.location for row in recommendations) == dict.fromkeys(
        line_counts, 5
    )
    # Exclude smaller stores, which have sold too few products to have five in the holdout set.
    assert (
        np.mean(
            [
                row in holdout_pairs
                for row in recommendations
                if line_counts[row.location] >= 1000
            ]
        )
        > 0.8
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_category_classifier_meets_accuracy_threshold_on_new_products(
    spark, data_dir, scale
):
    predictions = jobs.classify_item_categories(spark, data_dir(scale)).toPandas()
    labelled = predictions.dropna(subset="known_category")
    assert (
        predictions.item_name.is_unique and predictions.predicted_category.notna().all()
    )
    assert (labelled.known_category == labelled.predicted_category).mean() >= 0.8


def test_category_prediction_uses_only_full_item_name(table):
    long_name = "x" * 5000 + " cola"
    old_items = {
        "lemon tea": "tea",
        "green tea": "tea",
        "diet cola": "soda",
        "iced tea": None,
    }
    new_items = {"Cherry COLA": "tea", long_name: "", "???": "soda"}
    old_lines = [
        make_sale(date(2024, 1, 1), item_name=name, category_name=old_items[name])
        for name in old_items
    ]
    new_lines = [
        make_sale(date(2024, 2, 26), item_name=name, category_name=new_items[name])
        for name in new_items
    ]
    assert_rows_equal(
        naming.suggest_categories(table("receipt_lines", old_lines + new_lines)),
        [
            ("iced tea", None, "tea"),
            ("Cherry COLA", "tea", "soda"),
            (long_name, None, "soda"),
            ("???", "soda", "tea"),
        ],
    )
    untrained_df = naming.suggest_categories(table("receipt_lines", new_lines))
    assert_rows_equal(untrained_df.select("predicted_category"), [(None,)] * 3)


@pytest.mark.parametrize(
    "job",
    [
        jobs.like_for_like_baseline,
        jobs.forecast_daily_sales,
        jobs.target_purchase_propensity,
        jobs.cluster_locations_by_mix,
        jobs.price_cut_cannibalisation,
        jobs.shelf_cut_cannibalisation,
    ],
)
def test_models_return_finite_values_on_edge_case_data(spark, awkward_dir, job):
    rows = job(spark, awkward_dir).collect()
    assert rows and all(
        np.isfinite(v) for row in rows for v in row if isinstance(v, float)
    )


def test_propensity_scoring_works_in_session_with_observed_metrics(spark, data_dir):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    visits = jobs.target_purchase_propensity(spark, data_dir("sf0.001")).collect()
    assert visits and all(0 < visit.probability < 1 for visit in visits)
