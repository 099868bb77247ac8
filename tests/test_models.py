"""Evaluate the models on held-out data."""

from collections import defaultdict
from datetime import date

import numpy as np
import pytest

from boardwright import jobs
from boardwright.definitions import get_sql_definition
from boardwright.plans.models.categories import predict_categories
from boardwright.plans.models.seasons import segment_profiles, split_off_outlier
from boardwright.sources.store import TableStore
from tests.compare import assert_same_rows, rows_of, sql_rows
from tests.tables import make_order_line, make_order


@pytest.mark.parametrize(
    ("tables", "tolerance"), [("sample", 0.30), ("large_sample", 0.15)]
)
def test_forecast_error(spark, request, tables, tolerance):
    rows = jobs.forecast_category_revenue(
        spark, request.getfixturevalue(tables)
    ).collect()
    total_abs_error = sum(abs(row.forecast - row.actual) for row in rows)
    assert total_abs_error <= tolerance * sum(abs(row.actual) for row in rows)


def test_forecast_reports_correct_actuals_on_edge_case_data(spark, awkward):
    result_df = jobs.forecast_category_revenue(spark, awkward)
    monthly_sql = get_sql_definition("category_revenue_growth")
    actuals_sql = f"SELECT category_name, month, revenue FROM ({monthly_sql}) WHERE year(month) = 2024"
    assert_same_rows(result_df.drop("forecast"), sql_rows(awkward, actuals_sql))
    assert all(np.isfinite(row.forecast) for row in result_df.collect())


def test_forecast_ignores_missing_months_and_data_outside_training_window(
    spark, make_source
):
    months = [
        f"{year}-{month:02d}-15"
        for year in (2021, 2022, 2023)
        for month in range(1, 13)
    ]
    months.remove("2023-02-15")
    sales = [
        *((month, 100) for month in months),
        ("2020-12-31", 10**6),
        ("2024-01-01", 10**6),
    ]
    source = make_source(
        sales_orders=[
            make_order(i, order_date) for i, (order_date, _) in enumerate(sales)
        ],
        order_details=[
            make_order_line(i, price=price) for i, (_, price) in enumerate(sales)
        ],
        products=[(1, 1, None)],
        categories=[(1, None)],
    )
    assert_same_rows(
        jobs.forecast_category_revenue(spark, source),
        [
            (None, date(2024, month, 1), 1e6 * (month == 1), 100.0)
            for month in (1, 2, 3)
        ],
    )


@pytest.mark.parametrize(
    ("tables", "accuracy"), [("sample", 0.40), ("large_sample", 0.75)]
)
def test_category_accuracy(spark, request, tables, accuracy):
    rows = jobs.predict_product_category(
        spark, request.getfixturevalue(tables)
    ).collect()
    labelled = [row for row in rows if row.known_category_id is not None]
    num_correct = sum(
        row.predicted_category_id == row.known_category_id for row in labelled
    )
    assert num_correct >= accuracy * len(labelled)
    labels = {row.known_category_id for row in labelled}
    assert all(
        row.predicted_category_id in labels and 0 <= row.confidence <= 1 for row in rows
    )


def test_leave_one_out_score_matches_model_trained_without_product(
    spark, make_source, output
):
    train_rows = [
        (1, 1, "red hammer"),
        (2, 1, "blue hammer"),
        (3, 2, "red lamp"),
        (4, 3, None),
    ]
    categories = [(1, "Tools"), (2, "Lighting"), (3, "Other")]
    name = " RED Lamp " + " ".join(f"word{i}" for i in range(2000))
    full_source = make_source(
        products=[*train_rows, (5, 1, name)], categories=categories
    )
    held_out = (
        jobs.predict_product_category(spark, full_source)
        .where("product_id = 5")
        .first()
    )

    jobs.predict_product_category(
        spark, make_source(products=train_rows, categories=categories), output
    )
    test_df = spark.createDataFrame(
        [(5, name)], "product_id bigint, product_name string"
    )
    expected = predict_categories(
        TableStore(spark, output).read("category_model"), test_df
    ).first()
    assert held_out.predicted_category_id == expected.predicted_category_id == 2
    assert held_out.confidence == pytest.approx(expected.confidence)


def test_sole_labelled_product_has_no_prediction(spark, make_source):
    products = [(1, 1, "saw"), (1, 99, None), (2, 99, None), (None, 1, "saw")]
    result_df = jobs.predict_product_category(
        spark, make_source(products=products, categories=[(1, "")])
    )
    assert_same_rows(result_df, [(1, 1, None, None), (2, None, 1, 1.0)])


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_segments_are_compact_with_correct_centroid_distances(spark, request, tables):
    source = request.getfixturevalue(tables)
    counts = defaultdict(lambda: np.zeros(12))
    for product_id, month, line_count in sql_rows(
        source,
        f"SELECT product_id, month(order_date), count(*) FROM ({get_sql_definition('order_pairs')})"
        " WHERE product_id NOT NULL AND order_date NOT NULL GROUP BY ALL",
    ):
        counts[product_id][month - 1] = line_count
    rows = jobs.product_season_segments(spark, source).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [
            (key, int(n.sum()), int(n.argmax()) + 1)
            for key, n in counts.items()
            if n.sum() >= 24
        ],
    )

    profiles = np.array([counts[row.product_id] / row.lines for row in rows])
    segments = np.array([row.segment for row in rows]) - 1
    assert set(segments) == set(range(6))
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(6)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(rows)), segments]
    assert [row.distance for row in rows] == pytest.approx(assigned_distances)
    assert np.mean(assigned_distances <= distances.min(axis=1) + 1e-12) >= 0.95
    assert (assigned_distances**2).sum() <= 0.75 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


def make_single_month_profiles(spark, peak_months):
    rows = [([float(month == peak) for month in range(12)],) for peak in peak_months]
    return spark.createDataFrame(rows, "profile array<double>")


@pytest.mark.parametrize("months", [[], [3, 3], [0] * 500 + [1, 2, 3, 4, 5]])
def test_segment_count_matches_distinct_profile_count(spark, months):
    rows = segment_profiles(make_single_month_profiles(spark, months), 6).collect()
    assert len({row.segment for row in rows}) == len(set(months))
    assert [row.distance for row in rows] == [0.0] * len(months)


def test_outlier_profile_is_reassigned_to_empty_segment(spark):
    single_segment_df = make_single_month_profiles(spark, [0, 0, 0, 1, 1]).selectExpr(
        "profile", "1 AS segment"
    )
    split_df = split_off_outlier(single_segment_df, 2).selectExpr(
        "array_position(profile, 1D)", "segment"
    )
    assert set(rows_of(split_df)) == {(1, 1), (2, 2)}
