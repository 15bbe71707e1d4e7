"""Tests for the ML models: valid output on edge-case data and accuracy on held-out orders."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from shelflake.models.cancellations import (
    predict_cancellation_risk,
    order_cancellation_risk,
)
from shelflake.models.demand import category_demand_forecast, forecast_demand
from shelflake.models.recommendations import product_recommendations, recommend
from shelflake.models.segments import customer_segments, segment_buyers
from shelflake.sql import with_current
from tests.support.compare import connect_duckdb
from tests.support.rows import day, make_dataframe, values

SOLD_LINES = """order_items_t i JOIN orders_t o USING (order_id)
    WHERE i.is_active = 'Y' AND o.is_active = 'Y'
        AND product_id IS NOT NULL AND order_timestamp IS NOT NULL"""


@pytest.fixture(params=["odd_feeds", "empty_feeds"])
def awkward_feeds(request):
    return request.getfixturevalue(request.param)


def run_reference_sql(feed_dir, query):
    with connect_duckdb(feed_dir) as conn:
        return conn.sql(f"{with_current()} {query}").fetchall()


class TestSegments:
    def test_assigns_segment_to_every_buyer(self, as_if_large, awkward_feeds):
        expected = run_reference_sql(
            awkward_feeds,
            """SELECT customer_id, DATE '2027-01-01' - max(order_timestamp)::DATE, count(*),
                coalesce(sum(total_amount), 0)
            FROM orders_t WHERE is_active = 'Y' AND COLUMNS('customer_id|order_timestamp') IS NOT NULL
            GROUP BY ALL""",
        )
        actual = customer_segments(as_if_large, awkward_feeds).collect()
        assert sorted(row[:-1] for row in actual) == sorted(expected)
        assert {row.segment for row in actual} <= set(range(5))

    def test_identical_buyers_share_a_segment(self, spark):
        buyers_df = make_dataframe(
            spark, "recency_days int, order_count int, spend int", [(3, 1, 7)] * 9
        )
        assert values(segment_buyers(buyers_df, 5), "segment") == {(0,): 9}

    def test_within_cluster_variance_is_low(self, spark, full_year_feeds):
        buyers = customer_segments(spark, full_year_feeds).toPandas()
        log_features = np.log1p(
            buyers[["recency_days", "order_count", "spend"]].astype(float).clip(lower=0)
        )
        scaled_features = (log_features - log_features.mean()) / log_features.std(
            ddof=0
        )
        centroids = scaled_features.groupby(buyers.segment).mean()
        squared_distances = (
            (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
        ).sum(axis=2)

        assert list(centroids.index) == [0, 1, 2, 3, 4]
        assert (squared_distances.argmin(axis=1) == buyers.segment).mean() >= 0.9
        assert (
            squared_distances[buyers.index, buyers.segment].sum()
            <= 0.35 * (scaled_features**2).sum().sum()
        )


class TestCancellationRisk:
    def test_predicts_probability_for_every_holdout_order(
        self, as_if_large, awkward_feeds
    ):
        expected = run_reference_sql(
            awkward_feeds,
            """SELECT order_id, order_status IS NOT DISTINCT FROM 'Cancelled'
            FROM orders_t WHERE order_timestamp >= '2026-10-01'""",
        )
        actual = order_cancellation_risk(as_if_large, awkward_feeds).collect()
        assert sorted(row[:-1] for row in actual) == sorted(expected)
        assert all(0 <= row.risk <= 1 for row in actual)

    def test_learns_synthetic_signal_without_label_leakage(self, spark):
        schema = (
            "payment_method string, cancelled boolean, store_id bigint, total_amount int, "
            "order_timestamp timestamp_ntz"
        )

        def make_orders(*rows):
            return make_dataframe(
                spark, schema, [(*row, 1, 10, day(0)) for row in rows]
            )

        train_df = make_orders(
            *[("Cash", True)] * 160, *[("Cash", False)] * 40, *[("Card", False)] * 200
        )
        test_df = make_orders(
            ("Cash", True),
            (" CASH", False),
            ("Card", True),
            ("Unseen", False),
            (None, False),
        )
        predictions = predict_cancellation_risk(train_df, test_df).collect()
        cash_risk, unnormalized_cash_risk, card_risk, unseen_risk, null_risk = (
            row.risk for row in predictions
        )
        assert cash_risk == unnormalized_cash_risk > 0.65
        assert card_risk < 0.15
        assert card_risk < unseen_risk == null_risk < cash_risk

    def test_distinguishes_high_cardinality_stores_and_uses_base_rate_for_unseen_stores(
        self, spark
    ):
        def make_orders(num_orders, num_stores):
            return spark.range(num_orders).selectExpr(
                f"id % {num_stores} AS store_id",
                "pmod(hash(id), 10) < if(store_id % 2 = 0, 8, 2) AS cancelled",
                "'Card' AS payment_method",
                "10 AS total_amount",
                "TIMESTAMP_NTZ '2026-01-01' AS order_timestamp",
            )

        risks = predict_cancellation_risk(
            make_orders(800_000, 40_000), make_orders(41_000, 41_000)
        ).toPandas()
        seen = risks[risks.store_id < 40_000]
        unseen = risks[risks.store_id >= 40_000]
        assert ((seen.risk > 0.5) == (seen.store_id % 2 == 0)).mean() > 0.99
        assert unseen.risk.nunique() == 1 and unseen.risk.mean() == pytest.approx(
            0.5, abs=0.01
        )

    @pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
    def test_auc_and_calibration_on_holdout_orders(self, spark, test_data, scale):
        orders = order_cancellation_risk(spark, f"{test_data}/{scale}").toPandas()
        num_positive = orders.cancelled.sum()
        num_negative = (~orders.cancelled).sum()
        rank_sum = orders.risk.rank()[orders.cancelled].sum()
        roc_auc = (rank_sum - num_positive * (num_positive + 1) / 2) / (
            num_positive * num_negative
        )
        assert roc_auc >= 0.75
        assert orders.risk.mean() == pytest.approx(orders.cancelled.mean(), abs=0.04)


class TestRecommendations:
    @staticmethod
    def purchases(feed_dir, time_condition):
        query = f"SELECT customer_id, product_id FROM {SOLD_LINES} AND order_timestamp {time_condition}"
        purchased = defaultdict(set)
        for customer, product in run_reference_sql(
            feed_dir, f"{query} AND customer_id IS NOT NULL"
        ):
            purchased[customer].add(product)
        return purchased

    @staticmethod
    def checked_suggestions(recommendations_df, purchased):
        """Validate and return recommendations by customer: known, unpurchased products with no missing ranks."""
        catalogue = set().union(*purchased.values())
        recommended = defaultdict(dict)
        for customer, rank, product in recommendations_df.collect():
            recommended[customer][product] = rank
        assert set(recommended) <= set(purchased)
        for customer, owned in purchased.items():
            assert all(
                product in catalogue and product not in owned
                for product in recommended[customer]
            )
            expected_count = min(10, len(catalogue) - len(owned))
            assert sorted(recommended[customer].values()) == list(
                range(1, expected_count + 1)
            )
        return recommended

    def test_rankings_are_complete_and_exclude_purchased_products(
        self, as_if_large, awkward_feeds
    ):
        purchased = self.purchases(awkward_feeds, "< '2026-10-01'")
        self.checked_suggestions(
            product_recommendations(as_if_large, awkward_feeds), purchased
        )

    @pytest.mark.parametrize(("like_minded", "suggested"), [(5, 7), (15, 3)])
    def test_similarity_outranks_popularity_with_enough_similar_customers(
        self, spark, like_minded, suggested
    ):
        similar_purchases = [
            (1 + n, product) for n in range(like_minded) for product in (1, 2, 3)
        ]
        popular_purchases = [
            (100 + n, product) for n in range(20) for product in (7, 8)
        ]
        rows = [*similar_purchases, *popular_purchases, (0, 1), (0, 2)]
        recommendations_df = recommend(
            make_dataframe(spark, "customer_id bigint, product_id bigint", rows), 1
        )
        assert values(recommendations_df.where("customer_id = 0"), "product_id") == {
            (suggested,): 1
        }

    def test_recommends_remaining_products_when_customer_bought_nearly_all(self, spark):
        heavy_buyer_rows = [(1, product) for product in range(2500)]
        df = make_dataframe(
            spark,
            "customer_id bigint, product_id bigint",
            [*heavy_buyer_rows, (2, 2500), (2, 2501)],
        )
        assert set(values(recommend(df, 10).where("customer_id = 1"))) == {
            (1, 1, 2500),
            (1, 2, 2501),
        }

    def test_outperforms_bestseller_baseline_on_holdout_purchases(
        self, spark, full_year_feeds
    ):
        train_purchases = self.purchases(full_year_feeds, "< '2026-10-01'")
        holdout_purchases = self.purchases(full_year_feeds, ">= '2026-10-01'")
        recommended = self.checked_suggestions(
            product_recommendations(spark, full_year_feeds), train_purchases
        )
        buyer_counts = Counter(
            product for owned in train_purchases.values() for product in owned
        )
        bestsellers = sorted(
            buyer_counts, key=lambda product: (-buyer_counts[product], product)
        )

        hits = bestseller_hits = 0
        for customer, owned in train_purchases.items():
            hits += len(holdout_purchases[customer].intersection(recommended[customer]))
            eligible = [
                product
                for product in bestsellers[: len(owned) + 10]
                if product not in owned
            ]
            bestseller_hits += len(
                holdout_purchases[customer].intersection(eligible[:10])
            )
        assert hits >= 1.1 * bestseller_hits


class TestDemandForecast:
    START = date(2026, 12, 3)

    @staticmethod
    def demand(feed_dir):
        rows = run_reference_sql(
            feed_dir,
            f"""SELECT category, day, sum(quantity)
            FROM (SELECT *, order_timestamp::DATE AS day FROM {SOLD_LINES} AND quantity > 0)
            JOIN products_t USING (product_id) WHERE category IS NOT NULL GROUP BY ALL""",
        )
        return Counter(
            {(category, order_date): units for category, order_date, units in rows}
        )

    def test_forecasts_full_horizon_for_every_known_category(
        self, as_if_large, awkward_feeds
    ):
        demand = self.demand(awkward_feeds)
        known_categories = {
            category for category, order_date in demand if order_date < self.START
        }
        forecast_dates = [self.START + timedelta(days=offset) for offset in range(28)]
        forecasts = category_demand_forecast(as_if_large, awkward_feeds).collect()
        expected = [
            (category, d, demand[category, d])
            for category in known_categories
            for d in forecast_dates
        ]
        assert sorted(row[:-1] for row in forecasts) == sorted(expected)
        assert all(0 <= row.forecast_units < float("inf") for row in forecasts)

    def test_reproduces_weekly_seasonality_without_lookahead(self, spark):
        train_dates = [self.START - timedelta(days=offset) for offset in range(1, 29)]
        train_rows = [
            ("Toys", order_date, 10 * (order_date.weekday() + 1))
            for order_date in train_dates
        ]
        holdout_spike = ("Toys", self.START, 10**6)
        demand_df = make_dataframe(
            spark,
            "category string, day date, units bigint",
            [*train_rows, holdout_spike],
        )
        for row in forecast_demand(demand_df, self.START, 7).collect():
            assert row.forecast_units == pytest.approx(
                10 * (row.forecast_date.weekday() + 1)
            )

    def test_outperforms_trailing_mean_baseline_on_holdout_period(
        self, spark, full_year_feeds
    ):
        demand = self.demand(full_year_feeds)
        forecasts = category_demand_forecast(spark, full_year_feeds).collect()

        def get_trailing_mean(category):
            return (
                sum(
                    demand[category, self.START - timedelta(days=n)]
                    for n in range(1, 29)
                )
                / 28
            )

        total_abs_error = sum(
            abs(row.actual_units - row.forecast_units) for row in forecasts
        )
        assert total_abs_error <= 0.8 * sum(
            abs(row.actual_units - get_trailing_mean(row.category)) for row in forecasts
        )
