from bisect import bisect_left, bisect_right

import pytest

from chargelake.functions.duckdb_sql import price
from chargelake.plans.prices import (
    duckdb_sql,
    effective,
    history,
    market,
    payers,
    sketches,
)
from chargelake.schemas import DOLLAR, STAGE_LOADS
from chargelake.sources.tables import read_input
from tests.support import (
    assert_matches_sql,
    assert_rows,
    data_files,
    for_each_statement,
    make_df,
    run_sql,
    make_stage_row,
)


@for_each_statement(
    {
        market.code_price_spread: duckdb_sql.PRICE_SPREAD_SQL,
        market.hospital_price_index: duckdb_sql.PRICE_INDEX_SQL,
        market.service_basket_cost: duckdb_sql.BASKET_COSTS_SQL,
        market.cheapest_hospitals: duckdb_sql.CHEAPEST_HOSPITALS_SQL,
        market.regional_price_summary: duckdb_sql.REGIONAL_PRICES_SQL,
        payers.payer_discount_summary: duckdb_sql.PAYER_DISCOUNTS_SQL,
        payers.cash_vs_negotiated: duckdb_sql.CASH_ADVANTAGE_SQL,
        payers.setting_price_gap: duckdb_sql.SETTING_GAPS_SQL,
        payers.payer_rate_matrix: duckdb_sql.RATE_MATRIX_SQL,
        payers.price_cube: duckdb_sql.PRICE_CUBE_SQL,
        effective.effective_rates: duckdb_sql.EFFECTIVE_RATES_SQL,
        history.edition_price_changes: duckdb_sql.LATEST_CHANGES_SQL,
        history.rate_history_versions: duckdb_sql.PRICE_VERSIONS_SQL,
        history.quarterly_price_trend: duckdb_sql.QUARTERLY_LIST_PRICES_SQL,
    }
)
def test_job_matches_reference_sql(spark, odd_dir, job, statement):
    assert_matches_sql(job(spark, odd_dir), odd_dir, statement)


def test_late_edition_splits_version_and_correction_merges_it_back(spark, lake):
    rate_history = history.RateHistory(spark, lake)

    def apply_and_read_versions(*loads: tuple[int, str, float]):
        rows = [
            make_stage_row(load_id, 1, rate, last_updated_on=edition)
            for load_id, edition, rate in loads
        ]
        rate_history.apply(make_df(spark, STAGE_LOADS, rows))
        return rate_history.versions.read().select("valid_from", "valid_to", "price")

    january = "2024-01-01"
    may = "2024-05-01"
    october = "2024-10-01"
    assert_rows(
        apply_and_read_versions((1, january, 5.0), (2, october, 5.0)),
        [(january, None, 5.0)],
    )
    assert_rows(
        apply_and_read_versions((3, may, 6.0)),
        [(january, may, 5.0), (may, october, 6.0), (october, None, 5.0)],
    )
    assert_rows(
        apply_and_read_versions((4, may, 5.0), (3, may, 6.0)), [(january, None, 5.0)]
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, sample_dir):
    _, rates_by_code = run_sql(
        sample_dir,
        f"""SELECT cpt_code, list({DOLLAR} ORDER BY {DOLLAR}) FROM stage_charges
        WHERE cpt_code IS NOT NULL AND {price(DOLLAR)} GROUP BY ALL""",
    )
    estimates = {
        row.cpt_code: row
        for row in sketches.approx_price_quantiles(spark, sample_dir).collect()
    }
    assert {code: row.n_rows for code, row in estimates.items()} == {
        code: len(rates) for code, rates in rates_by_code
    }
    for code, rates in rates_by_code:
        for name, quantile in sketches.QUANTILES.items():
            assert (
                bisect_left(rates, estimates[code][name]) / len(rates)
                <= quantile + 0.01
            )
            assert (
                bisect_right(rates, estimates[code][name]) / len(rates)
                >= quantile - 0.01
            )


class TestServiceSketches:
    @staticmethod
    def assert_close_to_exact_counts(estimates_df, data_dir: str) -> None:
        _, exact_counts = run_sql(
            data_dir,
            """SELECT payer_name, period, count(*), count(DISTINCT [hospital_key, cpt_code, description])
            FROM (SELECT *, unnest([year(loaded_at) || '-Q' || quarter(loaded_at), 'all']) AS period FROM stage_charges)
            GROUP BY ALL""",
        )
        assert {row[:3]: row[3] for row in estimates_df.collect()} == {
            row[:3]: pytest.approx(row[3], rel=0.03) for row in exact_counts
        }

    def test_approx_distinct_counts_are_within_tolerance(self, spark, odd_dir):
        self.assert_close_to_exact_counts(
            sketches.approx_distinct_services(spark, odd_dir), odd_dir
        )

    def test_incremental_update_is_append_only_and_idempotent(
        self, spark, sample_dir, lake
    ):
        stage_df = read_input(spark, sample_dir, "stage_charges")
        sketch_store = sketches.ServiceSketches(spark, lake)
        sketch_store.update(stage_df.filter("load_id % 3 > 0"))
        initial_files = data_files(sketch_store.table.path)
        for _ in range(2):
            sketch_store.update(stage_df)
        assert initial_files < data_files(sketch_store.table.path)
        self.assert_close_to_exact_counts(sketch_store.estimates(), sample_dir)

    def test_rebuilds_sketches_when_existing_load_has_new_rows(
        self, spark, sample_dir, lake
    ):
        stage_df = read_input(spark, sample_dir, "stage_charges")
        sketch_store = sketches.ServiceSketches(spark, lake)
        sketch_store.update(stage_df.filter("line_no < 10"))
        sketch_store.update(stage_df)
        self.assert_close_to_exact_counts(sketch_store.estimates(), sample_dir)
