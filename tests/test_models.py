import math
from statistics import median

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from chargelake.functions.duckdb_sql import price
from chargelake.plans.models import (
    code_suggestions,
    duckdb_sql,
    negotiated_rates,
    price_effects,
    segments,
)
from chargelake.schemas import DOLLAR, GROSS, STAGE_LOADS
from tests.support import (
    add_input,
    assert_matches_sql,
    assert_rows,
    make_df,
    run_sql,
    make_stage_row,
    values,
)


def test_price_effects_match_reference_sql(spark, odd_dir):
    assert_matches_sql(
        price_effects.hospital_price_effects(spark, odd_dir),
        odd_dir,
        duckdb_sql.PRICE_EFFECTS_SQL,
    )


class TestRateModel:
    def test_beats_flat_discount_baseline_on_holdout_set(self, spark, sample_dir):
        _, rows = run_sql(
            sample_dir,
            f"""SELECT DISTINCT load_id, line_no, sha256(hospital_key || '|' || cpt_code) < '3' AS held_out,
                {GROSS}, if({price(DOLLAR)}, {DOLLAR}, NULL)
            FROM stage_charges WHERE cpt_code IS NOT NULL AND {price(GROSS)}""",
        )
        predictions = {
            row[:3]: row[3]
            for row in negotiated_rates.negotiated_rate_model(
                spark, sample_dir
            ).collect()
        }
        assert predictions.keys() == {row[:3] for row in rows if row[2] or not row[4]}
        assert all(0 < dollar < math.inf for dollar in predictions.values())

        baseline_ratio = median(
            label / gross
            for *_, held_out, gross, label in rows
            if label and not held_out
        )
        eval_rows = [
            (predictions[row[:3]], row[3] * baseline_ratio, row[4])
            for row in rows
            if row[2] and row[4]
        ]
        model_error = median(
            abs(math.log(prediction / label)) for prediction, _, label in eval_rows
        )
        assert model_error <= 0.8 * median(
            abs(math.log(baseline / label)) for _, baseline, label in eval_rows
        )

    def test_holdout_labels_do_not_leak_and_saved_model_scores_new_hospitals(
        self, spark, data, lake
    ):
        codes = (
            spark.range(40)
            .selectExpr("string(id)", "sha2('North|' || id, 256) < '3'")
            .collect()
        )
        rows = [
            make_stage_row(
                1,
                int(code),
                9000.0 if held_out else 50.0,
                cpt_code=code,
                **{GROSS: 100.0},
            )
            for code, held_out in codes
        ]
        predictions = negotiated_rates.negotiated_rate_model(
            spark, add_input(data, "stage_charges", rows), lake
        )
        expected = [(True, 50.0) for _, held_out in codes if held_out]
        assert_rows(predictions.select("held_out", "predicted_dollar"), expected)

        model = negotiated_rates.RateModel.load(
            spark, f"{lake}/models/negotiated_rates"
        )
        new_df = make_df(
            spark,
            STAGE_LOADS,
            [
                make_stage_row(
                    2, 1, hospital_key="New", payer_name=None, **{GROSS: 30.0}
                )
            ],
        )
        assert_rows(model.predict(new_df).select("predicted_dollar"), [(15.0,)])

    def test_load_raises_without_saved_model(self, spark, lake):
        with pytest.raises(FileNotFoundError):
            negotiated_rates.RateModel.load(spark, lake)


def test_suggests_codes_for_holdout_hospital_descriptions(spark, sample_dir, lake):
    _, services = run_sql(
        sample_dir,
        """SELECT DISTINCT hospital_key, description, cpt_code, sha256(hospital_key) < '4' FROM stage_charges
        WHERE trim(description, ' ') <> ''""",
    )
    train_codes = {code for _, _, code, held_out in services if code and not held_out}
    suggestions = {
        row[:2]: row[2]
        for row in code_suggestions.cpt_code_suggest(spark, sample_dir, lake).collect()
    }
    assert suggestions.keys() == {
        (key, text) for key, text, _, held_out in services if held_out
    }
    assert set(suggestions.values()) <= train_codes
    hits = [
        suggestions[key, text] == code
        for key, text, code, held_out in services
        if held_out and code in train_codes
    ]
    assert sum(hits) >= 0.8 * len(hits)

    (_, text), code = next(iter(suggestions.items()))
    new_df = make_df(spark, "description STRING", [(text.swapcase(),), ("?",)])
    model = spark.read.parquet(f"{lake}/models/code_suggestions")
    predictions = dict(code_suggestions.suggest_codes(new_df, model).collect())
    assert predictions[text.swapcase()] == code
    assert predictions["?"] in train_codes


class TestSegments:
    def test_inertia_is_no_worse_than_list_price_quartiles(self, spark, odd_dir):
        segments_df = segments.hospital_price_segments(spark, odd_dir)
        assert_matches_sql(
            segments_df,
            odd_dir,
            duckdb_sql.PRICING_FEATURES_SQL,
            open_columns=["segment"],
        )

        rows = np.array(
            segments_df.orderBy("gross_level", "hospital_key")
            .drop("hospital_key")
            .collect()
        )
        points = (rows[:, :2] - rows[:, :2].mean(axis=0)) / rows[:, :2].std(axis=0)
        labels = rows[:, 2]

        def inertia(clusters) -> float:
            return sum(
                ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
            )

        assert set(labels) <= {0, 1, 2, 3}
        assert inertia(points[labels == label] for label in set(labels)) <= inertia(
            np.array_split(points, 4)
        )

    def test_identical_points_share_a_segment(self, spark):
        features = spark.range(6).select(
            col("id").cast("string").alias("hospital_key"),
            *(lit(1.0).alias(name) for name in segments.FEATURES),
        )
        assert len(set(values(segments.segment_hospitals(features), "segment"))) == 1
