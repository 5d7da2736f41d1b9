import pytest

from chargelake.plans.quality.reconciliation import reconcile
from chargelake.plans.warehouse import (
    duckdb_sql,
    exports,
    hash_keys,
    managed,
    methodology_star,
    repairs,
    retirement,
    star,
    two_facts,
)
from chargelake.plans.warehouse.keyed_tables import (
    HOSPITALS_PER_SHARD,
    SurrogateKeyTable,
)
from chargelake.schemas import DOLLAR, GROSS, STAGE_LOADS
from chargelake.storage.catalog import Database, database_name
from chargelake.storage.folders import SPARK_ERRORS, Folder
from chargelake.storage.run_log import RunLog
from tests.support import (
    add_stage_rows,
    add_star,
    assert_matches_sql,
    assert_rows,
    corrupt_data_files,
    data_files,
    get_executed_plan,
    for_each_statement,
    make_df,
    line,
    session_setting,
    make_stage_row,
    stopped_at,
    crash_before_rename,
    values,
)

ALL_NULL = dict.fromkeys(
    ("hospital_name", "cpt_code", "description", "setting", "payer_name", "plan_name")
)


@pytest.fixture
def loads(spark):
    return lambda *rows: make_df(spark, STAGE_LOADS, rows)


@for_each_statement(
    {
        star.star_first_load: duckdb_sql.FIRST_FACTS_SQL,
        star.star_incremental_load: duckdb_sql.NEW_FACTS_SQL,
        exports.star_rebuild_source: duckdb_sql.REBUILT_CHARGES_SQL,
        exports.star_flatten_export: duckdb_sql.FLAT_FACTS_SQL,
        exports.code_price_lookup: duckdb_sql.SPOT_CHECK_PRICES_SQL,
        repairs.star_duplicate_repair: duckdb_sql.REPAIRED_FACTS_SQL,
        repairs.hospital_dim_upsert: duckdb_sql.REFRESHED_HOSPITALS_SQL,
        repairs.hospital_dates_repair: duckdb_sql.HOSPITALS_WITH_ISO_DATES_SQL,
        retirement.star_retire_stale_facts: duckdb_sql.FACT_STATUS_SQL,
        two_facts.two_fact_load: duckdb_sql.NEGOTIATED_TERMS_SQL,
        two_facts.two_fact_flatten: duckdb_sql.CHARGES_WITH_TERMS_SQL,
        hash_keys.hash_key_warehouse_load: duckdb_sql.HASHED_NEGOTIATED_CHARGES_SQL,
        hash_keys.hash_long_key_warehouse_load: duckdb_sql.HASHED_CHARGES_SQL,
        managed.managed_tables_upsert: duckdb_sql.LAST_DELIVERED_CHARGES_SQL,
    }
)
def test_job_matches_reference_sql(spark, odd_dir, job, statement):
    assert_matches_sql(job(spark, odd_dir), odd_dir, statement)


@for_each_statement(
    {
        star.star_batch_restart: duckdb_sql.FLAGGED_FACTS_SQL,
        methodology_star.methodology_star_insert: duckdb_sql.FIRST_SEEN_FACTS_SQL,
        methodology_star.methodology_star_upsert: duckdb_sql.CORRECTED_FACTS_SQL,
    }
)
def test_job_matches_reference_sql_and_assigns_contiguous_fact_ids(
    spark, odd_dir, job, statement
):
    facts_df = job(spark, odd_dir)
    assert_matches_sql(facts_df, odd_dir, statement, open_columns=facts_df.columns[:1])
    ids = values(facts_df, facts_df.columns[0])
    assert ids == list(range(1, len(ids) + 1))


class TestStar:
    @pytest.fixture
    def warehouse(self, spark, lake):
        return star.StarWarehouse(spark, lake)

    @pytest.mark.usefixtures("nothing_fits_broadcast")
    def test_incremental_load_inserts_only_new_rows_and_reconciles_with_source(
        self, warehouse, loads, lake
    ):
        initial_df = loads(make_stage_row(1, 1, 5.0), make_stage_row(1, 2, **ALL_NULL))
        new_df = loads(
            make_stage_row(2, 1, 5.0, payer_name="Able"),
            make_stage_row(2, 2, 5.0, setting="Outpatient"),
        )
        combined_df = initial_df.union(new_df)
        existing_facts = warehouse.load(initial_df).collect()
        inserted_facts = warehouse.load(combined_df).collect()
        assert [(fact.charge_id, fact.plan_id) for fact in inserted_facts] == [(3, 3)]
        assert_rows(warehouse.charge.read(), existing_facts + inserted_facts)

        files_before = data_files(lake)
        assert warehouse.load(combined_df).isEmpty()
        assert data_files(lake) == files_before
        assert_rows(
            reconcile(combined_df, warehouse.read()),
            [("North", 2, 0, 0), (None, 1, 0, 0)],
        )

    def test_unreadable_table_is_not_reinitialized(self, warehouse, loads):
        warehouse.plan.insert(loads(make_stage_row(1, 1)).select(*warehouse.plan.keys))
        corrupt_data_files(warehouse.plan.table.path)
        files_before = data_files(warehouse.plan.table.path)
        with pytest.raises(SPARK_ERRORS):
            warehouse.load(loads(make_stage_row(2, 1, payer_name="Able")))
        assert data_files(warehouse.plan.table.path) == files_before

    def test_recovers_from_crash_between_dimension_and_fact_loads(
        self, spark, warehouse, loads, lake
    ):
        stage_df = loads(
            make_stage_row(1, 1, 5.0), make_stage_row(2, 1, 6.0, hospital_key="South")
        )
        log = RunLog(spark, f"{lake}/log")

        def run_load() -> None:
            star.load_hospitals(
                warehouse,
                stage_df,
                ["North", "Silent", "South"],
                log,
                hospitals_per_run=1,
            )

        with stopped_at(
            SurrogateKeyTable,
            "insert",
            lambda target, *_: target is warehouse.charge and target.table.exists(),
        ):
            run_load()
        assert log.counts("star") == {"North": 1}
        procedures_before = warehouse.procedure.read().collect()

        run_load()
        assert log.counts("star") == {"North": 1, "South": 1}
        assert_rows(warehouse.procedure.read(), procedures_before)
        rebuilt_df = exports.rebuild_charges(warehouse.read()).select(
            "charge_id", "hospital_name", DOLLAR
        )
        assert_rows(rebuilt_df, [(1, "North", 5.0), (2, "South", 6.0)])

    @pytest.mark.usefixtures("nothing_fits_broadcast")
    def test_hot_key_triggers_skew_join_without_force_optimize(self, spark, warehouse):
        key_exprs = (
            "if(id % 3 = 0, 'Hot', string(id % 500)) AS payer_name",
            "string(NULL) AS plan_name",
        )
        skewed_df = spark.range(0, 200_000, numPartitions=8).selectExpr(
            *key_exprs, "xxhash64(id) AS price"
        )
        warehouse.plan.insert(skewed_df.drop("price"))
        with (
            session_setting(
                spark, "spark.sql.adaptive.forceOptimizeSkewedJoin", "false"
            ),
            session_setting(
                spark, "spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2"
            ),
            session_setting(
                spark,
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
                "64k",
            ),
            session_setting(
                spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "64k"
            ),
        ):
            assert "skew=true" in get_executed_plan(
                warehouse.plan.with_id(skewed_df).select("plan_id", "price").distinct()
            )

    def test_codes_are_bound_as_parameters(self, spark, odd_dir):
        assert exports.code_price_lookup(spark, odd_dir, ["') OR ('1' = '1"]).isEmpty()
        assert exports.code_price_lookup(spark, odd_dir, []).isEmpty()
        assert set(
            values(exports.code_price_lookup(spark, odd_dir, ["10060"]), "cpt_code")
        ) == {"10060"}


class TestRepairIdempotency:
    def test_duplicate_repair(self, spark, odd_dir, lake):
        first_run_df = repairs.star_duplicate_repair(spark, odd_dir, lake)
        second_run_df = repairs.star_duplicate_repair(spark, odd_dir, lake)
        assert (
            max(values(first_run_df, "n_copies"))
            > max(values(second_run_df, "n_copies"))
            == 1
        )
        assert_rows(
            second_run_df.drop("n_copies"), first_run_df.drop("n_copies").collect()
        )

    @pytest.mark.parametrize(
        "job", [repairs.hospital_dim_upsert, repairs.hospital_dates_repair]
    )
    def test_hospital_repair(self, spark, odd_dir, lake, job):
        first_run_rows = job(spark, odd_dir, lake).drop("action").collect()
        assert_rows(job(spark, odd_dir, lake).drop("action"), first_run_rows)


@pytest.mark.parametrize(
    "repair", [repairs.hospital_dim_upsert, repairs.hospital_dates_repair]
)
def test_incremental_load_preserves_hospital_repairs(spark, odd_dir, lake, repair):
    repaired_rows = repair(spark, odd_dir, lake).drop("action").collect()
    star.star_incremental_load(spark, odd_dir, lake)
    assert set(repaired_rows) <= set(
        star.read_stored_star(spark, lake).hospital.collect()
    )


class TestRetirement:
    STATUSES = [
        (1, "current"),
        (2, "unresolved"),
        (3, "unresolved"),
        (4, "not_delivered"),
        (5, "retired"),
    ]

    @pytest.fixture
    def data_dir(self, data):
        add_stage_rows(
            data,
            [
                line("A", 5.0, setting="Outpatient"),
                line("A", 4.0, last_updated_on="2020-01-01"),
            ],
        )
        facts = [
            (1, 1, 1, 1, 1, 5.0),
            (2, 1, 1, None, 1, 4.0),
            (3, 1, 9, 1, 1, 4.0),
            (4, 2, 1, 1, 1, 4.0),
        ]
        return add_star(
            data,
            charge=[
                (*ids, None, None, price)
                for *ids, price in [*facts, (5, 1, 1, 1, 1, 4.0)]
            ],
            procedure=[(1, 1, "10060", "Drain abscess")],
            hospital=[(1, "A"), (2, None)],
            setting=[(1, "outpatient")],
            plan=[(1, "Acme", "PPO")],
        )

    @pytest.mark.parametrize("move", [0, 2, 3])
    def test_each_fact_is_in_exactly_one_table_after_crash(
        self, spark, data_dir, lake, move
    ):
        warehouse = star.open_working_copy(spark, data_dir, lake)
        assert crash_before_rename(
            move, lambda: retirement.star_retire_stale_facts(spark, data_dir, lake)
        )
        assert values(
            warehouse.archive.read().union(warehouse.charge.read()), "charge_id"
        ) == [1, 2, 3, 4, 5]
        report_df = retirement.star_retire_stale_facts(spark, data_dir, lake)
        assert_rows(report_df.select("charge_id", "status"), self.STATUSES)

    def test_rerun_is_noop_and_retired_ids_are_not_reused(self, spark, data_dir, lake):
        retirement.star_retire_stale_facts(spark, data_dir, lake)
        files_before = data_files(lake)
        retirement.star_retire_stale_facts(spark, data_dir, lake)
        assert data_files(lake) == files_before
        assert values(
            star.star_incremental_load(spark, data_dir, lake), "charge_id"
        ) == [6]


def test_ids_stay_contiguous_if_merge_crashes_before_saving_last_id(spark, lake, loads):
    model = methodology_star.MethodologyStar(spark, lake)
    model.upsert(loads(make_stage_row(1, 1)))
    files_before = data_files(f"{lake}/fact_charge")
    with stopped_at(
        Folder, "move_to", lambda _, target: target.path.endswith("_last_id/2")
    ):
        model.upsert(loads(make_stage_row(2, 1, cpt_code="2")))
    model.upsert(
        loads(make_stage_row(2, 1, cpt_code="2"), make_stage_row(2, 2, cpt_code="3"))
    )
    assert values(model.fact.read(), "fact_id") == [1, 2, 3]
    assert files_before < data_files(f"{lake}/fact_charge")


def test_negotiated_terms_join_only_to_matching_list_price(spark, lake, loads):
    warehouse = two_facts.TwoFactWarehouse(spark, lake)
    initial_df = loads(
        make_stage_row(1, 1, 5.0, **{GROSS: 10.0}), make_stage_row(1, 2, **ALL_NULL)
    )
    new_df = loads(
        make_stage_row(2, 1, 6.0, plan_name="HMO", **{GROSS: 10.0}),
        make_stage_row(2, 2, 7.0, **{GROSS: 20.0}),
    )
    warehouse.load(initial_df)
    warehouse.load(initial_df.union(new_df))
    assert_rows(
        warehouse.flattened().select("charge_id", GROSS, "plan_name", DOLLAR),
        [
            (1, None, None, None),
            (2, 10.0, "PPO", 5.0),
            (2, 10.0, "HMO", 6.0),
            (3, 20.0, "PPO", 7.0),
        ],
    )


def test_correction_preserves_fact_id_and_rewrites_one_partition(spark, lake, loads):
    model = methodology_star.MethodologyStar(spark, lake)
    initial_df = loads(
        *(
            make_stage_row(n, 1, 5.0, hospital_key=f"H{n:02}")
            for n in range(1, HOSPITALS_PER_SHARD + 2)
        )
    )
    model.upsert(initial_df)
    other_partition_files = data_files(f"{lake}/fact_charge/shard_id=1")

    model.upsert(
        loads(
            make_stage_row(90, 2, 7.0, hospital_key="H01"),
            make_stage_row(90, 1, 6.0, hospital_key="H01"),
        )
    )
    assert (
        data_files(f"{lake}/fact_charge/shard_id=1") == other_partition_files != set()
    )
    corrected = model.named_facts().collect()
    assert [
        (fact.fact_id, fact.negotiated_dollar)
        for fact in corrected
        if fact.hospital_name == "H01"
    ] == [(1, 6.0)]

    model.upsert(initial_df)
    assert_rows(model.named_facts(), corrected)


class TestHashKeys:
    def test_any_load_order_yields_same_ids_without_duplicates(
        self, spark, lake, loads
    ):
        north_df = loads(make_stage_row(1, 1, 5.0))
        null_keys_df = loads(make_stage_row(2, 1, **ALL_NULL))
        bulk, incremental = (
            hash_keys.HashKeyWarehouse.in_folder(spark, f"{lake}/{name}")
            for name in "ab"
        )
        bulk.load(north_df.union(null_keys_df))
        incremental.load(null_keys_df)
        incremental.load(north_df.union(null_keys_df))
        for name, table in bulk.tables.items():
            assert_rows(incremental.tables[name].read(), table.read().collect())

    def test_null_ids_are_reported(self, spark, lake):
        warehouse = hash_keys.HashKeyWarehouse.in_catalog(
            Database(spark, database_name("hashed", lake), lake)
        )
        warehouse.tables["plan"].append(
            make_df(spark, warehouse.tables["plan"].schema, [{"plan_id": 1}])
        )
        with pytest.raises(ValueError, match="stored in: plan"):
            warehouse.require_ids()


def test_new_session_updates_hospitals_and_continues_payer_id_sequence(
    spark, lake, loads
):
    previous_warehouse = managed.ManagedWarehouse(
        Database(spark, database_name("earlier", lake), lake)
    )
    previous_warehouse.merge(
        loads(
            make_stage_row(1, 1, 5.0, hospital_location="old"),
            make_stage_row(1, 2, 8.0, plan_name="HMO"),
        )
    )

    warehouse = managed.ManagedWarehouse(
        Database(spark, database_name("later", lake), lake)
    )
    warehouse.merge(
        loads(
            make_stage_row(
                2, 1, 9.0, hospital_location="new", payer_name="Able", cpt_code=None
            ),
            make_stage_row(2, 2, 6.0, last_updated_on="2020-01-01"),
        )
    )
    charges_df = warehouse.current_charges().select(
        "hospital_location", "plan_name", DOLLAR
    )
    assert_rows(charges_df, [("new", "PPO", 6.0), ("new", "HMO", 8.0)])
    assert_rows(warehouse.payer.read(), [(1, "Acme"), (2, "Able")])
