import math
import random
import statistics
from collections import Counter
from itertools import combinations, count, pairwise, product

import pytest
from pyspark.sql.functions import col, desc, spark_partition_id
from pyspark.sql.types import StructType

from chargelake.operators import placement
from chargelake.operators.columns import (
    SchemaMismatchError,
    conform_to_schema,
    require_schema,
)
from chargelake.operators.components import connected_components
from chargelake.operators.dedup import (
    drop_sparse_duplicates,
    first_per_key,
    last_per_key,
    last_per_step,
    top_n_per_key,
)
from chargelake.operators.edit_distance import build_edit_distance_edges
from chargelake.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    build_pruning_filter,
)
from chargelake.operators.medians import compute_group_medians
from chargelake.operators.merge import find_new_rows, get_upsert_changes, upserted
from chargelake.operators.numbering import assign_sequential_ids
from chargelake.operators.overlap import find_nearest_by_overlap
from chargelake.operators.partial_totals import (
    combined_mean,
    combined_stddev,
    compute_partial_aggregates,
)
from chargelake.operators.placement import (
    count_rows_by_key,
    repartition_by_key,
    deduplicate_and_repartition,
)
from chargelake.operators.reshape import unpivot_groups
from chargelake.operators.similar_text import find_best_matches
from tests.support import (
    assert_rows,
    find_connected_components,
    get_executed_plan,
    make_df,
    session_setting,
    trigram_similarity,
    values,
)


def add_typos(text: str, n_edits: int, alphabet: str, rng: random.Random) -> str:
    for _ in range(n_edits):
        position = rng.randrange(len(text) + 1)
        text = (
            text[:position]
            + rng.choice(["", *alphabet])
            + text[position + rng.randrange(2) :]
        )
    return text


def edit_distance(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


class TestColumns:
    def test_conform_renames_fills_and_casts(self, spark):
        df = make_df(spark, "`rate|a.b|[X]` STRING, extra INT", [("1.5", 7)])
        schema = StructType.fromDDL("absent STRING, rate DOUBLE, method STRING")
        conformed_df = conform_to_schema(
            df, schema, {"rate": "rate|a.b|[X]"}, {"method": "NA"}
        )
        assert_rows(conformed_df, [(None, 1.5, "NA")])

    def test_require_schema_reports_all_mismatches(self, spark):
        with pytest.raises(
            SchemaMismatchError,
            match="c is missing; b is unexpected; a is int, not string",
        ):
            require_schema(
                make_df(spark, "a INT, b INT", []),
                StructType.fromDDL("a STRING, c INT"),
            )

    @pytest.mark.parametrize("keep_rows", [False, True])
    def test_unpivot_skips_all_null_groups(self, spark, keep_rows):
        df = make_df(
            spark,
            "id INT, `a.x` STRING, `b.x` STRING",
            [(1, "", "2"), (2, None, "3"), (3, None, None)],
        )
        unpivoted_df = unpivot_groups(
            df, "group", {"a": {"x": "a.x"}, "b": {"x": "b.x"}}, keep_rows
        )
        assert_rows(
            unpivoted_df,
            [
                (1, "a", ""),
                (1, "b", "2"),
                (2, "b", "3"),
                *[(3, None, None)] * keep_rows,
            ],
        )


class TestChoosingRows:
    @pytest.fixture
    def rows(self, spark):
        records = [
            ("a", 2, "x"),
            ("a", None, "y"),
            ("a", 3, None),
            (None, 1, "p"),
            (None, 1, "q"),
        ]
        return make_df(spark, "key STRING, step INT, note STRING", records).repartition(
            3
        )

    def test_null_keys_are_grouped_and_nulls_sort_first(self, rows):
        assert_rows(
            first_per_key(rows, ["key"], ["step", "note"]),
            [("a", None, "y"), (None, 1, "p")],
        )
        assert_rows(
            last_per_key(rows, ["key"], ["step", "note"]),
            [("a", 3, None), (None, 1, "q")],
        )

    def test_keeps_last_row_per_step(self, rows):
        deduplicated_df = last_per_step(
            rows.filter("step IS NOT NULL"), ["key"], "step", ["note"]
        )
        assert_rows(deduplicated_df, [("a", 2, "x"), ("a", 3, None), (None, 1, "q")])

    def test_top_n_applies_partial_limit_before_shuffle(self, rows):
        top_df = top_n_per_key(rows, ["key"], [desc("step"), "note"], 1, "place")
        assert_rows(top_df, [("a", 3, None, 1), (None, 1, "p", 1)])
        assert "row_number(), 1, Partial" in get_executed_plan(top_df)


class TestJoinsAndMerges:
    @pytest.fixture
    def stored(self, spark):
        return make_df(
            spark, "id BIGINT, key STRING, version INT", [(1, "a", 2), (2, None, 1)]
        )

    @pytest.fixture
    def incoming(self, spark):
        return make_df(
            spark, "key STRING, version INT", [("a", 1), (None, 5), ("b", 1)]
        )

    def test_find_new_rows_is_null_safe(self, stored, incoming):
        assert_rows(find_new_rows(stored, incoming, ["key"]), [("b", 1)])
        assert_rows(
            find_new_rows(stored, incoming.union(incoming).select("key"), ["key"]),
            [("b",)],
        )

    def test_upsert_keeps_ids_and_newer_stored_rows(self, stored, incoming):
        assert_rows(
            upserted(stored.drop("id"), incoming, ["key"], ["version"]),
            [("a", 2), (None, 5), ("b", 1)],
        )
        changes_df = get_upsert_changes(
            stored, incoming, ["key"], ["version"], "id"
        ).select("id", "key", "version")
        assert_rows(changes_df, [(2, None, 5), (None, "b", 1)])

    def test_small_table_is_broadcast(self, spark, stored, incoming):
        with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
            assert "BroadcastHashJoin" in get_executed_plan(
                join_null_safe(incoming, broadcast_if_small(stored), ["key"])
            )

    @pytest.mark.usefixtures("nothing_fits_broadcast")
    def test_large_table_uses_shuffle_join(self, stored, incoming):
        joined_df = join_null_safe(incoming, broadcast_if_small(stored), ["key"])
        assert "Broadcast" not in get_executed_plan(joined_df)
        assert values(joined_df, "id") == [1, 2]

    def test_pruning_filter_keeps_all_rows_when_max_values_is_exceeded(
        self, spark, stored
    ):
        assert values(
            spark.range(4).filter(build_pruning_filter(stored, "id")), "id"
        ) == [1, 2]
        assert (
            spark.range(4)
            .filter(build_pruning_filter(stored, "id", max_values=1))
            .count()
            == 4
        )


class TestNumbering:
    def test_ids_follow_sort_order_across_partitions(self, spark):
        keys = [None, *(f"{i:04}" for i in range(1000))]
        df = make_df(spark, "key STRING", zip(random.Random(1).sample(keys, len(keys))))
        with session_setting(
            spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
        ):
            numbered = assign_sequential_ids(df, "id", ["key"], after=40)
        assert numbered.n_rows == len(keys)
        assert numbered.rows.select(spark_partition_id()).distinct().count() > 1
        assert_rows(numbered.rows, enumerate(keys, 41))

    def test_ids_are_contiguous_with_empty_partitions(self, spark):
        df = spark.range(0, 100, 1, 10).filter("id BETWEEN 25 AND 34 OR id >= 95")
        assert values(assign_sequential_ids(df, "number").rows, "number") == list(
            range(1, 16)
        )
        assert assign_sequential_ids(df.filter("id < 0"), "number").rows.isEmpty()


class TestPlacement:
    @pytest.mark.parametrize(
        "payload", ["id", "0"], ids=["distinct_rows", "exact_copies"]
    )
    def test_only_hot_keys_are_split_across_partitions(self, spark, payload):
        df = spark.range(0, 60_000, 1, 16).selectExpr(
            "if(id % 3 = 0, 'hot', string(id % 100)) AS key", payload
        )
        key_counts = count_rows_by_key(df, "key").sizes
        key_splits = (
            repartition_by_key(df, "key", key_counts)
            .groupBy("key", spark_partition_id())
            .count()
            .collect()
        )
        partitions_per_key = Counter(key for key, _, _ in key_splits)
        assert partitions_per_key.pop("hot") >= min(
            2, spark.sparkContext.defaultParallelism
        )
        assert set(partitions_per_key.values()) == {1}
        assert sum(n_rows for _, _, n_rows in key_splits) == 60_000

    def test_partition_size_stays_bounded_as_wide_table_grows(self, spark):
        columns = (f"id + {i} AS value_{i}" for i in range(19))
        df = spark.range(0, 30_000, 1, 4).selectExpr(
            "if(id % 3 = 0, 'hot', string(id % 100)) AS key", *columns
        )
        key_counts = count_rows_by_key(df, "key").sizes
        # Scale up the row counts to simulate a large table.
        for scale in (300, 3_000):
            repartitioned_df = repartition_by_key(
                df, "key", {key: size * scale for key, size in key_counts.items()}
            )
            partition_sizes = values(
                repartitioned_df.groupBy(spark_partition_id()).count(), "count"
            )
            assert sum(partition_sizes) == 30_000
            assert max(partition_sizes) * scale <= 650_000

    def test_repartition_preserves_rows_without_key_counts(self, spark):
        df = make_df(spark, "key STRING", [("a",), ("b",), (None,)])
        assert values(repartition_by_key(df, "key", {}), "key") == [None, "a", "b"]

    def test_detects_rows_already_clustered_by_key(self, spark):
        df = spark.range(0, 800, 1, 8)
        assert count_rows_by_key(
            df.selectExpr("string(id div 100) AS key"), "key", rows_per_file=100
        ).gathered
        assert not count_rows_by_key(
            df.selectExpr("string(id % 8) AS key"), "key", rows_per_file=100
        ).gathered


class TestRepeats:
    SCHEMA = "key STRING, id INT, amount DOUBLE"
    ROWS = (
        ("a", 1, 1.0),
        ("a", 1, 2.0),
        ("a", 2, math.nan),
        ("b", None, None),
        ("b", None, 1.0),
        (None, 3, 1.0),
    )

    @pytest.mark.parametrize("broadcast", [True, False])
    def test_removes_only_exact_duplicates(self, spark, request, broadcast):
        if not broadcast:
            request.getfixturevalue("nothing_fits_broadcast")
        df = make_df(spark, self.SCHEMA, [*self.ROWS, *self.ROWS[1:], ("c", 4, 1.0)])
        assert_rows(
            drop_sparse_duplicates(df, ["id"], "key"), [*self.ROWS, ("c", 4, 1.0)]
        )
        assert drop_sparse_duplicates(df.limit(0), ["id"], "key").isEmpty()

    def test_deduplicates_without_key_counts(self, spark):
        assert_rows(
            deduplicate_and_repartition(
                make_df(spark, self.SCHEMA, self.ROWS * 2), "key", {}
            ),
            self.ROWS,
        )

    def test_skewed_duplicates_are_removed_before_repartitioning(
        self, spark, monkeypatch
    ):
        original_in_slices = placement._in_slices
        input_counts = []

        def in_slices_spy(input_df, *args):
            input_counts.append(input_df.count())
            return original_in_slices(input_df, *args)

        monkeypatch.setattr(placement, "_in_slices", in_slices_spy)
        df = spark.range(0, 150_000, 1, 4).selectExpr(
            "'hot' AS key", "if(id < 10000, id % 5000, -1) AS n"
        )
        assert values(
            deduplicate_and_repartition(df, "key", {"hot": 150_000}), "n"
        ) == list(range(-1, 5000))
        assert input_counts[0] <= 10_001


@pytest.mark.parametrize(
    "max_sorted_rows", [10_000, 3], ids=["by_sorting", "by_narrowing"]
)
def test_medians_are_exact(spark, max_sorted_rows):
    rng = random.Random(2)
    groups = {
        "skewed": [rng.lognormvariate(5, 3) for _ in range(2000)],
        "odd count": [rng.uniform(-5, 5) for _ in range(301)],
        "ties": [7.0] * 40 + [1.0, 9e9],
        "two halves": [1.0] * 10 + [3.0] * 10,
        "infinite ends": [-math.inf, 1.0, 2.0, 4.0, 8.0, math.inf],
        "single": [5.0],
        None: [1.0, 2.0, 4.0, 8.0],
    }
    rows = [
        (key, value) for key, numbers in groups.items() for value in [*numbers, None]
    ]
    medians_df = compute_group_medians(
        make_df(spark, "key STRING, value DOUBLE", rows),
        ["key"],
        col("value"),
        max_sorted_rows,
    )
    expected = [
        (key, len(numbers), statistics.median_low(numbers), statistics.median(numbers))
        for key, numbers in groups.items()
    ]
    assert_rows(medians_df, expected)


def test_partial_aggregates_combine_without_losing_precision(spark):
    rng = random.Random(3)
    groups = {
        "large and close": [1e6 + rng.random() * 10 for _ in range(200)],
        "constant": [0.1] * 30,
    }
    rows = [
        (key, rng.randrange(7), amount)
        for key, amounts in groups.items()
        for amount in amounts
    ]
    rows += [("constant", 9, None), ("single", 0, 4.0), ("empty", 0, None)]
    partials_df = compute_partial_aggregates(
        make_df(spark, "key STRING, part INT, x DOUBLE", rows),
        ["key", "part"],
        ["x"],
        spreads=["x"],
    )
    expected = [
        (key, statistics.mean(amounts), statistics.stdev(amounts))
        for key, amounts in groups.items()
    ]
    combined_df = partials_df.groupBy("key").agg(
        combined_mean("x"), combined_stddev("x")
    )
    assert_rows(combined_df, [*expected, ("single", 4.0, None), ("empty", None, None)])


@pytest.mark.parametrize(
    "edges_per_contraction", [10_000, 40], ids=["in_one_task", "across_tasks"]
)
def test_connected_components_handles_chain_and_star_graphs(
    spark, edges_per_contraction
):
    nodes = random.Random(4).sample(range(1000), 260)
    chain = nodes[:120]
    star = nodes[120:220]
    pairs = nodes[220:]
    edges = [
        *pairwise(chain),
        *((star[0], node) for node in star),
        *zip(pairs[::2], pairs[1::2], strict=True),
    ]
    result_df = connected_components(
        make_df(spark, "a BIGINT, b BIGINT", edges * 2), edges_per_contraction
    )
    assert_rows(
        result_df,
        [
            pair
            for pair in find_connected_components(nodes, edges).items()
            if pair[0] != pair[1]
        ],
    )
    # A size estimate that grows with each iteration would stall the query planner on longer chains.
    assert (
        result_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < 1_000_000
    )


def test_isolated_pairs_within_edit_distance_get_an_edge(spark):
    words = [
        "".join(letters)
        for length in range(5)
        for letters in product("ab", repeat=length)
    ]
    # A unique prefix isolates each pair from all others, so a transitive path cannot mask a missing edge.
    prefixes = (chr(0x4E00 + i) * 3 for i in count())
    pairs = [
        (prefix + a, prefix + b)
        for prefix, (a, b) in zip(prefixes, combinations(words, 2), strict=False)
    ]
    edges_df = build_edit_distance_edges(
        make_df(spark, "text STRING", [(text,) for pair in pairs for text in pair])
    )
    assert set(map(frozenset, edges_df.collect())) == {
        frozenset(pair) for pair in pairs if edit_distance(*pair) <= 2
    }


def test_edit_distance_components_match_brute_force(spark):
    rng = random.Random(5)
    lengths = (8, 12, 47, 49, 70)
    base_texts = ["".join(rng.choices("abc", k=length)) for length in lengths]
    texts = sorted(
        {
            add_typos(base_text, rng.randrange(5), "abc", rng)
            for base_text in base_texts
            for _ in range(14)
        }
    )
    expected_edges = [
        pair for pair in combinations(texts, 2) if edit_distance(*pair) <= 2
    ]
    edges = build_edit_distance_edges(
        make_df(spark, "text STRING", zip(texts))
    ).collect()
    assert find_connected_components(texts, edges) == find_connected_components(
        texts, expected_edges
    )


@pytest.mark.parametrize("n_nearest", [2, 50], ids=["nearest", "all"])
def test_overlap_counts_are_summed_across_blocks_and_bitmaps(spark, n_nearest):
    rng = random.Random(6)
    item_sets = {f"owner {i}": {0, *rng.sample(range(60), 15)} for i in range(40)}
    item_sets |= {
        "alone": {-1},
        "large": set(range(40_000)),
        "Éven larger": set(range(5, 45_000)),
    }
    expected = []
    for owner, left in item_sets.items():
        overlaps = [
            (other, len(left & right), len(left & right) / len(left | right))
            for other, right in item_sets.items()
        ]
        nearest = sorted(
            (row for row in overlaps if row[0] != owner and row[1]),
            key=lambda row: (-row[2], row[0]),
        )
        expected += [
            (owner, rank, *row) for rank, row in enumerate(nearest[:n_nearest], 1)
        ]
    df = make_df(
        spark,
        "owner STRING, item INT",
        [(owner, item) for owner in item_sets for item in item_sets[owner]] * 2,
    )
    assert_rows(find_nearest_by_overlap(df, n_nearest), expected)


def test_forest_only_search_has_high_recall_on_near_duplicates(spark):
    rng = random.Random(9)
    alphabet = "abcdefghijklmnopqrstuvwxyz "
    base_text = "".join(rng.choices(alphabet, k=45))
    corpus = sorted(
        {add_typos(base_text, rng.randrange(1, 7), alphabet, rng) for _ in range(3_000)}
    )
    queries = sorted(
        {
            add_typos(text, rng.randrange(1, 4), alphabet, rng)
            for text in rng.sample(corpus, 150)
        }
    )
    matches_df = find_best_matches(
        *(make_df(spark, "text STRING", zip(texts)) for texts in (queries, corpus)),
        0.5,
        None,
    )

    best_scores = {
        query: max(trigram_similarity(query, text) for text in corpus)
        for query in queries
    }
    assert sum(
        score >= best_scores[query] - 0.1 for query, _, score in matches_df.collect()
    ) >= 0.97 * len(queries)


def test_best_match_is_exact_with_zero_tolerance(spark):
    rng, alphabet = random.Random(8), "abcdef é"
    base_texts = [
        "".join(rng.choices(alphabet, k=rng.randrange(8, 40))) for _ in range(25)
    ]
    corpus = sorted(
        {
            add_typos(base_text, rng.randrange(4), alphabet, rng)
            for base_text in base_texts * 6
        }
    )
    queries = sorted(
        {
            add_typos(base_text, rng.randrange(5), alphabet, rng)
            for base_text in base_texts * 3
        }
    )
    matches_df = find_best_matches(
        *(
            make_df(spark, "text STRING", zip([*texts, "ab", None]))
            for texts in (queries, corpus)
        ),
        0.5,
    )

    matches = matches_df.collect()
    best_scores = {
        query: max(trigram_similarity(query, text) for text in corpus)
        for query in queries
    }
    assert_rows(
        [(query, score) for query, _, score in matches],
        [pair for pair in best_scores.items() if pair[1] >= 0.5],
    )
    assert all(
        trigram_similarity(query, match) == score for query, match, score in matches
    )
