"""Data quality checks to run on staged prices before loading them into the warehouse.

Rows with the same ``load_id`` and ``line_no`` are duplicates of one source line, so ``distinct`` over any
projection that includes both columns counts each line once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    expr,
    sha2,
    when,
    xxhash64,
)

from chargelake.functions.amounts import is_finite, is_valid_price, is_usable_amount
from chargelake.operators.dedup import drop_sparse_duplicates, top_n_per_key
from chargelake.operators.joins import broadcast_if_small
from chargelake.operators.medians import compute_group_medians
from chargelake.plans.stage.editions import EDITION_KEY, current_rows
from chargelake.runtime import materialize, resolve_output_folder
from chargelake.schemas import (
    ALGORITHM,
    AMOUNTS,
    CASH,
    DOLLAR,
    ESTIMATE,
    GROSS,
    LINE_KEY,
    MAXIMUM,
    MINIMUM,
    PERCENTAGE,
    PLAN_COLUMNS,
    RATE_KEY,
)
from chargelake.sources.tables import read_input
from chargelake.storage.tables import Table, commit_tables

OUTLIER_FACTOR = 10
MIN_LINES_FOR_MEDIAN = 10
AUDIT_SAMPLE_SIZE = 25


def _exceeds(left: str, right: str) -> str:
    """Build a NaN-safe ``left > right`` predicate. NaN is excluded because Spark orders it above every number."""
    return f"({left} > {right} AND NOT isnan({left}))"


# Maps each rule name to a SQL predicate that is true when a line violates it.
PRICE_RULES = {
    "negative_amount": f"least({', '.join(AMOUNTS)}) < 0",
    "min_above_max": _exceeds(MINIMUM, MAXIMUM),
    "outside_range": f"{MINIMUM} <= {MAXIMUM} AND NOT isnan({MAXIMUM})"
    f" AND ({_exceeds(MINIMUM, DOLLAR)} OR {_exceeds(DOLLAR, MAXIMUM)})",
    "cash_above_gross": _exceeds(CASH, GROSS),
    "percentage_above_100": _exceeds(PERCENTAGE, "100"),
    "no_rate": f"{DOLLAR} IS NULL AND {PERCENTAGE} IS NULL AND {ALGORITHM} IS NULL",
    "no_code": "cpt_code IS NULL OR cpt_code = ''",
}


def split_by_rules(stage: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split deduplicated lines into valid and invalid rows. Invalid rows list their violations in ``broken_rules``."""
    has_violation = expr(
        " OR ".join(f"({condition}) IS TRUE" for condition in PRICE_RULES.values())
    )
    violations = array_compact(
        array(*(when(expr(condition), name) for name, condition in PRICE_RULES.items()))
    )
    lines = drop_sparse_duplicates(stage, LINE_KEY, "hospital_key")
    return lines.filter(~has_violation), lines.filter(has_violation).withColumn(
        "broken_rules", violations
    )


def find_outliers(stage: DataFrame, factor: float = OUTLIER_FACTOR) -> DataFrame:
    """Find lines priced more than ``factor`` times above or below the lower median for their code."""
    columns = (*LINE_KEY, "hospital_key", "cpt_code", "payer_name", DOLLAR)
    priced_rows = stage.filter(col("cpt_code").isNotNull() & is_valid_price(DOLLAR))
    lines = materialize(
        priced_rows.select(*LINE_KEY, "cpt_code", DOLLAR).distinct().drop(*LINE_KEY)
    )
    medians = (
        compute_group_medians(lines, ["cpt_code"], col(DOLLAR))
        .filter(col("n_values") >= MIN_LINES_FOR_MEDIAN)
        .selectExpr("cpt_code", "lower_median AS typical_price", "n_values AS n_lines")
    )
    price = col(DOLLAR)
    median_price = col("typical_price")
    direction = when(price > median_price * factor, "high").when(
        price * factor < median_price, "low"
    )
    classified = priced_rows.join(broadcast_if_small(medians), "cpt_code").withColumn(
        "direction", direction
    )
    return (
        classified.filter("direction IS NOT NULL")
        .select(*columns, "typical_price", "n_lines", "direction")
        .distinct()
    )


def find_conflicts(stage: DataFrame) -> DataFrame:
    """Find rates with multiple dollar prices in one edition, flagging conflicts that occur within a single load."""
    keys = (*EDITION_KEY, *RATE_KEY[1:])
    priced_rows = stage.filter(is_finite(col(DOLLAR))).withColumn(
        "rate_hash", xxhash64(*keys)
    )
    # Prefilter by key hash to avoid shuffling string columns for the many rates that have a single price.
    # Hash collisions only add a few false positives, which the exact pass removes.
    candidate_hashes = (
        priced_rows.groupBy("rate_hash")
        .agg((F.min(DOLLAR) < F.max(DOLLAR)).alias("varies"))
        .filter("varies")
    )
    candidates = priced_rows.join(
        broadcast_if_small(candidate_hashes), "rate_hash", "semi"
    ).withColumn("price", col(DOLLAR))
    grouped = candidates.groupingSets(
        [[*keys, "load_id"], [*keys, "price"]], *keys, "load_id", "price"
    )
    price_ranges = grouped.agg(
        F.min(DOLLAR).alias("lowest"), F.max(DOLLAR).alias("highest")
    )
    rates = price_ranges.groupBy(*keys).agg(
        count("price").alias("n_prices"),
        count("load_id").alias("n_loads"),
        F.min("lowest").alias("min_dollar"),
        F.max("highest").alias("max_dollar"),
        bool_or(col("lowest") < col("highest")).alias("within_load"),
    )
    return rates.filter("n_prices > 1")


def score_completeness(stage: DataFrame) -> DataFrame:
    """Compute the shares of each hospital's current lines with a code, a cash price, a dollar rate, or no price."""
    has_price = (
        is_usable_amount(DOLLAR)
        | is_usable_amount(PERCENTAGE)
        | is_usable_amount(ESTIMATE)
    ).eqNullSafe(True)
    indicators = {
        "coded_share": col("cpt_code").isNotNull(),
        "cash_share": is_valid_price(CASH),
        "dollar_share": is_valid_price(DOLLAR),
        "unpriced_share": ~has_price,
    }
    lines = (
        current_rows(stage)
        .withColumns(indicators)
        .select(*LINE_KEY, *EDITION_KEY, "cpt_code", "payer_name", *indicators)
    )
    return (
        lines.distinct()
        .groupBy(*EDITION_KEY)
        .agg(
            count("*").alias("n_lines"),
            count_distinct("cpt_code").alias("n_codes"),
            count_distinct("payer_name").alias("n_payers"),
            *(expr(f"count_if({name}) / count(*) AS {name}") for name in indicators),
        )
    )


def sample_lines(stage: DataFrame, size: int = AUDIT_SAMPLE_SIZE) -> DataFrame:
    """Sample the ``size`` lines with the lowest key hashes per hospital, weighted by the inverse sampling fraction."""
    keys = ["hospital_key", *LINE_KEY]
    lines = stage.select(*keys).distinct()
    sampled_keys = top_n_per_key(
        lines,
        ["hospital_key"],
        [sha2(concat_ws(":", *LINE_KEY), 256)],
        size,
        "sample_rank",
    )
    weights = lines.groupBy("hospital_key").agg(
        expr(f"count(*) / least(count(*), {size}) AS sample_weight")
    )
    sample = stage.join(
        broadcast_if_small(sampled_keys.join(weights, "hospital_key")), keys
    )
    return sample.select(
        "hospital_key",
        "sample_rank",
        *LINE_KEY,
        "cpt_code",
        "description",
        *PLAN_COLUMNS,
        DOLLAR,
        "sample_weight",
    ).distinct()


def rate_rule_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the price rules to stage, write the validated and quarantine tables, and return one row per violation."""
    output_root = resolve_output_folder(spark, output_dir)
    valid_rows, invalid_rows = split_by_rules(
        read_input(spark, data_dir, "stage_charges")
    )
    quarantine = Table(
        spark, f"{output_root}/quarantine/price_rules", invalid_rows.schema
    )
    commit_tables(
        {
            Table(spark, f"{output_root}/stage_validated"): valid_rows,
            quarantine: invalid_rows,
        }
    )
    return quarantine.read().select(
        *LINE_KEY, explode("broken_rules").alias("rule_name"), "hospital_key"
    )


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag negotiated prices more than ten times above or below their code's median as likely data entry errors."""
    return find_outliers(read_input(spark, data_dir, "stage_charges"))


def conflicting_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services with conflicting prices for the same plan within one edition of a hospital's price list."""
    return find_conflicts(read_input(spark, data_dir, "stage_charges"))


def hospital_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the completeness of each hospital's latest price list."""
    return score_completeness(read_input(spark, data_dir, "stage_charges"))


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of lines, stratified by hospital, for manual checks against the published files."""
    return sample_lines(read_input(spark, data_dir, "stage_charges"))
