"""Find peer hospitals by the similarity of their procedure code sets."""

from pyspark.sql import DataFrame, SparkSession

from chargelake.operators.overlap import find_nearest_by_overlap
from chargelake.plans.stage.editions import current_rows
from chargelake.sources.tables import read_input

NUM_PEERS = 5


def find_nearest_peers(stage: DataFrame, num_peers: int = NUM_PEERS) -> DataFrame:
    """Return each hospital's top ``num_peers`` peers, ranked by exact Jaccard similarity of current codes."""
    hospital_codes = (
        current_rows(stage)
        .filter("cpt_code IS NOT NULL")
        .select("hospital_key", "cpt_code")
    )
    return find_nearest_by_overlap(hospital_codes, num_peers).toDF(
        "hospital_key", "peer_rank", "peer_key", "n_shared", "similarity"
    )


def hospital_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each hospital's five most similar peers by procedure code overlap."""
    return find_nearest_peers(read_input(spark, data_dir, "stage_charges"))
