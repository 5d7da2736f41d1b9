"""Link strings within an edit distance of two, exactly and without pairwise comparisons.

Each string is split at two positions, dropping at most one character at each. Two strings can be split into the same
three segments if and only if they are within two edits. The splits can always be placed where their common prefix
ends and their common suffix begins, so a string only needs splitting at the few branch points where it diverges
from another string.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, lit

from chargelake.operators.joins import broadcast_if_small
from chargelake.operators.placement import repartition_across_cores


def build_edit_distance_edges(texts: DataFrame) -> DataFrame:
    """Build an edge list of similar strings from a one-column DataFrame of distinct strings.

    Two strings are connected if and only if a chain of strings leads from one to the other with at most two
    insertions, deletions or substitutions per step. Not every matching pair gets a direct edge: strings with the
    same segments, of which there are at most (alphabet size + 1)^2, are all linked to the smallest of them.
    """
    segments = (
        repartition_across_cores(_find_branch_points(texts.toDF("text")), "text")
        .withColumn("head", explode("heads"))
        .withColumn("first_gap", explode(lit([0, 1])))
        .withColumn("second_gap", explode(lit([0, 1])))
        .withColumn("rest", expr("length(text) - head - first_gap - second_gap"))
        .withColumn("tail", expr("explode(array_append(tails, rest))"))
        .filter("tail BETWEEN 0 AND rest")
        .selectExpr(
            "text",
            "left(text, head) AS front",
            "substring(text, head + first_gap + 1, rest - tail) AS middle",
            "right(text, tail) AS back",
        )
    )
    min_text = F.min("text").over(Window.partitionBy("middle", "back", "front"))
    return segments.select("text", min_text.alias("other")).filter("text != other")


def _find_branch_points(texts: DataFrame) -> DataFrame:
    """Return the prefix (``heads``) and suffix (``tails``) lengths at which each string diverges from another."""
    prefixes = (
        repartition_across_cores(texts, "text")
        .selectExpr(
            "text", "stack(2, false, text, true, reverse(text)) AS (backwards, letters)"
        )
        .withColumn("place", expr("explode(sequence(0, length(text)))"))
        .selectExpr(
            "text",
            "backwards",
            "place",
            "xxhash64(backwards, left(letters, place)) AS stem",
            "xxhash64(substring(letters, place + 1, 1)) AS next_letter",
        )
    )
    branch_flags = prefixes.groupBy("stem").agg(
        (F.min("next_letter") < F.max("next_letter")).alias("forks")
    )
    return (
        prefixes.join(broadcast_if_small(branch_flags.filter("forks")), "stem", "semi")
        .groupBy("text")
        .agg(
            expr("collect_list(place) FILTER (WHERE NOT backwards) AS heads"),
            expr("collect_list(place) FILTER (WHERE backwards) AS tails"),
        )
    )
