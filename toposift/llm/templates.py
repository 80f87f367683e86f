"""Find similar pairs in a group of texts (`crowd`) from their deviations from a common template.

The *template* is the set of shingles present in most members. A member's *deviation* (`departure`)
is the symmetric difference between its shingles and the template. Two members differ in exactly the
shingles that are in one of their deviations but not both. For the threshold p / q, define a
member's *excess* as (q + p) * deviation size - (q - p) * shingle count. Two members then match if
and only if

    2 * (q + p) * shared deviating shingles >= the sum of their excesses.

A match is therefore guaranteed if that sum is not positive. Otherwise the pair must share deviating
shingles, and the rarest of those suffices as a blocking key. Neither case has false negatives.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from toposift.llm.batches import slice_text_batches
from toposift.llm.documents import semi_join
from toposift.llm.shingles import compute_shingle_sets
from toposift.operators.joins import broadcast_or_shuffle, skew_join
from toposift.sources.scratch import materialize


def _count_shingle_frequencies(df: DataFrame, shingles_col: str) -> DataFrame:
    exploded = df.select("crowd", F.explode(shingles_col).alias("shingle"))
    return exploded.groupBy("crowd", "shingle").agg(F.count("*").alias("holders"))


def compute_template_deviations(
    members: DataFrame, docs: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Add `departure` and `excess` columns to `members`, which must have `crowd` and `doc_id`."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in slice_text_batches(batches):
            shingle_sets = [
                shingles.view(np.int64)
                for shingles in compute_shingle_sets(chunk["text"], shingle_size)
            ]
            yield pa.record_batch({"doc_id": chunk["doc_id"], "shingles": shingle_sets})

    shingled = semi_join(docs, members).mapInArrow(
        shingle_batches, "doc_id bigint, shingles array<bigint>"
    )
    shingled = members.join(materialize(shingled, "shingles"), "doc_id")
    frequencies = skew_join(
        _count_shingle_frequencies(shingled, "shingles"),
        members.groupBy("crowd").count(),
        ["crowd"],
    )
    # A template has fewer than twice as many shingles as the average member.
    majority_shingles = frequencies.filter("2 * holders > count").groupBy("crowd")
    templates = materialize(
        majority_shingles.agg(F.collect_list("shingle").alias("template")), "templates"
    )

    template = F.coalesce("template", F.array().cast("array<bigint>"))
    deviation = F.concat(
        F.array_except("shingles", template), F.array_except(template, "shingles")
    )
    p, q = (F.lit(term).cast("bigint") for term in threshold.as_integer_ratio())
    excess = ((q + p) * F.size("departure") - (q - p) * F.size("shingles")).alias(
        "excess"
    )
    deviations = skew_join(shingled, templates, ["crowd"], "left").withColumn(
        "departure", deviation
    )
    return materialize(
        deviations.select(*members.columns, "departure", excess), "departures"
    )


def build_guaranteed_edges(deviations: DataFrame) -> DataFrame:
    """Return edges that connect all guaranteed matches.

    Any member with such a match also matches its group's hub, the member with the minimum excess.
    """
    hubs = deviations.groupBy("crowd").agg(
        F.min(F.struct("excess", "doc_id")).alias("hub")
    )
    matches = skew_join(deviations, hubs, ["crowd"]).filter("excess + hub.excess <= 0")
    return matches.selectExpr("hub.doc_id AS a", "doc_id AS b").filter("a != b")


def buckets(deviations: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign members to candidate buckets (`node`), one per shared deviating shingle.

    Every matching pair that is not guaranteed shares a bucket. A member is kept in a bucket only if
    it could match another member there with that shingle as their rarest shared one, which limits
    their remaining overlap to its more frequent shingles.
    """
    shared_shingles = materialize(
        _count_shingle_frequencies(deviations, "departure").filter("holders > 1"),
        "shared",
    )
    exploded = deviations.withColumn("shingle", F.explode("departure")).drop(
        "departure"
    )
    frequency_window = Window.partitionBy("crowd", "doc_id").orderBy(
        F.desc("holders"), "shingle"
    )
    max_overlap = F.row_number().over(frequency_window).cast("bigint")
    slack = 2 * sum(threshold.as_integer_ratio()) * max_overlap - F.col("excess")
    entries = skew_join(
        exploded, broadcast_or_shuffle(shared_shingles), ["crowd", "shingle"]
    ).withColumns({"node": F.xxhash64("crowd", "shingle"), "slack": slack})
    entries = materialize(entries.drop("shingle", "holders"), "entries")
    bucket_bounds = entries.groupBy("node").agg(
        F.min("excess").alias("least"), F.max("slack").alias("most")
    )
    candidates = skew_join(entries, bucket_bounds, ["node"]).filter(
        "slack >= least AND excess <= most"
    )
    return candidates.select("node", *deviations.drop("departure", "excess").columns)
