"""Contract references billed together through multi-contract keys.

A usage key ``SFDC#1+SFDC#2`` links both references; chains of such keys form
groups. Groups are connected components, found by iterative min-label
propagation over the (key, reference) memberships: each round every key takes
the smallest label of its references, every reference the smallest label of
its keys, and then the label of the reference that this label names, so that
labels cross a chain in ever longer jumps. Rounds stop when no label changes;
each round's labels are written to the shared checkpoint folder, so a long chain
does not grow the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterline.plans.storage import scratch_path, write_and_read


def contract_memberships(keys: DataFrame) -> DataFrame:
    """(key, contract_ref) for the non-empty ``+`` parts of each distinct key."""
    parts = F.filter(F.split(F.col("key"), r"\+"), lambda p: p != "")
    return (keys.filter(F.col("key").isNotNull()).distinct()
            .select("key", F.explode(parts).alias("contract_ref")).distinct())


def linked_contract_groups(keys: DataFrame) -> DataFrame:
    """One row per reference: contract_ref, group_ref (smallest in its group), group_size."""
    base = scratch_path(keys.sparkSession, "contract-groups")
    member = write_and_read(contract_memberships(keys), f"{base}/members")
    labels = write_and_read(member.select("contract_ref").distinct().withColumn("label", F.col("contract_ref")),
                            f"{base}/labels-0")
    changed, round_no = True, 0
    while changed:
        round_no += 1
        key_label = member.join(labels, "contract_ref").groupBy("key").agg(F.min("label").alias("key_label"))
        lowest = write_and_read(member.join(key_label, "key").groupBy("contract_ref")
                                .agg(F.min("key_label").alias("label")), f"{base}/lowest-{round_no}")
        named = lowest.select(F.col("contract_ref").alias("label"), F.col("label").alias("further"))
        new_labels = write_and_read(lowest.join(named, "label").select("contract_ref", F.col("further").alias("label")),
                                    f"{base}/labels-{round_no}")
        changed = not (new_labels.join(labels.withColumnRenamed("label", "old"), "contract_ref")
                       .filter(F.col("label") != F.col("old")).isEmpty())
        labels = new_labels
    sizes = labels.groupBy("label").agg(F.count("*").alias("group_size"))
    return labels.join(sizes, "label").select("contract_ref", F.col("label").alias("group_ref"), "group_size")
