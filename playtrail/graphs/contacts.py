"""Invite recommendations based on mutual contacts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, count, desc, lit, struct, xxhash64

from playtrail.marts.interactions import filter_visitor_interactions
from playtrail.marts.warehouse import Warehouse
from playtrail.operators.firsts import top_ranked
from playtrail.operators.joins import skew_join
from playtrail.storage.scratch import materialize, materialize_result

MAX_SUGGESTIONS = 5


def invite_suggestions(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Suggest up to five non-contacts for each user to invite, ranked by mutual contacts (minimum two).

    Two users are contacts if either has visited the other's social session. Ties are broken by lowest id.
    """
    visits = filter_visitor_interactions(
        Warehouse(spark, data_dir, warehouse_dir).visits()
    )
    visits = visits.filter("user_id != '' AND session_creator != ''")
    contacts = visits.selectExpr(
        "stack(2, user_id, session_creator, session_creator, user_id) AS (user, contact)"
    )
    return materialize_result(
        spark, lambda: suggest_invites(materialize(contacts.distinct()))
    )


def suggest_invites(contacts: DataFrame) -> DataFrame:
    """Build the :func:`invite_suggestions` result from a symmetric (``user``, ``contact``) edge list.

    Pairing all visitors of a viral session would be quadratic. However, two users with two mutual contacts always
    share one that is neither user's ``hub`` (highest-degree contact). Candidate pairs are therefore generated
    without hub edges, and the hubs are looked up afterwards.
    """
    # A node of degree 1 can neither connect two users nor have two mutual contacts.
    degrees = (
        contacts.groupBy("contact").agg(count("*").alias("degree")).filter("degree > 1")
    )
    edges = materialize(skew_join(contacts, degrees, ["contact"]))
    contact_set_hashes = [bit_xor(xxhash64(lit(seed), "contact")) for seed in range(2)]
    users = materialize(
        edges.groupBy("user")
        .agg(
            F.max(struct("degree", "contact"))["contact"].alias("hub"),
            array(*contact_set_hashes).alias("circle"),
            count("*").alias("size"),
        )
        .filter("size > 1")
    )

    def get_non_hub_edges(nodes: DataFrame) -> DataFrame:
        return materialize(
            skew_join(edges, nodes, ["user"])
            .filter("contact != hub")
            .select("contact", "user", "hub")
        )

    # Users with identical contact sets always tie, so only the lowest few ids can ever be suggested.
    eligible_edges = get_non_hub_edges(
        top_ranked(users, ["circle"], ["user"], MAX_SUGGESTIONS + 1)
    )
    paths = skew_join(
        get_non_hub_edges(users),
        eligible_edges.toDF("contact", "other", "other_hub"),
        ["contact"],
    )
    pairs = base_pairs = materialize(
        paths.filter("user != other")
        .groupBy("user", "hub", "other", "other_hub")
        .count()
    )
    lookups = {
        "known": ["user", "other"],
        "shares_hub": ["other", "hub"],
        "shares_other": ["user", "other_hub"],
    }
    for flag_col, join_keys in lookups.items():
        contact_flags = edges.select("user", "contact", lit(1)).toDF(
            *join_keys, flag_col
        )
        pairs = skew_join(
            pairs, contact_flags, join_keys, "left", measured_on=base_pairs
        )
    candidates = pairs.filter("known IS NULL").selectExpr(
        "user AS user_id",
        "other AS suggested_user_id",
        "count + nvl(shares_hub, 0) + IF(hub = other_hub, 0, nvl(shares_other, 0)) AS mutual_contacts",
    )
    order_by = [desc("mutual_contacts"), "suggested_user_id"]
    suggestions = top_ranked(
        candidates.filter("mutual_contacts > 1"), ["user_id"], order_by, MAX_SUGGESTIONS
    )
    return suggestions.withColumnRenamed("rank", "suggestion_rank")
