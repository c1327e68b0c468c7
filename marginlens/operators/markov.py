"""Attribution by removal effect in a first-order Markov chain (Anderl et al., 2016).

A user's visits form journeys, each ending at a conversion or at the user's last visit.
Spark counts the transitions across all journeys; the resulting chain has one state per channel.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from marginlens.functions.numbers import coalesce_zero, safe_divide, total
from marginlens.operators import matrices, ranking
from marginlens.operators.attribution import to_timeline_events
from marginlens.operators.facts import drop_null_channels
from marginlens.operators.timeline import NO_SKEW, SkewProfile, Timeline
from marginlens.sources import scratch


def count_transitions(
    outcomes: DataFrame, skew_profile: SkewProfile = NO_SKEW
) -> DataFrame:
    """Count visits and conversions per `source` to `channel` transition.

    `source` is the previous channel, or null at the start of a journey.
    """
    is_conversion = (coalesce_zero("order_count") > 0).alias("converts")
    visits = to_timeline_events(drop_null_channels(outcomes), "session_ts").select(
        "user_id", "at", "line_no", struct("channel", is_conversion).alias("visit")
    )
    source = when(~col("previous_visit.converts"), col("previous_visit.channel"))
    return (
        Timeline(skew_profile, tie_breaks=["line_no"])
        .with_previous(visits, "visit")
        .groupBy(source.alias("source"), col("visit.channel").alias("channel"))
        .agg(
            count("*").alias("visits"), count_if("visit.converts").alias("conversions")
        )
    )


def compute_removal_effects(
    transitions: DataFrame, max_block_size: int = matrices.BLOCK_SIZE
) -> DataFrame:
    """Compute each channel's removal effect and attribute conversions in proportion to it.

    The removal effect is the share of conversions lost without the channel: the journeys that
    reach it and would convert from there. The chain's fundamental matrix gives both probabilities
    for all channels at once.
    """
    transitions = scratch.stage(transitions)
    totals = transitions.groupBy("channel").agg(
        F.sum("visits").alias("touch_count"), F.sum("conversions").alias("conversions")
    )
    states = scratch.stage(
        ranking.with_group_row_number(totals, [], ["channel"], "state")
    )
    num_channels, total_conversions = states.agg(
        count("*"), total("conversions")
    ).first()

    source_states = states.selectExpr(
        "channel AS source", "state AS origin", "touch_count"
    )
    state_transitions = transitions.join(source_states, "source").join(
        states.select("channel", "state"), "channel"
    )
    transition_probs = state_transitions.select(
        "origin", "state", safe_divide("visits", "touch_count")
    ).union(
        states.select(
            "state", lit(matrices.GOAL_STATE), safe_divide("conversions", "touch_count")
        )
    )
    transition_probs = transition_probs.toDF("source", "target", "chance")
    expected_visits = matrices.compute_expected_visits(
        transition_probs, num_channels + 1, max_block_size
    )
    journeys_reaching = safe_divide("touch_count", "to_itself")
    lost_conversions = scratch.checkpoint(
        states.join(expected_visits, "state").withColumn(
            "lost", journeys_reaching * col("to_goal")
        )
    )
    total_lost = lit(lost_conversions.agg(total("lost")).first()[0])
    return lost_conversions.select(
        "channel",
        "touch_count",
        safe_divide("lost", lit(total_conversions)).alias("removal_effect"),
        (safe_divide("lost", total_lost) * total_conversions).alias(
            "credited_conversions"
        ),
    )
