"""A Markov projection of each market's base by status."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from subscriber_mart.functions.columns import sum_if
from subscriber_mart.operators.snapshots import LINE_KEY, build_snapshot_calendar, stage
from subscriber_mart.sources.lake import Lake

OTHER = "OTHER"
GONE = "GONE"
NAMED_STATUSES = ("ACTIVE", "SUSPENDED", "BARRED")
STATES = (*NAMED_STATUSES, OTHER, GONE)


def status_projection(spark: SparkSession, lake_dir: str, days: int = 30) -> DataFrame:
    """Project daily line counts per status for the next ``days`` days, assuming no new lines.

    Transition probabilities are estimated from snapshots exactly one day apart. Day 0 is each
    market's latest snapshot.
    """
    snapshots = Lake(spark, lake_dir).read("subscriber_snapshots")
    transitions = build_snapshot_calendar(snapshots).join(
        _count_transitions(snapshots), ["market", "dt"], "left"
    )

    def count_lines(state: str, condition: Column) -> Column:
        return sum_if("count", (F.col("state") == state) & condition)

    is_observed = F.datediff("next_dt", "dt") == 1
    transition_counts = (
        F.array(
            *(
                count_lines(origin, is_observed & (F.col("next_state") == dest))
                for dest in STATES
            )
        )
        for origin in STATES
    )
    chains = transitions.groupBy("market").agg(
        F.array(*(count_lines(state, F.isnull("next_dt")) for state in STATES)).alias(
            "start"
        ),
        F.array(*transition_counts).alias("moved"),
    )

    projection = F.aggregate(
        F.array_repeat(F.lit(None), days),
        F.array(F.col("start").cast("array<double>")),
        lambda acc, _: F.array_append(
            acc, _apply_transition_matrix(F.element_at(acc, -1), F.col("rates"))
        ),
    )
    by_state = F.map_from_arrays(F.lit(list(STATES)), "expected")
    return (
        chains.withColumn("rates", F.transform("moved", _to_transition_probabilities))
        .select("market", F.posexplode(projection).alias("day_no", "expected"))
        .select(
            "market",
            "day_no",
            F.explode(by_state).alias("status", "expected_subscribers"),
        )
    )


def _count_transitions(snapshots: DataFrame) -> DataFrame:
    """Count the lines in each snapshot by ``state`` and the following day's ``next_state``."""
    state = F.when(F.col("status").isin(*NAMED_STATUSES), F.col("status")).otherwise(
        OTHER
    )
    line_window = Window.partitionBy(*LINE_KEY).orderBy("dt")
    is_present_next_day = F.datediff(F.lead("dt").over(line_window), "dt") == 1
    next_state = F.when(
        is_present_next_day, F.lead("state").over(line_window)
    ).otherwise(GONE)
    return (
        stage(snapshots)
        .withColumn("state", state)
        .withColumn("next_state", next_state)
        .groupBy("market", "dt", "state", "next_state")
        .count()
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _to_transition_probabilities(counts: Column, origin: Column) -> Column:
    """Normalize one state's transition counts. A state with no observations is absorbing."""
    return F.transform(
        counts,
        lambda count, dest: F.coalesce(
            F.try_divide(count, _array_sum(counts)), (dest == origin).cast("double")
        ),
    )


def _apply_transition_matrix(counts: Column, matrix: Column) -> Column:
    """Multiply the vector of line counts per state by the transition matrix."""
    return F.transform(
        counts,
        lambda _, dest: _array_sum(
            F.zip_with(counts, matrix, lambda count, row: count * row[dest])
        ),
    )
