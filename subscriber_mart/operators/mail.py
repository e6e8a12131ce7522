"""Events reported by the mail provider."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from subscriber_mart.functions.columns import all_not_null
from subscriber_mart.functions.days import before, in_lookback_window
from subscriber_mart.functions.text import normalize_code
from subscriber_mart.operators.joins import as_of_join

SENT = "SENT"
OPEN = "OPEN"
CLICK = "CLICK"
BOUNCE = "BOUNCE"
UNSUBSCRIBE = "UNSUBSCRIBE"


def filter_mail_events(events: DataFrame, *kinds: str) -> DataFrame:
    """Return events with a non-null subscriber ID whose normalized kind is in ``kinds``."""
    cleaned = events.filter(all_not_null("subscriber_id")).withColumn(
        "kind", normalize_code("kind")
    )
    return cleaned.filter(F.col("kind").isin(*kinds))


def summarize_engagement(events: DataFrame, as_of: date) -> DataFrame:
    """Aggregate opens, clicks, bounces and the latest one before ``as_of`` by line and campaign."""
    recipient_key = ["market", "subscriber_id", "campaign_id"]
    kind = F.col("kind")
    return (
        filter_mail_events(events.filter(before("ts", as_of)), OPEN, CLICK, BOUNCE)
        .select(*recipient_key, "event_id", "kind", "ts")
        .distinct()
        .groupBy(*recipient_key)
        .agg(
            F.count_if(kind == OPEN).alias("open_count"),
            F.count_if(kind == CLICK).alias("click_count"),
            F.count_if(kind == BOUNCE).alias("bounce_count"),
            F.max("ts").alias("last_event_at"),
            F.max_by("kind", F.struct("ts", "event_id")).alias("last_kind"),
        )
    )


def build_suppression_list(
    events: DataFrame, as_of: date, max_weekly_sends: int
) -> DataFrame:
    """Return the subscribers to suppress on ``as_of``, each with the highest-priority ``reason``.

    An address is treated as bouncing until a later open or click shows it is deliverable again.
    """
    kind, ts = F.col("kind"), F.col("ts")
    is_recent_send = (kind == SENT) & in_lookback_window("ts", as_of, 7)
    subscribers = (
        filter_mail_events(
            events.filter(before("ts", as_of)), SENT, OPEN, CLICK, BOUNCE, UNSUBSCRIBE
        )
        .groupBy("subscriber_id")
        .agg(
            F.bool_or(kind == UNSUBSCRIBE).alias("unsubscribed"),
            F.max(F.when(kind == BOUNCE, ts)).alias("bounced_at"),
            F.max(F.when(kind.isin(OPEN, CLICK), ts)).alias("engaged_at"),
            F.count_distinct(F.when(is_recent_send, F.col("event_id"))).alias(
                "sends_7d"
            ),
        )
    )
    engaged_after_bounce = (F.col("engaged_at") > F.col("bounced_at")).eqNullSafe(True)
    reason = (
        F.when(F.col("unsubscribed"), "UNSUBSCRIBED")
        .when(all_not_null("bounced_at") & ~engaged_after_bounce, "BOUNCING")
        .when(F.col("sends_7d") >= max_weekly_sends, "MAILED_ENOUGH")
    )
    return subscribers.select(
        "subscriber_id", reason.alias("reason"), "sends_7d"
    ).filter(all_not_null("reason"))


def compute_funnel_steps(events: DataFrame) -> DataFrame:
    """Compute the ``opened``, ``clicked`` and ``bounced`` funnel flags for each recipient.

    Opens count from the first send onward, and clicks from the first such open. Mail scanners can
    generate unbounded opens, so that open is found with an as-of join, which splits such bursts.
    """
    recipient_key = ["market", "campaign_id", "subscriber_id"]
    events = events.filter(all_not_null("campaign_id"))
    sent_ts, click_ts, bounce_ts = (
        F.when(F.col("kind") == kind, F.col("ts")) for kind in (SENT, CLICK, BOUNCE)
    )
    recipients = (
        filter_mail_events(events, SENT, CLICK, BOUNCE)
        .groupBy(*recipient_key)
        .agg(
            F.min(sent_ts).alias("sent_at"),
            F.max(click_ts).alias("last_click"),
            F.max(bounce_ts).alias("last_bounce"),
        )
        .filter(all_not_null("sent_at"))
    )
    opens = filter_mail_events(events, OPEN).select(*recipient_key, "ts").distinct()
    opens = opens.withColumn("opened_at", F.col("ts"))
    return as_of_join(
        recipients, opens, recipient_key, "sent_at", "ts", forward=True
    ).select(
        *recipient_key,
        all_not_null("opened_at").alias("opened"),
        (F.col("last_click") >= F.col("opened_at")).eqNullSafe(True).alias("clicked"),
        (F.col("last_bounce") >= F.col("sent_at")).eqNullSafe(True).alias("bounced"),
    )
