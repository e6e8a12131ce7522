"""Structured Streaming jobs that keep warehouse tables current as data arrives."""

from subscriber_mart.streaming.deliveries import (
    ingest_on_arrival,
    stream_feedback_history,
)
from subscriber_mart.streaming.freshness import stream_freshness
from subscriber_mart.streaming.prepaid import (
    stream_event_totals,
    stream_low_balance_episodes,
    stream_recharges,
)
from subscriber_mart.streaming.subscribers import (
    stream_latest_scores,
    stream_status_history,
)

__all__ = [
    "ingest_on_arrival",
    "stream_event_totals",
    "stream_feedback_history",
    "stream_freshness",
    "stream_latest_scores",
    "stream_low_balance_episodes",
    "stream_recharges",
    "stream_status_history",
]
