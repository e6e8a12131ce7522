"""Models trained on the data lake: churn risk, offer recommendation, segmentation, status projection."""

from subscriber_mart.models.churn import churn_model, churn_risk
from subscriber_mart.models.projection import status_projection
from subscriber_mart.models.recommender import offer_recommender
from subscriber_mart.models.segments import recharge_segments

__all__ = [
    "churn_model",
    "churn_risk",
    "offer_recommender",
    "recharge_segments",
    "status_projection",
]
