"""Daily marketing tables for a telecom's fixed, postpaid and prepaid subscribers, on Spark."""

__version__ = "0.1.0"
