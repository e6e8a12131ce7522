"""JDBC tests using Spark's bundled embedded Derby database, which needs no server."""

import pytest

from subscriber_mart.reports import market_freshness
from subscriber_mart.sources.database import Database
from tests.support import rows, values


def test_connection_options_are_read_from_session_and_hidden_in_repr(spark):
    session = spark.newSession()
    # Dummy password for this test only.
    session.conf.set("spark.subscriberMart.jdbc.password", "open-sesame")
    database = Database.from_session(session, "jdbc:example")
    assert database.options == {"password": "open-sesame"}
    assert "sesame" not in repr(database)
