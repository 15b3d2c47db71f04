"""Tests for loading, repairing and upserting tables in an embedded database.

The URLs and credentials are fake and are never used to open a connection.
"""

import logging
from dataclasses import replace

import pytest

from tallyhouse import errors
from tallyhouse.sinks.database import Database, Table
from tallyhouse.sources.tables import REVISIONS

JDBC_URL = "jdbc:postgresql://db.example/health"


class TestConnections:

    @pytest.mark.parametrize(
        "settings",
        [
            {"url": f"{JDBC_URL}?sslmode=disable"},
            {"url": JDBC_URL, "properties": {"sslmode": "prefer"}},
            {"url": "jdbc:derby://db.example/health"},
        ],
    )
    def test_rejects_unencrypted_remote_connections(self, settings):
        with pytest.raises(errors.ConfigurationError):
            Database(**settings)

    def test_repr_omits_secrets(self):
        assert "made-up" not in repr(
            Database(f"{JDBC_URL}?password=made-up", "loader", "made-up")
        )
