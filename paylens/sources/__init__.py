"""Readers and writers for the payment feed, the users tables and extracts."""

from paylens.sources.tables import (
    InputTables,
    load_tables,
    read_payments,
    read_user_updates,
    read_users,
)

__all__ = [
    "InputTables",
    "load_tables",
    "read_payments",
    "read_user_updates",
    "read_users",
]
