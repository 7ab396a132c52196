"""Fetch-status classes for pages, as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def status_class(declared: Column, fetched_at: Column, http_status: Column) -> Column:
    """``ok``, ``redirect``, ``client_error``, ``server_error``, ``other``, ``not_fetched`` or
    ``undeclared`` (no page row at all)."""
    return (
        F.when(~declared, "undeclared")
        .when(fetched_at.isNull(), "not_fetched")
        .when(http_status.between(200, 299), "ok")
        .when(http_status.between(300, 399), "redirect")
        .when(http_status.between(400, 499), "client_error")
        .when(http_status.between(500, 599), "server_error")
        .otherwise("other")
    )
