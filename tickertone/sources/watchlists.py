"""Watchlists: named lists of ticker symbols, cleaned of case, spaces and repeats."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.text import clean_symbol
from tickertone.params import DEFAULT_LIST

GIVEN = "given"


def watchlist(entries: DataFrame, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Distinct cleaned symbols of one named list (exact name match).

    Columns: ticker.
    """
    return (
        entries.where(F.col("list_name") == F.lit(list_name))
        .select(clean_symbol(F.col("ticker")).alias("ticker"))
        .where(F.col("ticker").isNotNull())
        .distinct()
    )


def run_tickers(entries: DataFrame, list_name: str = DEFAULT_LIST, tickers: Sequence[str] | None = None) -> DataFrame:
    """The cleaned symbols of a run: ``tickers`` if any are given, else those of the named list."""
    if not tickers:
        return watchlist(entries, list_name)
    given = entries.sparkSession.createDataFrame([(GIVEN, ticker) for ticker in tickers], "list_name string, ticker string")
    return watchlist(given, GIVEN)


def watchlist_folder(list_name: str = DEFAULT_LIST, tickers: Sequence[str] | None = None) -> str:
    """A folder name of its own for every watchlist, named or given as ``tickers``."""
    if not tickers:
        return quote(str(list_name), safe="")
    symbols = sorted({ticker.strip().upper() for ticker in tickers if ticker})
    return "tickers=" + hashlib.sha256(",".join(symbols).encode()).hexdigest()[:16]


def normalize_watchlists(entries: DataFrame) -> DataFrame:
    """Every list at once: one row per list and cleaned symbol.

    Columns: list_name, ticker, first_added_ts (earliest entry), entries (count).
    """
    return (
        entries.select("list_name", clean_symbol(F.col("ticker")).alias("ticker"), "added_ts")
        .where(F.col("ticker").isNotNull())
        .groupBy("list_name", "ticker")
        .agg(F.min("added_ts").alias("first_added_ts"), F.count(F.lit(1)).alias("entries"))
    )
