"""Find tickers that an article's text names but its tags lack."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickertone.functions.text import clean_symbol_array
from tickertone.operators.feed import current_articles

# Symbols searched for in one pass over the texts; a search for more takes several.
SYMBOLS_PER_PASS = 500_000

FOUND = "array<struct<ticker: string, mentions: bigint>>"


def joins(char: str) -> bool:
    """Whether a character is a letter or digit of any script, which continues a symbol beside it."""
    return char.isalpha() or char.isdecimal()


def stands_alone(text: str, start: int, end: int) -> bool:
    """Whether text[start:end] is no part of a longer symbol: 'QV' is one in '(QV)' and 'QV.', not in 'QVX' or 'QV.B'."""
    before, after = text[max(0, start - 2) : start], text[end : end + 2]
    return not (
        joins(before[-1:]) or (before[-1:] == "." and joins(before[:-1])) or joins(after[:1]) or (after[:1] == "." and joins(after[1:]))
    )


def named_symbols(texts: DataFrame, symbols: list[str]) -> DataFrame:
    """Add ``found``: how often each of ``symbols`` stands in ``text``, in exactly its case.

    One automaton of all symbols reads each text once.
    """
    shared = texts.sparkSession.sparkContext.broadcast(symbols)
    column = pa.list_(pa.struct([("ticker", pa.string()), ("mentions", pa.int64())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import ahocorasick

        automaton = ahocorasick.Automaton()
        for symbol in shared.value:
            automaton.add_word(symbol, symbol)
        automaton.make_automaton()
        for batch in batches:
            found = []
            for text in batch["text"].to_pylist():
                counts: dict[str, int] = {}
                for last, symbol in automaton.iter(text or "") if shared.value else ():
                    if stands_alone(text, last + 1 - len(symbol), last + 1):
                        counts[symbol] = counts.get(symbol, 0) + 1
                found.append([{"ticker": symbol, "mentions": n} for symbol, n in counts.items()])
            yield batch.drop_columns(["text"]).append_column("found", pa.array(found, column))

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.drop("text").schema), f"found {FOUND}"])
    return texts.mapInArrow(search, schema)


def untagged_mentions(feed: DataFrame, symbols: DataFrame) -> DataFrame:
    """Watchlist symbols named in an article's title or description that its tickers lack.

    ``symbols`` has the cleaned symbols in ``ticker``.  Deliveries are searched
    where they lie; only what was found moves on to settle which delivery
    counts.  Columns: article_id, ticker, mentions.
    """
    distinct = symbols.select("ticker").distinct()
    passes = max(1, -(-distinct.count() // SYMBOLS_PER_PASS))
    text = F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("description", F.lit("")))
    texts = feed.select("article_id", "received_ts", clean_symbol_array(F.col("tickers")).alias("tags"), text.alias("text"))
    results = []
    for number in range(passes):
        part = distinct.where(F.pmod(F.xxhash64("ticker"), F.lit(passes)) == number).collect()
        current = current_articles(named_symbols(texts, sorted(row["ticker"] for row in part)), ("tags", "found"))
        named = current.select("article_id", "tags", F.inline("found"))
        results.append(named.where(~F.array_contains("tags", F.col("ticker"))).select("article_id", "ticker", "mentions"))
    found = results[0]
    for more in results[1:]:
        found = found.unionByName(more)
    return found
