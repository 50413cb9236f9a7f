"""A slow, independent, single-process statement of the job's rules.

Plain Python over pandas frames (json module, fractions), used only to check
the Spark jobs on small tables.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from fractions import Fraction

import pandas as pd

FALLBACK = ("neutral", 50.0, 0.0, "Analysis failed, using default")
PUB = re.compile(r"\d{4}-\d{2}-\d{2}(T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|\+00:00))?")


def clean(sym):
    if sym is None:
        return None
    s = sym.strip().upper()
    return s or None


def clean_list(arr):
    out = []
    if arr is None:
        return out
    for x in arr:
        c = clean(x)
        if c is not None and c not in out:
            out.append(c)
    return out


def parse_pub(s):
    if s is None or not PUB.fullmatch(s):
        return None
    if len(s) == 10:
        s = s + "T00:00:00+00:00"
    s = s.replace("Z", "+00:00")
    try:
        return dt.datetime.fromisoformat(s).astimezone(dt.timezone.utc)
    except ValueError:
        return None


def present(s):
    return s is not None and s != ""


def current(feed: pd.DataFrame) -> pd.DataFrame:
    f = feed.sort_values("received_ts").groupby("article_id", as_index=False).tail(1)
    return f.set_index("article_id", drop=False)


def watchlist(entries: pd.DataFrame, name="default"):
    return sorted({c for c in (clean(t) for t in entries[entries.list_name == name].ticker) if c})


def select_news(feed, tickers, as_of, lookback=7, limit=20):
    day = as_of.astimezone(dt.timezone.utc).date()
    lo = dt.datetime.combine(day - dt.timedelta(days=lookback), dt.time(), dt.timezone.utc)
    hi = dt.datetime.combine(day + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
    rows = []
    for _, a in current(feed).iterrows():
        ts = parse_pub(a.published_utc)
        if ts is None or not (lo <= ts < hi):
            continue
        for t in clean_list(a.tickers):
            if t in tickers:
                rows.append((t, ts, a))
    out = []
    for t in tickers:
        mine = sorted([r for r in rows if r[0] == t], key=lambda r: (-r[1].timestamp(), r[2].article_id))
        for pos, (_, ts, a) in enumerate(mine[:limit], 1):
            if present(a.title) and present(a.description):
                pub = a.publisher
                if pub is not None and hasattr(pub, "asDict"):
                    pub = pub.asDict()
                source = pub.get("name") if isinstance(pub, dict) else None
                out.append(
                    dict(ticker=t, article_id=a.article_id, position=pos, published_utc=a.published_utc,
                         title=a.title, description=a.description,
                         source=source if source is not None else "Unknown")
                )
    return out


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _no_constants(name):
    raise ValueError(name)


def strict_loads(text):
    return json.loads(text, object_pairs_hook=_no_dupes, parse_constant=_no_constants)


def is_number(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def verdict(response, text):
    """(status, sentiment, score, confidence, reason) of one stored reply; ``text`` is its text without fences."""
    try:
        env = strict_loads(response) if response is not None else None
    except ValueError:
        env = None
    ok = (
        isinstance(env, dict)
        and is_number(env.get("code"))
        and env.get("code") == 200
        and isinstance(env.get("data"), dict)
        and isinstance(env["data"].get("outputs"), list)
        and len(env["data"]["outputs"]) > 0
        and env["data"]["outputs"][0] is not None
    )
    if not ok:
        return ("call_failed",) + FALLBACK
    try:
        v = strict_loads(text.strip())
    except ValueError:
        return ("bad_json",) + FALLBACK
    if not isinstance(v, dict):
        return ("bad_json",) + FALLBACK
    for k in ("score", "confidence"):
        if k in v and not is_number(v[k]):
            return ("bad_field",) + FALLBACK
    s = v.get("sentiment") if isinstance(v.get("sentiment"), str) else None
    r = v.get("reason") if isinstance(v.get("reason"), str) else None
    return ("ok", s, float(v.get("score", 50)), float(v.get("confidence", 50)), r)


def chosen(replies: pd.DataFrame) -> dict:
    r = replies.sort_values(["requested_ts", "reply_id"]).groupby(["ticker", "article_id"]).tail(1)
    return {(x.ticker, x.article_id): verdict(x.response, x.verdict_text) for x in r.itertuples()}


def py_round(x, n):
    return round(x, n)


def aggregate(verdicts):
    """verdicts: list of (status, sentiment, score, confidence)."""
    num = sum(Fraction(s) * Fraction(c if c > 0 else 50) for _, _, s, c in verdicts)
    den = sum(Fraction(c if c > 0 else 50) for _, _, s, c in verdicts)
    raw = float(num / den)
    conf = float(sum(Fraction(c) for _, _, _, c in verdicts) / len(verdicts))
    lab = "bullish" if raw >= 60 else "bearish" if raw <= 40 else "neutral"
    return raw, lab, conf


def analyze_watchlist(feed, replies, entries, as_of, lookback=7, limit=20, name="default"):
    tickers = watchlist(entries, name)
    sel = select_news(feed, set(tickers), as_of, lookback, limit)
    ch = chosen(replies)
    rows = []
    for t in tickers:
        mine = [a for a in sel if a["ticker"] == t]
        if not mine:
            rows.append(dict(ticker=t, score=50.0, sentiment="neutral", news_count=0, avg_confidence=0.0,
                             bullish=0, bearish=0, neutral=0))
            continue
        vs = [ch.get((t, a["article_id"]), ("call_failed",) + FALLBACK) for a in mine]
        raw, lab, conf = aggregate([(v[0], v[1], v[2], v[3]) for v in vs])
        labels = [v[1] for v in vs]
        rows.append(dict(ticker=t, score=py_round(raw, 2), sentiment=lab, news_count=len(mine),
                         avg_confidence=py_round(conf, 2), bullish=labels.count("bullish"),
                         bearish=labels.count("bearish"), neutral=labels.count("neutral")))
    rows.sort(key=lambda r: (-r["score"], r["ticker"]))
    for i, r in enumerate(rows, 1):
        r["rank"] = i
    return rows


def analyze_tickers(feed, replies, tickers, as_of, lookback=7, limit=20, with_empty=True):
    sel = select_news(feed, set(tickers), as_of, lookback, limit)
    ch = chosen(replies)
    rows = []
    for t in sorted(tickers):
        mine = [a for a in sel if a["ticker"] == t]
        if not mine:
            if with_empty:
                rows.append(dict(ticker=t, score=50.0, sentiment="neutral", news_count=0, avg_confidence=0.0,
                                 bullish=0, bearish=0, neutral=0))
            continue
        vs = [ch.get((t, a["article_id"]), ("call_failed",) + FALLBACK) for a in mine]
        raw, lab, conf = aggregate([(v[0], v[1], v[2], v[3]) for v in vs])
        labels = [v[1] for v in vs]
        rows.append(dict(ticker=t, score=py_round(raw, 2), sentiment=lab, news_count=len(mine),
                         avg_confidence=py_round(conf, 2), bullish=labels.count("bullish"),
                         bearish=labels.count("bearish"), neutral=labels.count("neutral")))
    return rows


def requested_runs(feed, replies, runs, entries):
    out = []
    for run in runs.itertuples():
        lookback = 7 if pd.isna(run.lookback_days) or run.lookback_days == 0 else int(run.lookback_days)
        limit = 20 if pd.isna(run.news_limit) or run.news_limit == 0 else int(run.news_limit)
        if lookback < 0 or limit < 0:
            continue
        raw = run.tickers
        if raw is not None and len(raw) > 0:
            tickers = clean_list(list(raw))
        else:
            name = run.list_name if run.list_name is not None else "default"
            tickers = watchlist(entries, name)
        as_of = run.as_of.to_pydatetime()
        rows = analyze_tickers(feed, replies, tickers, as_of, lookback, limit)
        rows.sort(key=lambda r: (-r["score"], r["ticker"]))
        for i, r in enumerate(rows, 1):
            r["rank"] = i
            r["run_id"] = run.run_id
        out.extend(rows)
    return out


def feed_tickers(feed):
    return sorted({t for arr in current(feed).tickers for t in clean_list(arr)})


def daily_scores(feed, replies, first, last, lookback=7, limit=20):
    tickers = feed_tickers(feed)
    out = []
    day = first
    while day <= last:
        as_of = dt.datetime.combine(day, dt.time(12), dt.timezone.utc)
        for r in analyze_tickers(feed, replies, tickers, as_of, lookback, limit, with_empty=False):
            out.append((r["ticker"], day, r["score"], r["sentiment"], r["news_count"], r["avg_confidence"]))
        day += dt.timedelta(days=1)
    return out


def page_outcome(http_status, body):
    if http_status is None or pd.isna(http_status):
        return "timeout", None
    if http_status != 200:
        return "http_error", None
    try:
        page = strict_loads(body) if body is not None else None
    except ValueError:
        page = None
    if not isinstance(page, dict):
        return "bad_body", None
    results = page.get("results")
    n = len(results) if isinstance(results, list) else 0
    if n == 0:
        return "no_results", n
    if page.get("status") != "OK":
        return "error_status", n
    return "ok", n


DEFAULT_TEMPLATE = (
    "Ticker: {ticker}\nTitle: {title}\nSummary: {description}\nPublished: {published_date}\n"
    "Reply with one JSON object: sentiment (bullish, neutral or bearish), score 0-100, confidence 0-100, "
    "reason under 30 words."
)


def prompt_length(ticker, title, description, published_utc):
    values = {"ticker": ticker or "Unknown", "title": title or "", "description": description or "",
              "published_date": published_utc or ""}
    parts = re.split(r"(\{ticker\}|\{title\}|\{description\}|\{published_date\})", DEFAULT_TEMPLATE)
    return sum(len(values[p[1:-1]]) if p[1:-1] in values and p.startswith("{") else len(p) for p in parts)
