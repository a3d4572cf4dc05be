"""Feed queries against a brute-force pandas version built from the raw archives."""

import datetime as dt
import io
import os
import re
import zipfile

import pandas as pd
import pyarrow.parquet as pq
import pytest

from failwatch import jobs

from compare import assert_same_rows

SPAN = (dt.date(2024, 1, 2), dt.date(2025, 6, 30))


def _parse_date(text):
    if text is None or not re.fullmatch(r"[0-9]{8}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y%m%d").date()
    except ValueError:
        return None


def _number(text, whole):
    if text is None:
        return None
    if whole:
        return int(text) if re.fullmatch(r"[+-]?[0-9]+", text) else None
    try:
        return float(text)
    except ValueError:
        return None


@pytest.fixture(scope="module")
def feed_rows(sf001):
    rows = []
    table = pq.read_table(os.path.join(sf001, "feed_archives.parquet"), columns=["content"]).to_pydict()
    for content in table["content"]:
        with zipfile.ZipFile(io.BytesIO(content)) as zf:
            for name in zf.namelist():
                lines = zf.read(name).decode("latin-1").split("\n")
                for i, line in enumerate(lines):
                    line = line[:-1] if line.endswith("\r") else line
                    if i == 0 or line == "":
                        continue
                    f = (line.split("|") + [None] * 6)[:6]
                    d = _parse_date(f[0])
                    if d is not None:
                        rows.append((d, f[1], f[2], _number(f[3], True), f[4], _number(f[5], False)))
    return pd.DataFrame(rows, columns=["settlement_date", "cusip", "ticker", "quantity_failed", "description",
                                       "price_usd"]).astype({"quantity_failed": "Int64"})


@pytest.fixture(scope="module")
def calendar(sf001):
    hol = set(pq.read_table(os.path.join(sf001, "market_holidays.parquet")).to_pandas()["holiday_date"])
    days = [SPAN[0] + dt.timedelta(days=i) for i in range((SPAN[1] - SPAN[0]).days + 1)]
    return [d for d in days if d.weekday() < 5 and d not in hol]


def _records(df):
    return [tuple(None if pd.isna(v) else v for v in r) for r in df.itertuples(index=False)]


def test_ingest_and_stream_match_brute_force(spark, sf001, feed_rows):
    want = _records(feed_rows)
    assert_same_rows([tuple(r) for r in jobs.ingest_regulator_feed(spark, sf001).collect()], want)
    assert_same_rows([tuple(r) for r in jobs.stream_feed_ingest(spark, sf001).collect()], want)


def test_daily_value_and_missing_days(spark, sf001, feed_rows, calendar):
    g = feed_rows.copy()
    g["priced"] = g["quantity_failed"].notna() & g["price_usd"].notna()
    g["value"] = g["quantity_failed"].astype("float64") * g["price_usd"]
    want = []
    for d, x in g.groupby("settlement_date"):
        want.append((d, len(x), x["cusip"].dropna().nunique(), int(x["quantity_failed"].dropna().sum()),
                     float(x.loc[x["priced"], "value"].sum()) if x["priced"].any() else None, int(x["priced"].sum())))
    assert_same_rows([tuple(r) for r in jobs.feed_daily_value(spark, sf001).collect()], want)
    seen = set(feed_rows["settlement_date"])
    assert_same_rows([tuple(r) for r in jobs.feed_missing_trading_days(spark, sf001).collect()],
                     [(d,) for d in calendar if d not in seen])


def test_feed_threshold_runs(spark, sf001, feed_rows, calendar):
    rows = feed_rows.dropna(subset=["ticker", "quantity_failed"]).drop_duplicates()
    index = {d: i for i, d in enumerate(calendar)}
    rows = rows[rows["settlement_date"].isin(index)]
    totals = rows.groupby(["ticker", "settlement_date"])["quantity_failed"].sum()
    want = []
    for ticker, per_day in totals.groupby(level=0):
        qual = {d: int(v) for (_, d), v in per_day.items() if v >= 10000}
        for d, v in qual.items():
            run, i = 0, index[d]
            while i >= 0 and calendar[i] in qual:
                run, i = run + 1, i - 1
            if run >= 5:
                want.append((ticker, d, v, run))
    assert_same_rows([tuple(r) for r in jobs.feed_threshold_securities(spark, sf001).collect()], want)


def test_reconciliation(spark, sf001, feed_rows):
    raw = pq.read_table(os.path.join(sf001, "fail_records.parquet")).to_pandas()
    lag = raw["settlement_lag_days"]
    clean = raw[(raw["quantity_failed"] > 0) & (raw["price_usd"] > 0) & (lag >= 1) & (lag <= 10)
                & raw["ticker"].notna()]
    latest = (clean.sort_values("received_at").groupby(["settlement_date", "ticker", "counterparty_id"], dropna=False)
              .tail(1))
    internal = latest.groupby(["settlement_date", "ticker"])["quantity_failed"].sum()
    feed = (feed_rows.dropna(subset=["ticker", "quantity_failed"]).drop_duplicates()
            .groupby(["settlement_date", "ticker"])["quantity_failed"].sum())
    want = []
    for key in set(internal.index) | set(feed.index):
        i = int(internal[key]) if key in internal.index else None
        f = int(feed[key]) if key in feed.index else None
        status = ("internal_only" if f is None else "feed_only" if i is None
                  else "internal_exceeds_feed" if i > f else "consistent")
        want.append((key[0], key[1], i, f, status))
    assert_same_rows([tuple(r) for r in jobs.feed_vs_internal_reconciliation(spark, sf001).collect()], want)
