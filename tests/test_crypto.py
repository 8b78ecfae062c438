"""Coin market jobs compared with their reference SQL on the sf0.01 and odd tables."""

import pytest

from table_checks import AT, AT_SQL, assert_same_rows, data_dir
from feedlake.plans import crypto, crypto_sql

SETS = ["sf0.01", "odd"]

CASES = [
    (crypto.top_k_by_market_cap, crypto_sql.TOP_K_BY_MARKET_CAP_SQL),
    (crypto.coin_daily_ohlc, crypto_sql.COIN_DAILY_OHLC_SQL),
    (crypto.coin_volatility_7d, crypto_sql.COIN_VOLATILITY_7D_SQL),
    (crypto.market_dominance, crypto_sql.MARKET_DOMINANCE_SQL),
    (crypto.coin_rank_changes, crypto_sql.COIN_RANK_CHANGES_SQL),
    (crypto.coin_return_correlation, crypto_sql.COIN_RETURN_CORRELATION_SQL),
    (crypto.coin_price_spikes, crypto_sql.COIN_PRICE_SPIKES_SQL),
    (crypto.coin_market_cap_consistency, crypto_sql.COIN_MARKET_CAP_CONSISTENCY_SQL),
    (crypto.stale_quotes, crypto_sql.STALE_QUOTES_SQL),
    (crypto.coin_latest_snapshot, crypto_sql.COIN_LATEST_SNAPSHOT_SQL),
    (crypto.coin_symbol_history, crypto_sql.COIN_SYMBOL_HISTORY_SQL),
    (crypto.coin_hourly_asof, crypto_sql.COIN_HOURLY_ASOF_SQL),
]


@pytest.mark.parametrize("tables", SETS)
def test_clean_crypto(spark, tables):
    src = data_dir(tables)
    out = crypto.clean_crypto_job(spark, src, at=AT)
    assert_same_rows(out, crypto_sql.CLEAN_CRYPTO_SQL.replace("{at}", AT_SQL), src)


@pytest.mark.parametrize("tables", SETS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_crypto_job_matches_sql(spark, tables, job, sql):
    src = data_dir(tables)
    assert_same_rows(job(spark, src), sql.replace("{at}", AT_SQL), src)
