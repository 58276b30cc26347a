"""DuckDB SQL stating what the jobs return, written naively (correlated subqueries, NOT EXISTS, LATERAL)
so that it is independent of the Spark plans. NaN is tested with isfinite(). Each constant reads views named like the stored tables.
"""

ZERO = "'0x0000000000000000000000000000000000000000'"

_FIRST_POOL = """
oriented AS (
  SELECT p.*,
         CASE WHEN p.token1 IN (SELECT asset_address FROM quote_assets) THEN p.token0 ELSE p.token1 END AS subject_token,
         CASE WHEN p.token1 IN (SELECT asset_address FROM quote_assets) THEN p.token1 ELSE p.token0 END AS quote_token
  FROM pools p
  WHERE p.token0 IN (SELECT asset_address FROM quote_assets) OR p.token1 IN (SELECT asset_address FROM quote_assets)
),
first_pool AS (
  SELECT subject_token AS token_address, pool_address, creation_time AS t0,
         CASE WHEN TRIM(pool_deployer) = '' THEN NULL ELSE pool_deployer END AS pool_deployer,
         quote_token, version, fee_tier
  FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY subject_token ORDER BY creation_time ASC NULLS LAST, pool_address) AS rn
        FROM oriented) WHERE rn = 1
)"""

_RESERVES = """
ev AS (
  SELECT pool_address, block_number, block_time, tx_hash, log_index, event_type, sender, recipient,
         CASE WHEN amount0_delta IS NULL OR NOT isfinite(amount0_delta) THEN 0.0 ELSE amount0_delta END AS amount0_delta,
         CASE WHEN amount1_delta IS NULL OR NOT isfinite(amount1_delta) THEN 0.0 ELSE amount1_delta END AS amount1_delta
  FROM (SELECT DISTINCT * FROM pool_events)
),
res AS (
  SELECT ev.*,
    SUM(amount0_delta) OVER (PARTITION BY pool_address ORDER BY block_time, tx_hash) AS token0_reserve,
    SUM(amount1_delta) OVER (PARTITION BY pool_address ORDER BY block_time, tx_hash) AS token1_reserve
  FROM ev
),
reserves AS (
  SELECT res.*,
    LAG(token0_reserve) OVER w AS token0_reserve_before,
    LAG(token1_reserve) OVER w AS token1_reserve_before
  FROM res
  WINDOW w AS (PARTITION BY pool_address ORDER BY block_time, tx_hash, log_index, event_type, amount0_delta, amount1_delta, sender NULLS LAST)
)"""

_LP = f"""
lp_deltas AS (
  SELECT pool_address, to_address AS holder, block_time, block_number, log_index, tx_hash, amount AS delta
  FROM lp_transfers WHERE to_address IS NOT NULL AND to_address <> {ZERO}
  UNION ALL
  SELECT pool_address, from_address, block_time, block_number, log_index, tx_hash, -amount
  FROM lp_transfers WHERE from_address IS NOT NULL AND from_address <> {ZERO}
),
lp_bal AS (
  SELECT *, SUM(delta) OVER (PARTITION BY pool_address, holder ORDER BY block_number, log_index, tx_hash, delta
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS balance
  FROM lp_deltas
)"""

_PEAK = """
peak AS (
  SELECT fp.token_address, fp.pool_address, x.holder, x.peak
  FROM first_pool fp, LATERAL (
    SELECT b.holder, MAX(b.balance) AS peak FROM lp_bal b
    WHERE b.pool_address = fp.pool_address AND b.holder <> fp.pool_address
      AND b.block_time BETWEEN fp.t0 AND fp.t0 + INTERVAL 30 DAY
    GROUP BY b.holder ORDER BY peak DESC, b.holder LIMIT 1) x
  WHERE fp.t0 IS NOT NULL
)"""

_PRIV = """
priv AS (
  SELECT DISTINCT * FROM (
    SELECT token_address, pool_address, t0, pool_deployer AS addr, 'pool_deployer' AS role FROM first_pool
    UNION ALL
    SELECT fp.token_address, fp.pool_address, fp.t0, CASE WHEN TRIM(t.deployer) = '' THEN NULL ELSE t.deployer END, 'token_deployer'
    FROM first_pool fp JOIN tokens t ON t.token_address = fp.token_address
    UNION ALL
    SELECT fp.token_address, fp.pool_address, fp.t0, pk.holder, 'top_lp_holder'
    FROM first_pool fp JOIN peak pk ON pk.token_address = fp.token_address
  ) WHERE addr IS NOT NULL
)"""

_CAND = """
cand AS (
  SELECT fp.token_address, fp.pool_address, fp.t0, r.block_time AS removal_time, r.tx_hash, r.log_index,
         r.sender AS remover, pr.role, r.token1_reserve_before, r.token1_reserve,
         (r.token1_reserve_before - r.token1_reserve) / r.token1_reserve_before AS liquidity_removed_pct
  FROM reserves r
  JOIN first_pool fp ON fp.pool_address = r.pool_address
  JOIN priv pr ON pr.token_address = fp.token_address AND pr.addr = r.sender
  WHERE r.event_type = 'burn' AND TRIM(r.sender) <> ''
    AND r.block_time BETWEEN fp.t0 AND fp.t0 + INTERVAL 30 DAY
    AND r.token1_reserve_before > 0
    AND (r.token1_reserve_before - r.token1_reserve) / r.token1_reserve_before >= 0.80
)"""

_PRICE = """
swaps AS (
  SELECT DISTINCT * FROM pool_events
  WHERE event_type = 'swap' AND amount0_delta IS NOT NULL AND amount1_delta IS NOT NULL
    AND isfinite(amount0_delta) AND isfinite(amount1_delta) AND amount0_delta <> 0 AND amount1_delta <> 0
),
removals AS (SELECT DISTINCT pool_address, tx_hash, removal_time FROM cand),
pre AS (
  SELECT r.pool_address, r.tx_hash, r.removal_time, EXP(AVG(LN(ABS(s.amount1_delta / s.amount0_delta)))) AS p
  FROM removals r JOIN swaps s ON s.pool_address = r.pool_address
   AND s.block_time BETWEEN r.removal_time - INTERVAL 1 HOUR AND r.removal_time
  GROUP BY ALL
),
post AS (
  SELECT r.pool_address, r.tx_hash, r.removal_time, EXP(AVG(LN(ABS(s.amount1_delta / s.amount0_delta)))) AS p
  FROM removals r JOIN swaps s ON s.pool_address = r.pool_address
   AND s.block_time BETWEEN r.removal_time AND r.removal_time + INTERVAL 24 HOUR
  GROUP BY ALL
),
prices AS (
  SELECT r.pool_address, r.tx_hash, r.removal_time, pre.p AS price_before, post.p AS price_after,
    CASE WHEN pre.p IS NULL OR pre.p = 0 THEN NULL WHEN post.p IS NULL THEN 1.0 ELSE 1 - post.p / pre.p END AS price_drop_pct
  FROM removals r
  LEFT JOIN pre USING (pool_address, tx_hash, removal_time)
  LEFT JOIN post USING (pool_address, tx_hash, removal_time)
),
collapsed AS (
  SELECT c.token_address, c.pool_address, c.removal_time, c.tx_hash, c.remover, c.role, c.liquidity_removed_pct, p.price_drop_pct
  FROM cand c JOIN prices p USING (pool_address, tx_hash, removal_time)
  WHERE p.price_before IS NOT NULL AND (p.price_after IS NULL OR p.price_after / p.price_before <= 0.10)
),
kept AS (
  SELECT c.* FROM collapsed c
  WHERE NOT EXISTS (
    SELECT 1 FROM (SELECT DISTINCT * FROM pool_events) m
    JOIN pools pl ON pl.pool_address = m.pool_address
    JOIN priv pr ON pr.addr = m.sender AND pr.token_address = c.token_address
    WHERE m.event_type = 'mint' AND TRIM(m.sender) <> ''
      AND (pl.token0 = c.token_address OR pl.token1 = c.token_address)
      AND m.block_time BETWEEN c.removal_time AND c.removal_time + INTERVAL 30 DAY)
),
first_removal AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY token_address ORDER BY removal_time, tx_hash, role) AS rn FROM kept)
  WHERE rn = 1
),
labels AS (
  SELECT fp.token_address, fp.pool_address, fp.t0, fp.quote_token, fp.version,
         fr.token_address IS NOT NULL AS is_rug, fr.removal_time, fr.tx_hash AS rug_tx_hash, fr.remover AS rug_remover,
         fr.role AS rug_remover_role, fr.liquidity_removed_pct, fr.price_drop_pct
  FROM first_pool fp LEFT JOIN first_removal fr ON fr.token_address = fp.token_address
)"""

_CHAIN = "WITH " + ",".join([_FIRST_POOL, _RESERVES, _LP, _PEAK, _PRIV, _CAND, _PRICE])

FIRST_POOL = "WITH " + _FIRST_POOL + "\nSELECT token_address, pool_address, t0, pool_deployer, quote_token, version, fee_tier FROM first_pool"

ORIENT_PAIRS = "WITH " + _FIRST_POOL + """
SELECT pool_address, token0, token1, version, creation_time, pool_deployer, fee_tier, subject_token, quote_token FROM oriented"""

POOL_RESERVES = "WITH " + _RESERVES + """
SELECT pool_address, block_time, tx_hash, log_index, event_type, sender, amount0_delta, amount1_delta,
       token0_reserve, token1_reserve, token0_reserve_before, token1_reserve_before FROM reserves"""

LP_LEDGER_DELTAS = "WITH " + _LP + "\nSELECT * FROM lp_deltas"

LP_BALANCES = "WITH " + _LP + "\nSELECT * FROM lp_bal"

TOKEN_LEDGER_DELTAS = f"""
WITH tt AS (SELECT DISTINCT * FROM token_transfers)
SELECT token_address, to_address AS holder, block_time, block_number, log_index, tx_hash, amount AS delta
FROM tt WHERE to_address IS NOT NULL AND to_address <> {ZERO}
UNION ALL
SELECT token_address, from_address, block_time, block_number, log_index, tx_hash, -amount
FROM tt WHERE from_address IS NOT NULL AND from_address <> {ZERO}"""

PEAK_LP_HOLDER = "WITH " + ",".join([_FIRST_POOL, _LP, _PEAK]) + "\nSELECT * FROM peak"

PRIVILEGED_SET = "WITH " + ",".join([_FIRST_POOL, _LP, _PEAK, _PRIV]) + "\nSELECT * FROM priv"

REMOVAL_CANDIDATES = "WITH " + ",".join([_FIRST_POOL, _RESERVES, _LP, _PEAK, _PRIV, _CAND]) + "\nSELECT * FROM cand"

REMOVAL_PRICE_DROP = _CHAIN + "\nSELECT * FROM prices"

PRICE_COLLAPSE_REMOVALS = _CHAIN + "\nSELECT * FROM collapsed"

LABELED_REMOVALS = _CHAIN + "\nSELECT * FROM kept"

FIRST_REMOVAL_PER_TOKEN = _CHAIN + "\nSELECT * FROM first_removal"

BUILD_LABELS = _CHAIN + "\nSELECT * FROM labels"

LABEL_SUMMARY = _CHAIN + """
SELECT COUNT(*)::BIGINT AS n_tokens, COALESCE(SUM(is_rug::INT), 0)::BIGINT AS n_positive,
       CASE WHEN COUNT(*) = 0 THEN 0.0 ELSE COALESCE(SUM(is_rug::INT), 0) / COUNT(*) END AS base_rate,
       MEDIAN(CASE WHEN is_rug THEN date_diff('day', t0::DATE, removal_time::DATE) END)::DOUBLE AS median_days
FROM labels"""

BASE_RATE_BY_GROUP = _CHAIN + """
, g AS (SELECT strftime(t0, '%Y-%m') AS period, version, COUNT(*)::BIGINT AS n, SUM(is_rug::INT)::BIGINT AS positives
        FROM labels GROUP BY ALL)
SELECT period, version, n, positives, positives / n AS rate,
  ((positives / n) + 1.96*1.96/(2*n)) / (1 + 1.96*1.96/n)
    - 1.96 * sqrt((positives / n) * (1 - positives / n) / n + 1.96*1.96/(4*n*n)) / (1 + 1.96*1.96/n) AS lo,
  ((positives / n) + 1.96*1.96/(2*n)) / (1 + 1.96*1.96/n)
    + 1.96 * sqrt((positives / n) * (1 - positives / n) / n + 1.96*1.96/(4*n*n)) / (1 + 1.96*1.96/n) AS hi
FROM g"""

TOKEN_BALANCES_AT_T0 = "WITH " + _FIRST_POOL + f""",
tt AS (SELECT DISTINCT * FROM token_transfers),
d AS (
  SELECT token_address, to_address AS holder, block_time, amount AS delta FROM tt WHERE to_address IS NOT NULL AND to_address <> {ZERO}
  UNION ALL
  SELECT token_address, from_address, block_time, -amount FROM tt WHERE from_address IS NOT NULL AND from_address <> {ZERO}
)
SELECT d.token_address, d.holder, SUM(d.delta) AS balance
FROM d JOIN first_pool fp ON fp.token_address = d.token_address
WHERE fp.t0 IS NOT NULL AND d.block_time <= fp.t0
GROUP BY ALL HAVING SUM(d.delta) > 0"""

# Labels over a grid of removal share, price drop and re-add window: each point is the drain rule with those
# three thresholds, written as correlated subqueries over candidates found at the loosest share.
LABEL_THRESHOLD_SWEEP = _CHAIN.replace(">= 0.80\n)", ">= 0.5\n)") + """
, grid AS (
  SELECT * FROM (VALUES (0.5), (0.8), (0.9)) s(removal_share), (VALUES (0.5), (0.75), (0.9)) d(price_drop),
                (VALUES (7), (30), (90)) w(readd_window_days)
)
SELECT *, CASE WHEN n_tokens = 0 THEN 0.0 ELSE n_positive / n_tokens END AS positive_rate,
  removal_share = 0.8 AND price_drop = 0.9 AND readd_window_days = 30 AS is_default
FROM (
SELECT g.removal_share::DOUBLE AS removal_share, g.price_drop::DOUBLE AS price_drop, g.readd_window_days::INT AS readd_window_days,
  (SELECT COUNT(*) FROM first_pool)::BIGINT AS n_tokens,
  (SELECT COUNT(DISTINCT c.token_address) FROM cand c JOIN prices p USING (pool_address, tx_hash, removal_time)
   WHERE c.liquidity_removed_pct >= g.removal_share AND p.price_before IS NOT NULL
     AND (p.price_after IS NULL OR p.price_after / p.price_before <= 1 - g.price_drop)
     AND NOT EXISTS (
       SELECT 1 FROM (SELECT DISTINCT * FROM pool_events) m
       JOIN pools pl ON pl.pool_address = m.pool_address
       JOIN priv pr ON pr.addr = m.sender AND pr.token_address = c.token_address
       WHERE m.event_type = 'mint' AND TRIM(m.sender) <> ''
         AND (pl.token0 = c.token_address OR pl.token1 = c.token_address)
         AND m.block_time BETWEEN c.removal_time AND c.removal_time + g.readd_window_days * INTERVAL 1 DAY)
  )::BIGINT AS n_positive
FROM grid g)"""

TOKEN_UNIVERSE = """
SELECT token0 AS token_address FROM pools UNION SELECT token1 FROM pools"""

_TOK = """
tok AS (SELECT *, CASE WHEN TRIM(deployer) = '' THEN NULL ELSE deployer END AS dep FROM tokens)"""

DEPLOYER_LABEL_HISTORY = _CHAIN + "," + _TOK + """
, rows AS (
  SELECT l.token_address, l.t0, l.is_rug, l.removal_time, t.dep AS deployer
  FROM labels l JOIN tok t USING (token_address) WHERE l.t0 IS NOT NULL AND t.dep IS NOT NULL
),
per AS (
  SELECT deployer, COUNT(*)::BIGINT AS launches, SUM(is_rug::INT)::BIGINT AS drained_launches,
         MIN(t0) AS first_launch, MAX(t0) AS last_launch, MIN(CASE WHEN is_rug THEN removal_time END) AS first_drain_time,
         MEDIAN(CASE WHEN is_rug THEN (epoch_us(removal_time) - epoch_us(t0))::DOUBLE END) / 86400000000.0 AS median_days_to_drain
  FROM rows GROUP BY deployer
)
SELECT deployer, launches, drained_launches, drained_launches / launches AS drain_rate, first_launch, last_launch,
  CASE WHEN launches > 1 THEN (epoch_us(last_launch) - epoch_us(first_launch))::DOUBLE / 86400000000.0 / (launches - 1) END
    AS mean_days_between_launches,
  first_drain_time, median_days_to_drain,
  (SELECT COUNT(*) FROM rows r WHERE r.deployer = per.deployer AND r.t0 > per.first_drain_time)::BIGINT AS launches_after_first_drain
FROM per"""

DEPLOYER_FIRST_SEEN = "WITH " + ",".join([_FIRST_POOL, _TOK]) + """
, seen AS (
  SELECT t.token_address, t.dep AS deployer,
    (SELECT MIN(x.block_time) FROM token_transfers x
      WHERE (x.from_address = t.dep OR x.to_address = t.dep) AND x.block_time < t.deployment_time) AS first_seen
  FROM tok t)
SELECT s.token_address, s.deployer, s.first_seen, date_diff('day', s.first_seen::DATE, fp.t0::DATE)::BIGINT AS wallet_age_days
FROM seen s LEFT JOIN first_pool fp ON fp.token_address = s.token_address"""

PRIOR_DEPLOYMENTS = "WITH " + ",".join([_FIRST_POOL, _TOK]) + """
SELECT fp.token_address,
  (SELECT COUNT(*) FROM tok o WHERE o.dep = t.dep AND o.token_address <> t.token_address AND o.deployment_time < fp.t0)::BIGINT AS n_prior
FROM first_pool fp JOIN tok t ON t.token_address = fp.token_address"""

PRIOR_POSITIVES = _CHAIN + "," + _TOK + """
SELECT fp.token_address,
  (SELECT COUNT(DISTINCT o.token_address) FROM tok o JOIN labels l ON l.token_address = o.token_address
    WHERE o.dep = t.dep AND o.token_address <> t.token_address AND o.deployment_time < fp.t0
      AND l.is_rug AND l.removal_time < fp.t0)::BIGINT AS n_prior_rugs
FROM first_pool fp JOIN tok t ON t.token_address = fp.token_address"""

BYTECODE_CLONES_OF_PRIOR_POSITIVES = _CHAIN + "," + _TOK + """
SELECT fp.token_address,
  (SELECT COUNT(DISTINCT o.token_address) FROM tok o JOIN labels l ON l.token_address = o.token_address
    WHERE o.bytecode_hash = t.bytecode_hash AND o.token_address <> fp.token_address
      AND l.is_rug AND l.removal_time < fp.t0)::BIGINT AS n_clone_rugs
FROM first_pool fp LEFT JOIN tok t ON t.token_address = fp.token_address"""

FIRST_MINT = """
SELECT pool_address, block_time, tx_hash, sender, amount0_delta, amount1_delta FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY pool_address ORDER BY block_number, log_index, block_time, tx_hash,
                                amount1_delta NULLS LAST, amount0_delta NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM pool_events) WHERE event_type = 'mint') WHERE rn = 1"""

_LP_CONC = """
lp_conc AS (
  SELECT fp.token_address,
    (SELECT CASE WHEN SUM(b.balance) = 0 THEN NULL ELSE MAX(b.balance) / SUM(b.balance) END
     FROM lp_bal b WHERE b.pool_address = fp.pool_address AND b.block_time <= fp.t0 + INTERVAL 5 MINUTE) AS lp_holder_concentration_t0
  FROM first_pool fp)"""

LP_CONCENTRATION = "WITH " + ",".join([_FIRST_POOL, _LP, _LP_CONC]) + "\nSELECT * FROM lp_conc"

LP_CONCENTRATION_LATEST = "WITH " + ",".join([_FIRST_POOL, _LP]) + """
, last_bal AS (
  SELECT fp.token_address, b.holder,
         arg_max(b.balance, (b.block_number, b.log_index, b.tx_hash, b.delta)) AS bal
  FROM first_pool fp JOIN lp_bal b ON b.pool_address = fp.pool_address
  WHERE fp.t0 IS NOT NULL AND b.block_time <= fp.t0 + INTERVAL 5 MINUTE
  GROUP BY ALL)
SELECT fp.token_address, MAX(l.bal) / SUM(l.bal) AS lp_concentration_latest
FROM first_pool fp LEFT JOIN last_bal l ON l.token_address = fp.token_address AND l.bal > 0
WHERE fp.t0 IS NOT NULL GROUP BY fp.token_address"""

POOL_LAUNCH_FEATURES = "WITH " + ",".join([_FIRST_POOL, _LP, _LP_CONC]) + """
, fm AS (""" + FIRST_MINT + """)
SELECT fp.token_address, fm.amount1_delta AS initial_liquidity_quote,
  EXTRACT(HOUR FROM fp.t0)::INT AS pool_creation_hour_utc, EXTRACT(DOW FROM fp.t0)::INT AS pool_creation_dow,
  fp.quote_token, fp.version, c.lp_holder_concentration_t0
FROM first_pool fp LEFT JOIN fm ON fm.pool_address = fp.pool_address LEFT JOIN lp_conc c ON c.token_address = fp.token_address"""

HOLDER_CONCENTRATION_AT_T0 = "WITH " + _FIRST_POOL + f""",
tt AS (SELECT DISTINCT * FROM token_transfers),
d AS (
  SELECT token_address, to_address AS holder, block_time, amount AS delta FROM tt WHERE to_address IS NOT NULL AND to_address <> {ZERO}
  UNION ALL
  SELECT token_address, from_address, block_time, -amount FROM tt WHERE from_address IS NOT NULL AND from_address <> {ZERO}
),
bal AS (
  SELECT d.token_address, d.holder, SUM(d.delta) AS balance
  FROM d JOIN first_pool fp ON fp.token_address = d.token_address
  WHERE fp.t0 IS NOT NULL AND d.block_time <= fp.t0 GROUP BY ALL HAVING SUM(d.delta) > 0
),
h AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY token_address ORDER BY balance DESC, holder) AS rk FROM bal
  WHERE holder <> {ZERO} AND holder NOT IN (SELECT pool_address FROM first_pool)
),
agg AS (SELECT token_address, SUM(balance) FILTER (WHERE rk <= 5) AS top, SUM(balance) AS total, COUNT(*) AS n FROM h GROUP BY ALL)
SELECT fp.token_address,
  COALESCE(LN(GREATEST(TRY_CAST(t.total_supply AS DOUBLE), 1.0)), 0.0) AS log_total_supply,
  CASE WHEN agg.total = 0 THEN NULL ELSE agg.top / agg.total END AS top5_holder_concentration,
  agg.n::BIGINT AS holder_count_t0,
  CASE WHEN TRY_CAST(t.total_supply AS DOUBLE) = 0 THEN NULL ELSE pb.balance / TRY_CAST(t.total_supply AS DOUBLE) END AS share_supply_in_pool
FROM first_pool fp JOIN tokens t ON t.token_address = fp.token_address
LEFT JOIN agg ON agg.token_address = fp.token_address
LEFT JOIN bal pb ON pb.token_address = fp.token_address AND pb.holder = fp.pool_address"""

CONTRACT_FEATURES = "WITH " + _FIRST_POOL + """
SELECT fp.token_address, t.contract_verified,
  COALESCE(f.has_mintable_owner, FALSE) AS contract_has_mintable_owner,
  COALESCE(f.has_pausable, FALSE) AS contract_has_pausable,
  COALESCE(f.has_blacklist, FALSE) AS contract_has_blacklist,
  COALESCE(f.owner_renounced, FALSE) AS contract_owner_renounced,
  COALESCE(f.has_proxy_pattern, FALSE) AS contract_proxy_pattern,
  t.bytecode_hash
FROM first_pool fp JOIN tokens t ON t.token_address = fp.token_address
LEFT JOIN contract_flags f ON f.token_address = fp.token_address"""

CONCURRENT_DEPLOYMENTS_24H = "WITH " + _FIRST_POOL + """
SELECT fp.token_address,
  COALESCE((SELECT COUNT(*) FROM tokens o WHERE o.token_address <> fp.token_address
     AND o.deployment_time BETWEEN fp.t0 - INTERVAL 24 HOUR AND fp.t0), 0)::BIGINT AS concurrent_token_deployments_24h
FROM first_pool fp"""

_SCORED = _CHAIN + """
, scored AS (
  SELECT l.token_address AS id, l.is_rug::INT AS y,
    COALESCE((COALESCE(f.has_mintable_owner, FALSE)::INT + COALESCE(f.has_pausable, FALSE)::INT
      + COALESCE(f.has_blacklist, FALSE)::INT + COALESCE(f.has_proxy_pattern, FALSE)::INT
      + COALESCE(f.owner_renounced, FALSE)::INT), 0) / 5.0 AS p
  FROM labels l LEFT JOIN contract_flags f ON f.token_address = l.token_address
)"""

AVERAGE_PRECISION = _SCORED + """
, th AS (SELECT DISTINCT p AS t FROM scored),
pr AS (
  SELECT t,
    (SELECT SUM(y) FROM scored WHERE p >= t) / (SELECT COUNT(*) FROM scored WHERE p >= t) AS prec,
    (SELECT SUM(y) FROM scored WHERE p >= t) / (SELECT SUM(y) FROM scored) AS rec
  FROM th),
steps AS (SELECT t, prec, rec - COALESCE(LAG(rec) OVER (ORDER BY t DESC), 0) AS dr FROM pr)
SELECT CASE WHEN (SELECT SUM(y) FROM scored) > 0 THEN (SELECT SUM(dr * prec) FROM steps) END AS average_precision,
       (SELECT COUNT(*) FROM scored)::BIGINT AS n, (SELECT SUM(y) FROM scored)::BIGINT AS n_pos"""

ROC_AUC = _SCORED + """
SELECT CASE WHEN COUNT(*) FILTER (WHERE a.y = 1) > 0 THEN
  SUM(CASE WHEN a.p > b.p THEN 1.0 WHEN a.p = b.p THEN 0.5 ELSE 0.0 END) / COUNT(*) END AS roc_auc
FROM scored a JOIN scored b ON a.y = 1 AND b.y = 0"""

BRIER_SCORE = _SCORED + """
SELECT AVG((p - y) * (p - y)) AS brier, COUNT(*)::BIGINT AS n FROM scored"""

PRECISION_AT_K = _SCORED + """
, ranked AS (SELECT *, ROW_NUMBER() OVER (ORDER BY p DESC, id) AS rk FROM scored),
ks AS (SELECT UNNEST([10, 50, 100]) AS k)
SELECT k::INT AS k, (SELECT AVG(y) FROM ranked WHERE rk <= k) AS precision
FROM ks WHERE k <= (SELECT COUNT(*) FROM scored)"""

CALIBRATION_BY_DECILE = _SCORED + """
, edges AS (SELECT list_sort(list_distinct(quantile_cont(p, [0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]))) AS e FROM scored),
binned AS (
  SELECT s.*, len(list_filter(e[2:], lambda x: x < s.p)) AS b FROM scored s, edges)
SELECT (ROW_NUMBER() OVER (ORDER BY b) - 1)::INT AS decile, predicted, actual, n FROM (
  SELECT b, AVG(p) AS predicted, AVG(y) AS actual, COUNT(*)::BIGINT AS n FROM binned GROUP BY b)"""

RISK_DECILE = _SCORED + """
SELECT id, p, LEAST(GREATEST(FLOOR(p * 10)::INT + 1, 1), 10)::INT AS decile FROM scored"""


CONSTRAINT_VIOLATIONS = """
SELECT * FROM (
  SELECT 'pools' AS table_name, 'not_null' AS rule, 'token0' AS columns, COUNT(*) FILTER (WHERE token0 IS NULL)::BIGINT AS n FROM pools
  UNION ALL SELECT 'pools', 'not_null', 'token1', COUNT(*) FILTER (WHERE token1 IS NULL) FROM pools
  UNION ALL SELECT 'pools', 'not_null', 'version', COUNT(*) FILTER (WHERE version IS NULL) FROM pools
  UNION ALL SELECT 'pools', 'check', 'version', COUNT(*) FILTER (WHERE version NOT IN ('v2', 'v3')) FROM pools
  UNION ALL SELECT 'pool_events', 'not_null', c, n FROM (
    SELECT 'pool_address' AS c, COUNT(*) FILTER (WHERE pool_address IS NULL) AS n FROM pool_events
    UNION ALL SELECT 'block_number', COUNT(*) FILTER (WHERE block_number IS NULL) FROM pool_events
    UNION ALL SELECT 'block_time', COUNT(*) FILTER (WHERE block_time IS NULL) FROM pool_events
    UNION ALL SELECT 'tx_hash', COUNT(*) FILTER (WHERE tx_hash IS NULL) FROM pool_events
    UNION ALL SELECT 'log_index', COUNT(*) FILTER (WHERE log_index IS NULL) FROM pool_events
    UNION ALL SELECT 'event_type', COUNT(*) FILTER (WHERE event_type IS NULL) FROM pool_events)
  UNION ALL SELECT 'pool_events', 'check', 'event_type', COUNT(*) FILTER (WHERE event_type NOT IN ('mint', 'burn', 'swap')) FROM pool_events
  UNION ALL SELECT 'lp_transfers', 'not_null', c, n FROM (
    SELECT 'pool_address' AS c, COUNT(*) FILTER (WHERE pool_address IS NULL) AS n FROM lp_transfers
    UNION ALL SELECT 'block_number', COUNT(*) FILTER (WHERE block_number IS NULL) FROM lp_transfers
    UNION ALL SELECT 'block_time', COUNT(*) FILTER (WHERE block_time IS NULL) FROM lp_transfers
    UNION ALL SELECT 'tx_hash', COUNT(*) FILTER (WHERE tx_hash IS NULL) FROM lp_transfers
    UNION ALL SELECT 'log_index', COUNT(*) FILTER (WHERE log_index IS NULL) FROM lp_transfers)
  UNION ALL SELECT 'token_transfers', 'not_null', c, n FROM (
    SELECT 'token_address' AS c, COUNT(*) FILTER (WHERE token_address IS NULL) AS n FROM token_transfers
    UNION ALL SELECT 'block_number', COUNT(*) FILTER (WHERE block_number IS NULL) FROM token_transfers
    UNION ALL SELECT 'block_time', COUNT(*) FILTER (WHERE block_time IS NULL) FROM token_transfers
    UNION ALL SELECT 'tx_hash', COUNT(*) FILTER (WHERE tx_hash IS NULL) FROM token_transfers
    UNION ALL SELECT 'log_index', COUNT(*) FILTER (WHERE log_index IS NULL) FROM token_transfers)
  UNION ALL SELECT 'pools', 'unique', 'pool_address', COALESCE(SUM(c), 0) FROM (SELECT COUNT(*) AS c FROM pools WHERE pool_address IS NOT NULL GROUP BY pool_address HAVING COUNT(*) > 1)
  UNION ALL SELECT 'tokens', 'unique', 'token_address', COALESCE(SUM(c), 0) FROM (SELECT COUNT(*) AS c FROM tokens WHERE token_address IS NOT NULL GROUP BY token_address HAVING COUNT(*) > 1)
  UNION ALL SELECT 'contract_flags', 'unique', 'token_address', COALESCE(SUM(c), 0) FROM (SELECT COUNT(*) AS c FROM contract_flags WHERE token_address IS NOT NULL GROUP BY token_address HAVING COUNT(*) > 1)
  UNION ALL SELECT 'pool_events', 'unique', 'tx_hash,log_index', COALESCE(SUM(c), 0) FROM (SELECT COUNT(*) AS c FROM pool_events WHERE tx_hash IS NOT NULL AND log_index IS NOT NULL GROUP BY tx_hash, log_index HAVING COUNT(*) > 1)
  UNION ALL SELECT 'lp_transfers', 'unique', 'tx_hash,log_index', COALESCE(SUM(c), 0) FROM (SELECT COUNT(*) AS c FROM lp_transfers WHERE tx_hash IS NOT NULL AND log_index IS NOT NULL GROUP BY tx_hash, log_index HAVING COUNT(*) > 1)
  UNION ALL SELECT 'token_transfers', 'unique', 'tx_hash,log_index', COALESCE(SUM(c), 0) FROM (SELECT COUNT(*) AS c FROM token_transfers WHERE tx_hash IS NOT NULL AND log_index IS NOT NULL GROUP BY tx_hash, log_index HAVING COUNT(*) > 1)
) WHERE n > 0"""

EVENT_TYPE_COUNTS = """
SELECT event_type, COUNT(*)::BIGINT AS n_events, COUNT(DISTINCT pool_address)::BIGINT AS n_pools FROM pool_events GROUP BY event_type"""

MERGE_POOL_EVENTS = """
SELECT DISTINCT * FROM (SELECT * FROM pool_events UNION ALL SELECT * FROM pool_events)"""

SLICE_CREATED_WINDOW = """
SELECT * FROM pools WHERE creation_time > TIMESTAMP '2024-02-01 00:00:00' AND creation_time <= TIMESTAMP '2024-03-01 00:00:00'"""

SLICE_EVENTS_AFTER_CREATION = """
SELECT e.* FROM pool_events e JOIN pools p ON p.pool_address = e.pool_address
WHERE e.event_type IN ('mint', 'burn')
   OR (e.event_type = 'swap' AND e.block_time > p.creation_time AND e.block_time <= p.creation_time + INTERVAL 31 DAY)"""

NORMALIZE_LP_TRANSFERS = """
SELECT pool_address, block_number, block_time, tx_hash, log_index, lower(from_address) AS from_address,
       lower(to_address) AS to_address, amount
FROM lp_transfers WHERE pool_address IN (SELECT pool_address FROM pools WHERE version = 'v2')"""

MIN_PEAK_LIQUIDITY = "WITH " + _RESERVES + """
SELECT pool_address, MAX(token1_reserve) AS peak_token1_reserve FROM reserves GROUP BY pool_address HAVING MAX(token1_reserve) >= 2.0"""

MIN_HISTORY = "WITH " + _FIRST_POOL + """
SELECT token_address, pool_address, t0 FROM first_pool WHERE t0 <= TIMESTAMP '2024-05-01 00:00:00' - INTERVAL 30 DAY"""

DEPLOYER_TX_COUNT = "WITH " + ",".join([_FIRST_POOL, _TOK]) + """
SELECT fp.token_address,
  (SELECT COUNT(DISTINCT x.tx_hash) FROM token_transfers x
    WHERE (x.from_address = t.dep OR x.to_address = t.dep) AND x.block_time < fp.t0)::BIGINT AS n_tx
FROM first_pool fp JOIN tok t ON t.token_address = fp.token_address"""

FIRST_FUNDER = "WITH " + ",".join([_FIRST_POOL, _TOK]) + f"""
, c AS (
  SELECT fp.token_address, t.dep AS deployer, x.from_address AS funder, x.block_time AS funded_at,
    ROW_NUMBER() OVER (PARTITION BY fp.token_address ORDER BY x.block_time, x.tx_hash, x.log_index, x.from_address) AS rn
  FROM first_pool fp JOIN tok t ON t.token_address = fp.token_address
  JOIN token_transfers x ON x.to_address = t.dep
  WHERE x.block_time < fp.t0 AND x.from_address IS NOT NULL AND x.from_address <> {ZERO} AND x.from_address <> t.dep)
SELECT token_address, deployer, funder, funded_at FROM c WHERE rn = 1"""

STREAM_POOL_RESERVES = """
SELECT pool_address,
  SUM(CASE WHEN amount0_delta IS NULL OR NOT isfinite(amount0_delta) THEN 0.0 ELSE amount0_delta END) AS token0_reserve,
  SUM(CASE WHEN amount1_delta IS NULL OR NOT isfinite(amount1_delta) THEN 0.0 ELSE amount1_delta END) AS token1_reserve,
  COUNT(*)::BIGINT AS n_events, MAX(block_time) AS last_block_time
FROM (SELECT DISTINCT * FROM pool_events) GROUP BY pool_address"""

STREAM_HOURLY_POOL_ACTIVITY = """
SELECT pool_address, date_trunc('hour', block_time) AS hour,
  COUNT(*) FILTER (WHERE event_type = 'swap')::BIGINT AS n_swaps,
  COUNT(*) FILTER (WHERE event_type = 'mint')::BIGINT AS n_mints,
  COUNT(*) FILTER (WHERE event_type = 'burn')::BIGINT AS n_burns,
  SUM(CASE WHEN event_type = 'swap' AND isfinite(amount1_delta) THEN abs(amount1_delta) END) AS quote_volume
FROM (SELECT DISTINCT * FROM pool_events) GROUP BY ALL"""

STREAM_REMOVAL_ALERTS = REMOVAL_CANDIDATES.replace(
    "\nSELECT * FROM cand",
    "\nSELECT token_address, pool_address, removal_time, tx_hash, log_index, remover, role, liquidity_removed_pct FROM cand",
)

BUILD_FEATURES = _CHAIN + """
, fs AS (""" + DEPLOYER_FIRST_SEEN + """),
pd AS (""" + PRIOR_DEPLOYMENTS + """),
pp AS (""" + PRIOR_POSITIVES + """),
pl AS (""" + POOL_LAUNCH_FEATURES + """),
hc AS (""" + HOLDER_CONCENTRATION_AT_T0 + """),
cf AS (""" + CONTRACT_FEATURES + """),
cd AS (""" + CONCURRENT_DEPLOYMENTS_24H + """),
features AS (
  SELECT fp.token_address, fp.t0, fs.wallet_age_days AS deployer_wallet_age_days,
    pd.n_prior AS deployer_prior_token_deployments, pp.n_prior_rugs AS deployer_prior_rugs,
    pl.initial_liquidity_quote, pl.pool_creation_hour_utc, pl.pool_creation_dow, pl.quote_token, pl.version,
    pl.lp_holder_concentration_t0, hc.log_total_supply, hc.top5_holder_concentration, hc.holder_count_t0,
    hc.share_supply_in_pool, cf.contract_verified, cf.contract_has_mintable_owner, cf.contract_has_pausable,
    cf.contract_has_blacklist, cf.contract_owner_renounced, cf.contract_proxy_pattern, cf.bytecode_hash,
    cd.concurrent_token_deployments_24h
  FROM first_pool fp
  LEFT JOIN fs USING (token_address) LEFT JOIN pd USING (token_address) LEFT JOIN pp USING (token_address)
  LEFT JOIN pl USING (token_address) LEFT JOIN hc USING (token_address) LEFT JOIN cf USING (token_address)
  LEFT JOIN cd USING (token_address)
)
SELECT * FROM features"""

_TRAINING = BUILD_FEATURES.rsplit("SELECT * FROM features", 1)[0] + """
, training AS (
  SELECT f.* EXCLUDE (contract_verified, contract_has_mintable_owner, contract_has_pausable, contract_has_blacklist,
                      contract_owner_renounced, contract_proxy_pattern, bytecode_hash, concurrent_token_deployments_24h),
    f.contract_verified::INT AS contract_verified, f.contract_has_mintable_owner::INT AS contract_has_mintable_owner,
    f.contract_has_pausable::INT AS contract_has_pausable, f.contract_has_blacklist::INT AS contract_has_blacklist,
    f.contract_owner_renounced::INT AS contract_owner_renounced, f.contract_proxy_pattern::INT AS contract_proxy_pattern,
    f.bytecode_hash, f.concurrent_token_deployments_24h, l.is_rug::INT AS is_rug, l.removal_time
  FROM features f LEFT JOIN labels l USING (token_address)
),
split AS (
  SELECT *, CASE WHEN rn <= FLOOR(0.6 * n) THEN 'train' WHEN rn <= FLOOR(0.6 * n) + FLOOR(0.2 * n) THEN 'calibration' ELSE 'test' END AS split
  FROM (SELECT *, ROW_NUMBER() OVER (ORDER BY t0 ASC NULLS LAST, token_address) AS rn, COUNT(*) OVER () AS n FROM training)
)"""

TRAINING_FRAME = _TRAINING + "\nSELECT * FROM training"

TEMPORAL_SPLIT = _TRAINING + "\nSELECT token_address, t0, split FROM split"

TEST_COUNTS = _TRAINING + """
SELECT COUNT(*)::BIGINT AS n_test, COALESCE(SUM(is_rug), 0)::BIGINT AS n_pos FROM split WHERE split = 'test' AND is_rug IS NOT NULL"""

_MODEL_COLS = [
    "deployer_prior_token_deployments", "deployer_prior_rugs", "initial_liquidity_quote", "pool_creation_hour_utc",
    "pool_creation_dow", "lp_holder_concentration_t0", "log_total_supply", "concurrent_token_deployments_24h",
    "contract_verified", "contract_has_mintable_owner", "contract_has_pausable", "contract_has_blacklist",
    "contract_owner_renounced", "contract_proxy_pattern",
]

def _num(c: str) -> str:
    """A model input as DOUBLE with NaN read as missing."""
    return f"CASE WHEN isnan({c}::DOUBLE) THEN NULL ELSE {c}::DOUBLE END"


_IMPUTED = _TRAINING + """
, lab AS (SELECT * FROM split WHERE is_rug IS NOT NULL),
med AS (SELECT split, """ + ", ".join(f"MEDIAN({_num(c)}) AS m_{c}" for c in _MODEL_COLS) + """ FROM lab GROUP BY split),
imputed AS (
  SELECT lab.token_address, lab.split, lab.is_rug, """ + ", ".join(f"COALESCE({_num('lab.' + c)}, med.m_{c}) AS {c}" for c in _MODEL_COLS) + """
  FROM lab JOIN med USING (split)
)"""

MEDIAN_IMPUTE = _IMPUTED + "\nSELECT * FROM imputed"

BALANCED_WEIGHTS = _IMPUTED + """
, tr AS (SELECT * FROM imputed WHERE split = 'train')
SELECT token_address, is_rug, (SELECT COUNT(*) FROM tr) / (2.0 * COUNT(*) OVER (PARTITION BY is_rug)) AS weight FROM tr"""

STANDARDIZE_FEATURES = _IMPUTED + """
, stats AS (SELECT """ + ", ".join(f"AVG({c}) AS mu_{c}, STDDEV_POP({c}) AS sd_{c}" for c in _MODEL_COLS) + """ FROM imputed WHERE split = 'train')
""" + "\nUNION ALL\n".join(
    f"SELECT token_address, split, '{c}' AS feature, {c} AS value, "
    f"CASE WHEN sd_{c} = 0 THEN {c} - mu_{c} ELSE ({c} - mu_{c}) / sd_{c} END AS z FROM imputed, stats"
    for c in _MODEL_COLS
)

_PRICES = "SELECT asset_address, priced_at, usd_price FROM asset_prices WHERE usd_price IS NOT NULL AND NOT isnan(usd_price)"

STUDY_SAMPLE = f"""
WITH f AS ({FIRST_POOL}), r AS ({POOL_RESERVES}), p AS ({_PRICES}),
held AS (
  SELECT r.pool_address, r.block_time, f.quote_token, CASE WHEN o.token1 = f.quote_token THEN r.token1_reserve ELSE r.token0_reserve END AS reserve
  FROM r JOIN f USING (pool_address) JOIN (SELECT DISTINCT pool_address, token1 FROM pools) o USING (pool_address)),
peaks AS (
  SELECT pool_address, max(2 * reserve * usd_price) AS peak
  FROM held ASOF JOIN p ON held.quote_token = p.asset_address AND held.block_time >= p.priced_at GROUP BY 1)
SELECT token_address, pool_address, t0, peak AS peak_liquidity_usd,
  coalesce(t0 + INTERVAL 30 DAY <= (SELECT max(block_time) FROM pool_events), false) AS has_history,
  coalesce(t0 + INTERVAL 30 DAY <= (SELECT max(block_time) FROM pool_events), false) AND coalesce(peak >= 5000, false) AS included
FROM f LEFT JOIN peaks USING (pool_address)
"""

DRAIN_DAMAGE_REPORT = f"""
WITH l AS (SELECT * FROM ({BUILD_LABELS}) WHERE is_rug), p AS ({_PRICES}),
burns AS (SELECT DISTINCT * FROM pool_events WHERE event_type = 'burn'),
removed AS (
  SELECT l.token_address, l.removal_time, l.quote_token, -sum(CASE WHEN d IS NULL OR isnan(d) THEN 0 ELSE d END) AS quote_removed
  FROM l JOIN (SELECT DISTINCT pool_address, token1 FROM pools) o USING (pool_address)
  JOIN burns b ON b.pool_address = l.pool_address AND b.tx_hash = l.rug_tx_hash AND b.block_time = l.removal_time,
  LATERAL (SELECT CASE WHEN o.token1 = l.quote_token THEN b.amount1_delta ELSE b.amount0_delta END AS d) GROUP BY ALL),
held AS (
  SELECT token_address, holder FROM ({TOKEN_LEDGER_DELTAS}) t JOIN l USING (token_address) WHERE t.block_time <= l.removal_time
  GROUP BY ALL HAVING sum(delta) > 0),
outside AS (
  SELECT token_address, count(*) AS n FROM held
  WHERE (token_address, holder) NOT IN (SELECT (token_address, addr) FROM ({PRIVILEGED_SET}))
    AND holder NOT IN (SELECT pool_address FROM pools WHERE pool_address IS NOT NULL) GROUP BY 1)
SELECT r.token_address, r.removal_time, quote_removed, quote_removed * usd_price AS usd_removed, coalesce(n, 0) AS holders_left
FROM removed r ASOF LEFT JOIN p ON r.quote_token = p.asset_address AND r.removal_time >= p.priced_at
LEFT JOIN outside USING (token_address)
"""

OPERATOR_CLUSTERS = f"""
WITH RECURSIVE launched AS (
  SELECT DISTINCT token_address, deployer FROM ({FIRST_POOL}) JOIN (SELECT token_address, deployer FROM tokens) USING (token_address)
  WHERE trim(deployer) <> ''),
funders AS (
  SELECT to_address AS deployer, arg_min(from_address, (block_time, tx_hash, from_address)) AS funder FROM native_transfers
  WHERE from_address <> to_address AND from_address <> {ZERO} AND amount > 0 GROUP BY 1),
direct AS (
  SELECT DISTINCT deployer AS a, funder AS b FROM funders SEMI JOIN launched USING (deployer)
  WHERE funder NOT IN (SELECT address FROM known_addresses) AND funder NOT IN (SELECT pool_address FROM pools)
    AND funder NOT IN (SELECT token_address FROM tokens)),
links AS (SELECT a, b FROM direct UNION SELECT b, a FROM direct),
reach AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reach r JOIN links l ON r.b = l.a),
named AS (
  SELECT deployer, least(deployer, min(b)) AS operator FROM (SELECT DISTINCT deployer FROM launched) LEFT JOIN reach ON a = deployer GROUP BY 1),
sums AS (
  SELECT operator, count(DISTINCT deployer) AS n_deployers, count(*) AS n_launches, count(*) FILTER (is_rug) AS n_drained
  FROM named JOIN launched USING (deployer) JOIN (SELECT token_address, is_rug FROM ({BUILD_LABELS})) USING (token_address) GROUP BY 1)
SELECT deployer, operator, n_deployers, n_launches, n_drained FROM named JOIN sums USING (operator)
"""

PUBLISH_LAUNCH_MONTHS = f"""
SELECT 'labels' AS table_name, strftime(t0, '%Y-%m') AS launch_month, count(*) AS n_rows FROM ({BUILD_LABELS}) GROUP BY 2
UNION ALL
SELECT 'features', strftime(t0, '%Y-%m'), count(*) FROM ({BUILD_FEATURES}) GROUP BY 2
"""
