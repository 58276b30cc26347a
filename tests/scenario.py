"""Build small ledger folders for scenario tests. All addresses, hashes and amounts are made up for the tests."""

from __future__ import annotations

import tempfile
from datetime import datetime, timedelta

from drainwatch.sources.tables import SCHEMAS

T0 = datetime(2024, 1, 1, 12, 0, 0)
ZERO = "0x" + "0" * 40
QUOTE = "0xquote"
QUOTE2 = "0xquote2"
TOKEN = "0xtoken"
POOL = "0xpool"
POOL2 = "0xpool2"
DEPLOYER = "0xdeployer"
STRANGER = "0xstranger"


def h(n: float) -> timedelta:
    return timedelta(hours=n)


def write_folder(spark, tables: dict[str, list[dict]]) -> str:
    folder = tempfile.mkdtemp(prefix="drainwatch-scenario-")
    base = {"quote_assets": [dict(asset_address=QUOTE, symbol="WETH", decimals=18, name="wrapped"), dict(asset_address=QUOTE2, symbol="USDC", decimals=6, name="usd")]}
    base.update(tables)
    for name, schema in SCHEMAS.items():
        rows = base.get(name, [])
        data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
        spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def pool(addr=POOL, token0=TOKEN, token1=QUOTE, created=T0, deployer=DEPLOYER, version="v2"):
    return dict(pool_address=addr, token0=token0, token1=token1, version=version, creation_time=created, creation_block=100,
                creation_tx="0xctx" + addr, pool_deployer=deployer, fetched_at=created)


def token(addr=TOKEN, deployer=DEPLOYER, deployed=T0 - h(1), supply="1000000", name="Made Up Token"):
    return dict(token_address=addr, name=name, deployer=deployer, deployment_time=deployed, total_supply=supply,
                contract_verified=True, fetched_at=deployed)


_seq = [0]


def event(kind, at, a0, a1, sender=None, pool_address=POOL, tx=None):
    _seq[0] += 1
    return dict(pool_address=pool_address, block_number=100 + _seq[0], block_time=at, tx_hash=tx or f"0xtx{_seq[0]:04d}",
                log_index=_seq[0], event_type=kind, sender=sender, recipient=sender, amount0_delta=a0, amount1_delta=a1)


def lp(at, to, amount, frm=ZERO, pool_address=POOL):
    _seq[0] += 1
    return dict(pool_address=pool_address, block_number=100 + _seq[0], block_time=at, tx_hash=f"0xlp{_seq[0]:04d}",
                log_index=_seq[0], from_address=frm, to_address=to, amount=amount)


def drain_events(burner=DEPLOYER):
    """Scenario S1: mint, two swaps, a burn of more than the reserve, one swap after."""
    return [
        event("mint", T0, 1000.0, 10.0, DEPLOYER),
        event("swap", T0 + h(1), 100.0, -1.0),
        event("swap", T0 + h(2), 100.0, -1.0),
        event("burn", T0 + h(3), -1100.0, -10.5, burner),
        event("swap", T0 + h(4), 100.0, -0.005),
    ]
