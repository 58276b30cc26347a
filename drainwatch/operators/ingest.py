"""Normalise landed raw indexer records into typed pool and pool-event rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from drainwatch.functions.exprs import blank_as_null
from drainwatch.sources.raw_records import canonical_json, fingerprint, is_valid_json, parse_records, with_path_parts

def latest_order() -> Column:
    """Order of landed copies: later fetch, then greater file name, then greater line."""
    return F.struct("fetched_at", "source_file", "line_no")


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds (text or number) as a zone-free UTC timestamp."""
    return F.timestamp_seconds(seconds.cast("string").try_cast("bigint")).cast("timestamp_ntz")


def num(c: Column) -> Column:
    return c.try_cast("double")


def snapshot_record_inventory(records: DataFrame) -> DataFrame:
    """Every landed record (repeats included) with path parts, whether it parses and its kind by content."""
    keys = F.json_object_keys("record")
    kind = (
        F.when(F.array_contains(keys, "mints"), "mints")
        .when(F.array_contains(keys, "burns"), "burns")
        .when(F.array_contains(keys, "swaps"), "swaps")
        .when(F.array_contains(keys, "id") & F.array_contains(keys, "token0"), "pool")
    )
    parsed = is_valid_json("record")
    out = with_path_parts(records).withColumn("parsed", parsed).withColumn("record_kind", F.when(parsed, kind))
    n_items = (
        F.when(F.col("record_kind") == "mints", F.json_array_length(F.get_json_object("record", "$.mints")))
        .when(F.col("record_kind") == "burns", F.json_array_length(F.get_json_object("record", "$.burns")))
        .when(F.col("record_kind") == "swaps", F.json_array_length(F.get_json_object("record", "$.swaps")))
        .when(F.col("record_kind") == "pool", F.lit(1))
    )
    return out.withColumn("n_items", n_items.cast("int")).select(
        "source_file", "line_no", "fetched_at", "snapshot_date", "version", "entity", "file_params", "parsed", "record_kind", "n_items"
    )


def record_fingerprints(records: DataFrame) -> DataFrame:
    """Readable records with a content fingerprint: equal JSON values share it, key order and spacing aside."""
    return records.where(is_valid_json("record")).select("source_file", "line_no", "fetched_at", fingerprint("record").alias("fingerprint"))


def latest_record_per_fingerprint(records: DataFrame) -> DataFrame:
    """One row per distinct record: the latest fetched copy, and how many copies landed (partial aggregation).

    Records are told apart by a full digest: among billions, two of the short fingerprints would meet by chance."""
    fp = records.where(is_valid_json("record")).withColumn("__fp", F.sha2(canonical_json("record"), 256))
    agg = fp.groupBy("__fp").agg(
        F.max_by(F.struct("source_file", "line_no", "fetched_at", "record"), latest_order()).alias("r"), F.count("*").alias("n_copies")
    )
    return agg.select("r.source_file", "r.line_no", "r.fetched_at", "r.record", F.col("n_copies").cast("bigint"))


def quarantined_records(records: DataFrame) -> DataFrame:
    """Records that are not valid JSON, kept apart with their origin."""
    return records.where(~is_valid_json("record")).select("source_file", "line_no", "fetched_at", "record")


def _elements(records: DataFrame, entities) -> DataFrame:
    p = parse_records(records).where(F.col("entity").isin(*entities))
    items = F.when(F.col("entity") == "mints", F.col("rec.mints")).when(F.col("entity") == "burns", F.col("rec.burns")).otherwise(
        F.col("rec.swaps")
    )
    pool = F.lower(F.coalesce(F.col("file_params")["pair"], F.col("file_params")["pool"]))
    return p.select(
        "source_file", "line_no", "fetched_at", "version", "entity", pool.alias("pool_address"), F.explode(items).alias("e")
    )


def _signed_amounts(event: Column) -> tuple[Column, Column]:
    e = F.col("e")
    a0 = (
        F.when(event == "mint", num(e["amount0"]))
        .when(event == "burn", -num(e["amount0"]))
        .when(F.col("version") == "v2", num(e["amount0In"]) - num(e["amount0Out"]))
        .otherwise(num(e["amount0"]))
    )
    a1 = (
        F.when(event == "mint", num(e["amount1"]))
        .when(event == "burn", -num(e["amount1"]))
        .when(F.col("version") == "v2", num(e["amount1In"]) - num(e["amount1Out"]))
        .otherwise(num(e["amount1"]))
    )
    return a0, a1


def _event_copies(records: DataFrame, entities, actor: Column) -> DataFrame:
    el = _elements(records, entities)
    event = F.regexp_replace(F.col("entity"), "s$", "")
    a0, a1 = _signed_amounts(event)
    rows = el.select(
        "source_file",
        "line_no",
        "fetched_at",
        event.alias("event_type"),
        F.col("e.id").alias("record_id"),
        "version",
        "pool_address",
        epoch_to_timestamp(F.col("e.timestamp")).alias("block_time"),
        F.lower(F.col("e.transaction.id")).alias("tx_hash"),
        F.when(event != "swap", actor).alias("sender"),
        F.when(event != "swap", actor).alias("recipient"),
        a0.alias("amount0_delta"),
        a1.alias("amount1_delta"),
    )
    return rows


EVENT_ROW_COLUMNS = ["event_type", "record_id", "version", "pool_address", "block_time", "tx_hash", "sender", "recipient", "amount0_delta", "amount1_delta"]


def latest_event_copy(rows: DataFrame) -> DataFrame:
    """One row per (event_type, record_id): the latest fetched copy (an element landed twice counts once)."""
    latest = rows.groupBy("event_type", "record_id").agg(F.max_by(F.struct(*EVENT_ROW_COLUMNS), latest_order()).alias("r"))
    return latest.select(*[F.col("r." + c).alias(c) for c in EVENT_ROW_COLUMNS])


def _event_rows(records: DataFrame, entities, actor: Column) -> DataFrame:
    return latest_event_copy(_event_copies(records, entities, actor))


def event_rows_with_origin(records: DataFrame) -> DataFrame:
    """Every copy of every event element with its origin (source_file, line_no, fetched_at)."""
    return _event_copies(records, ("mints", "burns", "swaps"), _first_nonempty_actor())


def _first_nonempty_actor() -> Column:
    e = F.col("e")
    return F.lower(F.coalesce(blank_as_null(e["sender"]), blank_as_null(e["to"]), blank_as_null(e["owner"])))


def _versioned_actor() -> Column:
    e = F.col("e")
    v2 = F.when(F.col("entity") == "mints", e["to"]).otherwise(e["sender"])
    return F.lower(blank_as_null(F.when(F.col("version") == "v3", e["owner"]).otherwise(v2)))


def ingest_pool_events(records: DataFrame) -> DataFrame:
    """Signed pool events from mints, burns and swaps records; actor = first non-empty of sender, to, owner."""
    return _event_rows(records, ("mints", "burns", "swaps"), _first_nonempty_actor())


def normalize_mint_burn(records: DataFrame) -> DataFrame:
    """Signed liquidity events; actor is `to` (v2 mints), `sender` (v2 burns) or `owner` (v3)."""
    return _event_rows(records, ("mints", "burns"), _versioned_actor())


def normalize_swaps(records: DataFrame) -> DataFrame:
    """Swaps of both versions as signed pool deltas (v2: in - out per side; v3 as given)."""
    return _event_rows(records, ("swaps",), F.lit(None).cast("string")).select(
        "record_id", "version", "pool_address", "block_time", "tx_hash", "amount0_delta", "amount1_delta"
    )


def normalize_pools(records: DataFrame) -> DataFrame:
    """Typed pools from pairs / pools records, latest fetch per pool; fee tier 0 when missing on v3, null on v2."""
    return fetched_pools(records).drop("fetched_at")


def fetched_pools(records: DataFrame) -> DataFrame:
    """The rows of ``normalize_pools`` with the time at which each was fetched."""
    p = parse_records(records).where(F.col("entity").isin("pairs", "pools") & F.col("rec.id").isNotNull())
    rows = p.select(
        "source_file",
        "line_no",
        "fetched_at",
        F.lower("rec.id").alias("pool_address"),
        F.lower("rec.token0.id").alias("token0"),
        F.lower("rec.token1.id").alias("token1"),
        "version",
        epoch_to_timestamp(F.col("rec.createdAtTimestamp")).alias("creation_time"),
        F.col("rec.createdAtBlockNumber").try_cast("bigint").alias("creation_block"),
        F.when(F.col("version") == "v3", F.coalesce(F.col("rec.feeTier").try_cast("int"), F.lit(0))).alias("fee_tier"),
    )
    cols = ["pool_address", "token0", "token1", "version", "creation_time", "creation_block", "fee_tier", "fetched_at"]
    latest = rows.groupBy("pool_address").agg(F.max_by(F.struct(*cols), latest_order()).alias("r"))
    return latest.select(*[F.col("r." + c).alias(c) for c in cols])


_CREATIONS = "array<struct<contractAddress string, contractCreator string, blockNumber string, timestamp string>>"
_SOURCES = "array<struct<SourceCode string, ContractName string>>"


def normalize_tokens(records: DataFrame) -> DataFrame:
    """Typed tokens from a block explorer's answers: one row per contract with a creation.

    An answer is a JSON list. Lists of creations name the contracts; a list with the source code of one contract has its
    address in the file name. The latest answer counts, so an empty list takes back what an earlier one said.
    """
    valid = records.where(is_valid_json("record")).withColumn("action", F.regexp_extract("source_file", "action=([^_]*)_", 1))
    created = valid.where("action = 'getcontractcreation'").select(
        "source_file", "line_no", "fetched_at", F.posexplode(F.from_json("record", _CREATIONS)).alias("pos", "c")
    )
    order = F.struct("fetched_at", "source_file", "line_no", "pos")
    creations = created.where("c.contractAddress is not null").groupBy(F.lower("c.contractAddress").alias("token_address")).agg(F.max_by("c", order).alias("c"))
    published = valid.where("action = 'getsourcecode'").select(
        "source_file", "line_no", "fetched_at", F.lower(F.regexp_extract("source_file", r"address=([^_]*)", 1)).alias("token_address"),
        F.struct(F.get(F.from_json("record", _SOURCES), F.lit(0)).alias("first")).alias("answer"),
    )
    sources = published.groupBy("token_address").agg(F.max_by("answer", latest_order())["first"].alias("s"))
    return creations.join(sources, "token_address", "left").select(
        "token_address",
        F.col("s.ContractName").alias("name"),
        F.lower(F.coalesce("c.contractCreator", F.lit(""))).alias("deployer"),
        F.col("c.blockNumber").try_cast("bigint").alias("deployment_block"),
        epoch_to_timestamp(F.col("c.timestamp")).alias("deployment_time"),
        F.coalesce(F.col("s.SourceCode") != "", F.lit(False)).alias("contract_verified"),
    )


def merge_pools(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """One row per pool of ``stored`` (the pools table) and ``batch`` (``fetched_pools``); the later fetch wins, then the batch.

    The winner's nulls count too. What the batch can't know (factory, creation transaction, pool deployer) stays as stored.
    """
    known = F.struct("factory", "creation_tx", "pool_deployer")
    given = [c for c in stored.columns if c not in ("pool_address", "factory", "creation_tx", "pool_deployer")]
    rows = stored.select("pool_address", F.struct(*given).alias("row"), known.alias("known"), F.lit(False).alias("new")).unionByName(
        batch.select("pool_address", F.struct(*given).alias("row"), F.lit(True).alias("new")), allowMissingColumns=True
    )
    order = F.struct("row.fetched_at", "new", "row", "known")
    best = rows.groupBy("pool_address").agg(F.max_by("row", order).alias("row"), F.max_by("known", F.when(~F.col("new"), order)).alias("known"))
    return best.select("pool_address", "row.*", "known.*").select(stored.columns)
