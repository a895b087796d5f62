"""Table layouts and per-entity field specs.

One declarative spec per stored entity drives three things: the typed
StructType of the stored table, the normalization of raw feed records into
it, and the keyed merge (which columns form the conflict key, which are
overwritten by later versions, and which are stamped with the ingest time).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Field kinds understood by the feed normalizer.
TEXT = "text"
BOOL = "bool"
INT = "int"
BIGINT = "bigint"
DOUBLE = "double"
ISO_TIME = "iso_time"
JSON_DOC = "json_doc"
DERIVED = "derived"

SHARES = T.DecimalType(18, 6)
PRICE = T.DecimalType(9, 6)
AMOUNT = T.DecimalType(24, 6)


@dataclass(frozen=True)
class Field:
    """One stored column and where it comes from in a raw feed record."""

    column: str
    json_key: str | None
    kind: str
    dtype: T.DataType
    default: object = None  # applied only when the JSON key is absent
    has_default: bool = False


def _f(column, json_key, kind, dtype, *, default=None, has_default=False):
    return Field(column, json_key, kind, dtype, default, has_default)


def _text(column, json_key=None):
    return _f(column, json_key or column, TEXT, T.StringType())


def _bool(column, json_key=None, default=None):
    return _f(column, json_key or column, BOOL, T.BooleanType(),
              default=default, has_default=default is not None)


def _int(column, json_key=None, default=None):
    return _f(column, json_key or column, INT, T.IntegerType(),
              default=default, has_default=default is not None)


def _dec(column, json_key, dtype):
    return _f(column, json_key, dtype.simpleString(), dtype)


def _time(column, json_key=None):
    return _f(column, json_key or column, ISO_TIME, T.TimestampType())


@dataclass(frozen=True)
class Entity:
    """A stored table: its columns, conflict key and merge roles."""

    name: str          # stored table name
    feed: str          # feed (entity) name used by the fetched pages
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    update: tuple[str, ...]
    required: tuple[str, ...]  # JSON keys whose absence or null rejects a record
    stamp: str | None = None   # column set to the fetch time when a key conflicts
    label_key: str | None = None  # JSON key quoted in reject labels
    extra: dict = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.column for f in self.fields]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(f.column, f.dtype, True) for f in self.fields])

    def ddl(self) -> str:
        return ", ".join(f"`{f.column}` {f.dtype.simpleString()}" for f in self.fields)


# Trades: 21 columns in stored order. trade_time is derived from the epoch
# seconds in `timestamp`; created_at is the ingest (fetch) time.
TRADES = Entity(
    name="trades",
    feed="trades",
    fields=(
        _text("proxy_wallet", "proxyWallet"),
        _text("transaction_hash", "transactionHash"),
        _text("condition_id", "conditionId"),
        _text("side"),
        _text("asset"),
        _dec("size", "size", SHARES),
        _dec("price", "price", PRICE),
        _f("timestamp", "timestamp", BIGINT, T.LongType()),
        _f("trade_time", None, DERIVED, T.TimestampType()),
        _text("title"),
        _text("slug"),
        _text("icon"),
        _text("event_slug", "eventSlug"),
        _text("outcome"),
        _int("outcome_index", "outcomeIndex"),
        _text("name"),
        _text("pseudonym"),
        _text("bio"),
        _text("profile_image", "profileImage"),
        _text("profile_image_optimized", "profileImageOptimized"),
        _f("created_at", None, DERIVED, T.TimestampType()),
    ),
    key=("trade_time", "proxy_wallet", "condition_id", "transaction_hash"),
    update=("size", "price"),
    required=("proxyWallet", "transactionHash", "conditionId"),
)

# Markets: 30 columns. Defaults apply only to absent keys.
MARKETS = Entity(
    name="markets",
    feed="markets",
    fields=(
        _text("market_id", "id"),
        _text("condition_id", "conditionId"),
        _text("question_id", "questionID"),
        _text("question"),
        _text("description"),
        _text("market_slug", "slug"),
        _bool("active", default=False),
        _bool("closed", default=False),
        _bool("archived", default=False),
        _bool("accepting_orders", "acceptingOrders", default=False),
        _bool("enable_order_book", "enableOrderBook", default=False),
        _time("end_date_iso"),
        _time("game_start_time"),
        _dec("minimum_order_size", "orderMinSize", SHARES),
        _dec("minimum_tick_size", "orderPriceMinTickSize", PRICE),
        _int("maker_base_fee", "makerBaseFee", default=0),
        _int("taker_base_fee", "takerBaseFee", default=0),
        _int("seconds_delay", "secondsDelay", default=0),
        _bool("fpmm_live", "fpmmLive"),
        _bool("neg_risk", "negRisk", default=False),
        _text("neg_risk_market_id", "negRiskMarketID"),
        _text("clob_token_ids", "clobTokenIds"),
        _bool("notifications_enabled", "notificationsEnabled", default=True),
        _text("icon"),
        _text("image"),
        _dec("liquidity", "liquidity", AMOUNT),
        _text("outcomes"),
        _dec("volume_num", "volumeNum", AMOUNT),
        _time("created_at", "createdAt"),
        _time("updated_at", "updatedAt"),
    ),
    key=("market_id", "created_at"),
    update=("active", "closed", "archived", "accepting_orders"),
    required=("id", "createdAt"),
    stamp="updated_at",
    label_key="question",
)

# Market events (event snapshots): 51 columns. created_at and updated_at are
# the fetch time, so every fetch of an event adds a snapshot.
MARKET_EVENTS = Entity(
    name="market_events",
    feed="events",
    fields=(
        _text("id"),
        _text("ticker"),
        _text("slug"),
        _text("title"),
        _text("subtitle"),
        _text("description"),
        _text("resolution_source", "resolutionSource"),
        _time("start_date", "startDate"),
        _time("creation_date", "creationDate"),
        _time("end_date", "endDate"),
        _time("published_at"),
        _f("created_at", None, DERIVED, T.TimestampType()),
        _f("updated_at", None, DERIVED, T.TimestampType()),
        _text("image"),
        _text("icon"),
        _text("featured_image", "featuredImage"),
        _bool("active", default=False),
        _bool("closed", default=False),
        _bool("archived", default=False),
        _bool("new", default=False),
        _bool("featured", default=False),
        _bool("restricted", default=False),
        _bool("is_template", "isTemplate", default=False),
        _bool("comments_enabled", "commentsEnabled", default=True),
        _bool("enable_order_book", "enableOrderBook", default=False),
        _bool("neg_risk", "negRisk", default=False),
        _dec("liquidity", "liquidity", AMOUNT),
        _dec("volume", "volume", AMOUNT),
        _dec("open_interest", "openInterest", AMOUNT),
        _f("competitive", "competitive", DOUBLE, T.DoubleType()),
        _dec("volume_24hr", "volume24hr", AMOUNT),
        _dec("volume_1wk", "volume1wk", AMOUNT),
        _dec("volume_1mo", "volume1mo", AMOUNT),
        _dec("volume_1yr", "volume1yr", AMOUNT),
        _dec("liquidity_amm", "liquidityAmm", AMOUNT),
        _dec("liquidity_clob", "liquidityClob", AMOUNT),
        _int("neg_risk_fee_bips", "negRiskFeeBips"),
        _int("comment_count", "commentCount", default=0),
        _text("sort_by", "sortBy"),
        _text("category"),
        _text("subcategory"),
        _text("template_variables", "templateVariables"),
        _text("created_by", "createdBy"),
        _text("updated_by", "updatedBy"),
        _text("disqus_thread", "disqusThread"),
        _text("parent_event", "parentEvent"),
        _text("neg_risk_market_id", "negRiskMarketID"),
        _f("image_optimized", "imageOptimized", JSON_DOC, T.StringType()),
        _f("icon_optimized", "iconOptimized", JSON_DOC, T.StringType()),
        _f("featured_image_optimized", "featuredImageOptimized", JSON_DOC, T.StringType()),
        _f("sub_events", "subEvents", JSON_DOC, T.StringType()),
    ),
    key=("id", "created_at"),
    update=("ticker", "slug", "title", "subtitle", "description", "active", "closed",
            "archived", "featured", "liquidity", "volume", "open_interest", "volume_24hr",
            "volume_1wk", "volume_1mo", "volume_1yr", "liquidity_amm", "liquidity_clob",
            "comment_count", "updated_at"),
    required=("id",),
    label_key="title",
)

# Tags: 11 columns, no defaults.
TAGS = Entity(
    name="tags",
    feed="tags",
    fields=(
        _text("id"),
        _text("label"),
        _text("slug"),
        _bool("force_show", "forceShow"),
        _time("created_at", "createdAt"),
        _time("published_at", "publishedAt"),
        _text("created_by", "createdBy"),
        _text("updated_by", "updatedBy"),
        _time("updated_at", "updatedAt"),
        _bool("force_hide", "forceHide"),
        _bool("is_carousel", "isCarousel"),
    ),
    key=("id", "created_at"),
    update=("label", "slug", "force_show", "published_at", "created_by", "updated_by"),
    required=("id", "createdAt"),
    stamp="updated_at",
)

ENTITIES: dict[str, Entity] = {e.name: e for e in (TRADES, MARKETS, MARKET_EVENTS, TAGS)}

# Feed name -> stored table. Feed names match exactly (case-sensitive, untrimmed).
FEED_TARGETS: dict[str, str] = {"trades": "trades", "markets": "markets",
                                "events": "market_events", "tags": "tags"}
ENTITY_BY_FEED: dict[str, Entity] = {e.feed: e for e in ENTITIES.values()}

FEED_PAGES_SCHEMA = T.StructType([
    T.StructField("page_seq", T.LongType(), False),
    T.StructField("entity", T.StringType(), False),
    T.StructField("fetched_at", T.TimestampType(), False),
    T.StructField("body", T.StringType(), False),
])

CSV_EXPORTS_SCHEMA = T.StructType([
    T.StructField("export_id", T.LongType(), False),
    T.StructField("kind", T.StringType(), False),
    T.StructField("exported_at", T.TimestampType(), False),
    T.StructField("content", T.StringType(), False),
])

# Page size of the paged feeds: a page with fewer records is the last one.
PAGE_SIZE = 100
