"""Schemas and validation rules for the shop's three event feeds, shared by all layers."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

LINEAGE_FIELDS = (
    StructField("kafka_partition", IntegerType()),
    StructField("kafka_offset", LongType()),
    StructField("ingestion_timestamp", TimestampType()),
)
LINEAGE_COLUMNS = tuple(field.name for field in LINEAGE_FIELDS)

# Sort keys that define arrival order for bronze rows and for topic messages.
BRONZE_ARRIVAL_ORDER = ("ingestion_timestamp", "kafka_partition", "kafka_offset")
MESSAGE_ARRIVAL_ORDER = ("msg_timestamp", "msg_partition", "msg_offset")


@dataclass(frozen=True)
class Feed:
    """The schema and validation rules for a stream of flat JSON events.

    Attributes:
        name: The base name of the feed's tables.
        event_name: The entity name used as a column prefix, as in ``order_timestamp``.
        topic: The feed's Kafka topic.
        key: The event ID field, used as the deduplication key.
        required: String fields that must not be null.
        measure: The numeric field, which must be positive.
        measure_type: The data type of ``measure``.
        category: The string field whose value must be one of ``allowed``.
        allowed: The accepted values of ``category``, matched exactly.
    """

    name: str
    event_name: str
    topic: str
    key: str
    required: tuple[str, ...]
    measure: str
    measure_type: DataType
    category: str
    allowed: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        """The payload field names in serialization order."""
        return [self.key, *self.required, self.measure, self.category, "timestamp"]

    @property
    def payload_schema(self) -> StructType:
        """The raw message schema, with the event time as a string."""
        return StructType(self._fields(StringType()))

    @property
    def bronze_schema(self) -> StructType:
        return StructType([*self._fields(StringType()), *LINEAGE_FIELDS])

    @property
    def clean_schema(self) -> StructType:
        """The validated event schema, with the event time as a timestamp."""
        return StructType(self._fields(TimestampType()))

    @property
    def silver_schema(self) -> StructType:
        return self.clean_schema.add("processed_timestamp", TimestampType())

    def _fields(self, time_type: DataType) -> list[StructField]:
        types = {self.measure: self.measure_type, "timestamp": time_type}
        return [
            StructField(name, types.get(name, StringType())) for name in self.columns
        ]


# The data contract with the producers: topic names, field names and allowed values.
ORDERS = Feed(
    name="orders",
    event_name="order",
    topic="orders",
    key="order_id",
    required=("user_id", "product_id"),
    measure="amount",
    measure_type=DoubleType(),
    category="status",
    allowed=("placed", "confirmed", "shipped", "delivered", "cancelled"),
)
SESSIONS = Feed(
    name="sessions",
    event_name="session",
    topic="user_sessions",
    key="session_id",
    required=("user_id", "page_viewed"),
    measure="duration_seconds",
    measure_type=IntegerType(),
    category="device",
    allowed=("mobile", "desktop", "tablet"),
)
INVENTORY = Feed(
    name="inventory",
    event_name="inventory",
    topic="inventory_updates",
    key="event_id",
    required=("product_id", "warehouse_id"),
    measure="quantity",
    measure_type=IntegerType(),
    category="action",
    allowed=("restock", "sale", "return", "adjustment"),
)

FEEDS = (ORDERS, SESSIONS, INVENTORY)
