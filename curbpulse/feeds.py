"""CSV headers, message fields and topic names for the two trip feeds."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

# Topic names shared by producers and consumers.
FHV_TOPIC = "fhv-trips"
GREEN_TOPIC = "green-trips"
POPULAR_TOPIC = "popular-pickup-location"
TOP_TOPIC = "top-pickup-location"


class Kind(Enum):
    """The target type of a CSV field. Conversion can fail for every type except ``TEXT``."""

    TEXT = "text"
    INTEGER = "integer"
    NUMBER = "number"
    TIME = "time"


@dataclass(frozen=True)
class Field:
    """A message field and its source CSV column."""

    name: str
    header_name: str
    kind: Kind

    @property
    def column(self) -> str:
        """The column name in the raw table."""
        return self.header_name.lower()


@dataclass(frozen=True)
class Feed:
    """A trip data source. ``fields`` are listed in message serialization order."""

    name: str
    topic: str
    header: tuple[str, ...]
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        """The raw table's column names, derived by lowercasing the CSV header."""
        return [name.lower() for name in self.header]

    @property
    def checked_fields(self) -> list[Field]:
        """The fields that require validation, in error reporting order."""
        non_text_fields = [
            field for field in self.fields if field.kind is not Kind.TEXT
        ]
        return sorted(non_text_fields, key=lambda field: field.kind is not Kind.TIME)

    def field(self, name: str) -> Field | None:
        return next((field for field in self.fields if field.name == name), None)


# Standard CSV headers and message fields. Header spelling matches the operators' source files.
FHV = Feed(
    name="fhv",
    topic=FHV_TOPIC,
    header=(
        "dispatching_base_num",
        "pickup_datetime",
        "dropOff_datetime",
        "PUlocationID",
        "DOlocationID",
        "SR_Flag",
        "Affiliated_base_number",
    ),
    fields=(
        Field("pickup_location_id", "PUlocationID", Kind.INTEGER),
        Field("dispatch_num", "dispatching_base_num", Kind.TEXT),
        Field("pickup_datetime", "pickup_datetime", Kind.TIME),
        Field("dropoff_datetime", "dropOff_datetime", Kind.TIME),
        Field("affiliated_num", "Affiliated_base_number", Kind.TEXT),
    ),
)

GREEN = Feed(
    name="green",
    topic=GREEN_TOPIC,
    header=(
        "VendorID",
        "lpep_pickup_datetime",
        "lpep_dropoff_datetime",
        "store_and_fwd_flag",
        "RatecodeID",
        "PULocationID",
        "DOLocationID",
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "extra",
        "mta_tax",
        "tip_amount",
        "tolls_amount",
        "ehail_fee",
        "improvement_surcharge",
        "total_amount",
        "payment_type",
        "trip_type",
        "congestion_surcharge",
    ),
    fields=(
        Field("pickup_location_id", "PULocationID", Kind.INTEGER),
        Field("passenger_count", "passenger_count", Kind.INTEGER),
        Field("vendor_id", "VendorID", Kind.TEXT),
        Field("pickup_datetime", "lpep_pickup_datetime", Kind.TIME),
        Field("dropoff_datetime", "lpep_dropoff_datetime", Kind.TIME),
        Field("trip_distance", "trip_distance", Kind.NUMBER),
        Field("tip_amount", "tip_amount", Kind.NUMBER),
        Field("fare_amount", "fare_amount", Kind.NUMBER),
    ),
)

FEEDS = (FHV, GREEN)
