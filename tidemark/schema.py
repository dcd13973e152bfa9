"""Types for declaring a source resource's schema: its fields, wire names and watermark."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tidemark.errors import ConfigurationError

SCALAR_TYPES = {
    "string": StringType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "timestamp": TimestampType(),
}


def camel_case(name: str) -> str:
    """Return a field's default wire name, e.g. `aux_data_1` -> `auxData1`, `type_` -> `type`."""
    first, *rest = name.split("_")
    return first + "".join(word.capitalize() for word in rest)


@dataclass(frozen=True)
class Field:
    """A nullable scalar field of a record.

    `quoted` marks a number or boolean that usually arrives as a string, where blank means null.
    """

    name: str
    type: str = "string"
    quoted: bool = False

    def __post_init__(self) -> None:
        if not self.name.isidentifier():
            raise ConfigurationError(
                f"Field name {self.name!r} is not a plain identifier."
            )
        if self.type not in SCALAR_TYPES:
            raise ConfigurationError(
                f"Field {self.name!r} has the unsupported type {self.type!r}; "
                f"use one of {', '.join(SCALAR_TYPES)}."
            )

    @property
    def blank_is_null(self) -> bool:
        """Whether a blank source value is treated as null rather than invalid."""
        return self.quoted or self.type == "string"

    @property
    def rule(self) -> str:
        """The type conversion rule name, shared by fields with the same `type` and `quoted`."""
        return f"quoted_{self.type}s" if self.quoted else f"{self.type}s"


@dataclass(frozen=True)
class Resource:
    """A paginated record type served by the source.

    A resource with a `watermark` field can be refreshed incrementally. One without is a snapshot
    and is always fully overwritten. `key` names the business key that identifies a record across
    versions; it is used by downstream consumers, not by refreshes.
    """

    name: str
    table: str
    fields: tuple[Field, ...]
    watermark: str | None = None
    key: str | None = None
    wire_name: Callable[[str], str] = camel_case

    def __post_init__(self) -> None:
        field_types = {field.name: field.type for field in self.fields}
        if len(field_types) < len(self.fields):
            raise ConfigurationError(f"Resource {self.name!r} declares a field twice.")
        if (
            self.watermark is not None
            and field_types.get(self.watermark) != "timestamp"
        ):
            raise ConfigurationError(
                f"The watermark {self.watermark!r} of {self.name!r} is not a timestamp field."
            )

    @property
    def is_snapshot(self) -> bool:
        """Whether every refresh replaces the whole table."""
        return self.watermark is None

    @property
    def columns(self) -> list[str]:
        """The field names in declared order."""
        return [field.name for field in self.fields]

    def fields_with(self, rule: str) -> list[Field]:
        """Return the fields that use the given type conversion rule, in declared order."""
        return [field for field in self.fields if field.rule == rule]

    @property
    def stored_schema(self) -> StructType:
        """The table schema: `row_id` (increasing in storage order), `account_id` and the fields."""
        columns = (
            Field("row_id", "bigint"),
            Field("account_id", "bigint"),
            *self.fields,
        )
        return StructType(
            [StructField(field.name, SCALAR_TYPES[field.type]) for field in columns]
        )
