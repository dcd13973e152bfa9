"""Definitions of the fleet-data source's five resources, with fields in source order."""

from tidemark.errors import ConfigurationError
from tidemark.schema import Field, Resource, camel_case


def _string_fields(names: str) -> list[Field]:
    return [Field(name) for name in names.split()]


def _numbered_fields(prefix: str, count: int, type_name: str = "string") -> list[Field]:
    return [Field(f"{prefix}_{number}", type_name) for number in range(1, count + 1)]


# Custom fields whose meaning is defined by each account.
_AUX_FIELDS = (
    *_numbered_fields("aux_data", 14),
    *_numbered_fields("aux_date", 4, "timestamp"),
)
# Timestamp and increasing sequence number of the record's last change in the source.
_LAST_CHANGE_FIELDS = (
    Field("last_change_date", "timestamp"),
    Field("last_change_record_id", "bigint"),
)

VEHICLES = Resource(
    name="vehicles",
    table="vehicles",
    watermark="last_change_date",
    key="vehicle_number",
    fields=(
        *_numbered_fields("address_line", 3),
        *_string_fields("asset_subtype asset_type assigned_status"),
        *_AUX_FIELDS,
        Field("cap_cost", "double", quoted=True),
        *_string_fields("cell_phone city"),
        *_numbered_fields("client_data", 7),
        Field("client_vehicle_number"),
        Field("curb_weight", "bigint", quoted=True),
        Field("delivery_date", "timestamp"),
        *_string_fields(
            "division driveline driver_class email engine_type exec_ first_name"
        ),
        Field("fuel_capacity", "double"),
        *_string_fields(
            "fuel_measure_type fuel_type fuel_type_code fuel_type_description"
        ),
        Field("gvwr", "bigint"),
        *_string_fields("vehicle_number home_phone"),
        Field("hour_meter", "bigint"),
        Field("hour_meter_date", "timestamp"),
        *_LAST_CHANGE_FIELDS,
        Field("last_name"),
        Field("lease_end_date", "timestamp"),
        Field("lease_start_date", "timestamp"),
        Field("lease_term", "bigint", quoted=True),
        *_string_fields(
            "lessee_code license_plate make_client make_vin model_client model_vin"
        ),
        Field("model_year", "bigint", quoted=True),
        Field("months_billed", "bigint"),
        Field("months_in_service", "bigint"),
        Field("odometer", "bigint", quoted=True),
        Field("odometer_date", "timestamp"),
        Field("on_road_date", "timestamp"),
        Field("order_type"),
        Field("out_of_service_date", "timestamp"),
        *_string_fields("plate_type prefix"),
        Field("registered_vehicle_weight", "bigint", quoted=True),
        Field("remaining_book_value", "double"),
        Field("renewal_date", "timestamp"),
        Field("sale_odometer", "bigint"),
        Field("series"),
        Field("sold_amount", "double"),
        Field("sold_date", "timestamp"),
        *_string_fields("state_province status"),
        Field("status_code", "bigint"),
        Field("tag_state_province"),
        *_string_fields(
            "telematics_device_id telematics_device_model telematics_device_vendor"
        ),
        *_string_fields("title_location_description title_owner_lessor vendor vin"),
        *_string_fields("work_phone work_phone_extension zip_postal_code"),
    ),
)

PO_LINES = Resource(
    name="maintenance_purchase_orders",
    table="po_lines",
    watermark="last_change_date",
    key="po_details_id",
    fields=(
        *_string_fields("ata_code ata_description"),
        *_AUX_FIELDS,
        Field("bill_paid_date", "timestamp"),
        Field("cause"),
        *_numbered_fields("client_data", 7),
        *_string_fields("client_vehicle_number complaint"),
        Field("cost", "double"),
        *_string_fields(
            "customer_po_number division driver_class exec_ first_name vehicle_number"
        ),
        Field("hour_meter", "bigint"),
        Field("invoice_date", "timestamp"),
        Field("invoice_number"),
        *_LAST_CHANGE_FIELDS,
        *_string_fields("last_name lessee_code"),
        Field("odometer", "bigint"),
        Field("po_date", "timestamp"),
        Field("po_details_id", "bigint"),
        Field("po_line_number", "bigint"),
        Field("po_number", "bigint"),
        Field("po_total_line_cost", "double"),
        Field("prefix"),
        Field("quantity", "double"),
        Field("repair_date", "timestamp"),
        Field("type_"),
        *_numbered_fields("vendor_address_line", 2),
        *_string_fields(
            "vendor_city vendor_id vendor_name vendor_state_province vendor_type"
        ),
        *_string_fields("vendor_zip_postal_code vin"),
    ),
)

# Contact fields whose wire names have no `contact` prefix.
_UNPREFIXED_CONTACT_FIELDS = {
    "city",
    "country",
    "county",
    "language_preference",
    "last_change_date",
    "last_change_record_id",
    "state_province",
    "supervisor_email",
    "zip_postal_code",
}


def _contact_wire_name(name: str) -> str:
    return camel_case(name if name in _UNPREFIXED_CONTACT_FIELDS else f"contact_{name}")


CONTACTS = Resource(
    name="contacts",
    table="contacts",
    watermark="last_change_date",
    key="employee_id",
    wire_name=_contact_wire_name,
    fields=(
        Field("activation_date", "timestamp"),
        *_numbered_fields("address", 3),
        *_AUX_FIELDS,
        Field("cell_accepts_text", "boolean", quoted=True),
        *_string_fields("cell_phone city country county"),
        *_numbered_fields("data", 7),
        Field("deactivation_date", "timestamp"),
        *_string_fields("email employee_id first_name"),
        Field("hire_date", "timestamp"),
        *_string_fields("home_phone language_preference"),
        *_LAST_CHANGE_FIELDS,
        *_string_fields("last_name middle_name state_province status supervisor_email"),
        Field("termination_date", "timestamp"),
        *_string_fields("work_phone work_phone_extension zip_postal_code"),
    ),
)

ODOMETER = Resource(
    name="odometer",
    table="odometer_readings",
    fields=(
        *_string_fields("client_vehicle_number division vehicle_number"),
        Field("icn_no", "bigint"),
        *_LAST_CHANGE_FIELDS,
        Field("lessee_code"),
        Field("odometer", "bigint"),
        Field("odometer_date", "timestamp"),
        Field("odometer_history_id", "bigint"),
        *_string_fields("odometer_quality odometer_source prefix"),
        Field("vehicle_id", "bigint"),
        Field("vin"),
    ),
)

# Wire name overrides for engine-hours fields that don't follow the default camelCase mapping.
_HOUR_METER_WIRE_NAMES = {
    "hour_meter": "hourmeter",
    "hour_meter_date": "hourmeterDate",
    "hour_meter_source": "hourmeterSource",
}


def _engine_hours_wire_name(name: str) -> str:
    return _HOUR_METER_WIRE_NAMES.get(name, camel_case(name))


ENGINE_HOURS = Resource(
    name="engine_hours",
    table="engine_hours",
    wire_name=_engine_hours_wire_name,
    fields=(
        *_string_fields("client_vehicle_number division vehicle_number"),
        Field("hour_meter", "bigint"),
        Field("hour_meter_date", "timestamp"),
        Field("hour_meter_history_id", "bigint"),
        Field("hour_meter_source"),
        Field("icn_no", "bigint"),
        *_LAST_CHANGE_FIELDS,
        *_string_fields("lessee_code prefix"),
        Field("vehicle_id", "bigint"),
        Field("vin"),
    ),
)

ALL_RESOURCES = (VEHICLES, PO_LINES, CONTACTS, ODOMETER, ENGINE_HOURS)
RESOURCES_BY_NAME = {resource.name: resource for resource in ALL_RESOURCES}
SNAPSHOT_NAMES = [
    name for name, resource in RESOURCES_BY_NAME.items() if resource.is_snapshot
]
WATERMARKED_NAMES = [name for name in RESOURCES_BY_NAME if name not in SNAPSHOT_NAMES]


def get_resource(name: str) -> Resource:
    """Look up a resource by the name used in settings and landed pages."""
    if name not in RESOURCES_BY_NAME:
        raise ConfigurationError(
            f"Unknown resource {name!r}; use one of {', '.join(RESOURCES_BY_NAME)}."
        )
    return RESOURCES_BY_NAME[name]
