import pytest

from tidemark import ConfigurationError, Tables
from tidemark.resources import ALL_RESOURCES, CONTACTS, ENGINE_HOURS, PO_LINES, VEHICLES
from tidemark.schema import Field, Resource


@pytest.mark.parametrize("resource", ALL_RESOURCES, ids=lambda resource: resource.name)
def test_declared_schema_matches_stored_table(spark, samples, resource):
    assert (
        Tables(spark, samples / "sf0.001").stored(resource).schema
        == resource.stored_schema
    )


@pytest.mark.parametrize(
    ("resource", "field", "wire_name"),
    [
        (VEHICLES, "aux_data_14", "auxData14"),
        (VEHICLES, "exec_", "exec"),
        (VEHICLES, "hour_meter", "hourMeter"),
        (PO_LINES, "type_", "type"),
        (CONTACTS, "data_1", "contactData1"),
        (CONTACTS, "supervisor_email", "supervisorEmail"),
        (ENGINE_HOURS, "hour_meter_date", "hourmeterDate"),
        (ENGINE_HOURS, "hour_meter_history_id", "hourMeterHistoryId"),
    ],
)
def test_wire_names(resource, field, wire_name):
    assert resource.wire_name(field) == wire_name


def test_expected_fields_are_marked_quoted():
    quoted = [
        field.name
        for resource in ALL_RESOURCES
        for field in resource.fields
        if field.quoted
    ]
    assert quoted == [
        "cap_cost",
        "curb_weight",
        "lease_term",
        "model_year",
        "odometer",
        "registered_vehicle_weight",
        "cell_accepts_text",
    ]


@pytest.mark.parametrize(
    "type_name", ["array<string>", "map<string,int>", "date", "decimal(9,2)"]
)
def test_unsupported_type_error_names_field_and_type(type_name):
    with pytest.raises(ConfigurationError) as error:
        Field("tags", type_name)
    assert "tags" in str(error.value)
    assert type_name in str(error.value)


@pytest.mark.parametrize("watermark", ["absent", "label"])
def test_watermark_must_be_a_timestamp_field(watermark):
    with pytest.raises(ConfigurationError, match=watermark):
        Resource("things", "things", (Field("label"),), watermark=watermark)


def test_duplicate_field_name_is_rejected():
    with pytest.raises(ConfigurationError, match="twice"):
        Resource("things", "things", (Field("label"), Field("label", "bigint")))
