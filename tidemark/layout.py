"""Output layout for wide records returned by jobs. Stored tables always have a column per field."""

from pyspark.sql import DataFrame

from tidemark.resources import PO_LINES, VEHICLES
from tidemark.schema import Resource

# Commonly queried vehicle string fields, which remain top-level columns.
_MAIN_VEHICLE_TEXT = {
    "asset_type",
    "client_vehicle_number",
    "division",
    "email",
    "first_name",
    "fuel_type_code",
    "vehicle_number",
    "last_name",
    "lessee_code",
    "license_plate",
    "make_vin",
    "model_vin",
    "status",
    "vin",
}

OTHER_TEXT = {
    PO_LINES.name: [
        name
        for name in PO_LINES.columns
        if name.startswith(("aux_data_", "client_data_"))
    ],
    VEHICLES.name: [
        field.name
        for field in VEHICLES.fields
        if field.type == "string" and field.name not in _MAIN_VEHICLE_TEXT
    ],
}


def compact(df: DataFrame, resource: Resource, *leading_exprs: str) -> DataFrame:
    """Select `leading_exprs`, then the fields, packing secondary strings into `other_text`."""
    packed_columns = OTHER_TEXT.get(resource.name, [])
    main_columns = [name for name in resource.columns if name not in packed_columns]
    array_exprs = (
        [f"array({', '.join(packed_columns)}) AS other_text"] if packed_columns else []
    )
    return df.selectExpr(*leading_exprs, *main_columns, *array_exprs)
