"""Strict parsing of whole records.

A resource has up to a hundred fields but only a few typing rules. Records nested in a page are
therefore *packed*: a struct with one array of values per rule, plus `bad_fields`, the names of the
fields that failed to parse. Each rule then occurs once in the plan instead of once per field,
which keeps planning and code generation fast. `unpack_exprs` expands the fields into columns.

Packed records of different resources share one schema, so a single scan can process them all; the
expressions dispatch on the row's `resource` column.
"""

from collections.abc import Callable, Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.strict import (
    CSV_PARSER,
    PLAIN_TYPES,
    ValueParser,
    pad_json_strings,
)
from tidemark.schema import Field, Resource

type Resources = Collection[Resource]


def case_by_resource(
    resources: Resources, build_sql: Callable[[Resource], str]
) -> Column:
    """Build a CASE expression that evaluates the SQL from `build_sql` for the row's resource."""
    cases = (
        f"WHEN '{resource.name}' THEN {build_sql(resource)}" for resource in resources
    )
    return F.expr(f"CASE resource {' '.join(cases)} END")


def field_names(resources: Resources, rule: str | None = None) -> Column:
    """Return the row's field names in declared order, optionally filtered by typing rule."""

    def build_names_sql(resource: Resource) -> str:
        fields = resource.fields if rule is None else resource.fields_with(rule)
        return _array_sql((f"'{field.name}'" for field in fields), "string")

    return case_by_resource(resources, build_names_sql)


def extract_variant_items(variant_col: str, path: str, resources: Resources) -> Column:
    """Extract each JSON object at `path` in a variant column as one variant array per typing rule.

    A field is read from its wire name or, if that key is absent, from its declared name. Other
    keys are dropped.
    """

    def build_items_sql(resource: Resource) -> str:
        keys = {
            name: dict.fromkeys((resource.wire_name(name), name))
            for name in resource.columns
        }
        fields_ddl = ", ".join(
            f"`{key}`: variant" for names in keys.values() for key in names
        )
        objects = (
            f"try_variant_get({variant_col}, '{path}', 'array<struct<{fields_ddl}>>')"
        )

        def build_lookup_sql(field: Field) -> str:
            return f"coalesce({', '.join(f'item.`{key}`' for key in keys[field.name])})"

        struct_sql = _struct_by_rule_sql(
            resource, resources, build_lookup_sql, lambda _: "variant"
        )
        return f"transform({objects}, item -> {struct_sql})"

    return case_by_resource(resources, build_items_sql)


def extract_plain_items(json_col: str, resources: Resources) -> Column:
    """Extract items for `PLAIN_PARSER` directly from a column of valid JSON strings.

    Values are grouped by typing rule, as in `extract_variant_items`. Returns null if an integer
    field holds another JSON type, or if a field arrives under its declared name, because this
    path cannot distinguish a null wire key from an absent one.
    """

    def build_items_sql(resource: Resource) -> str:
        keys = {field: resource.wire_name(field.name) for field in resource.fields}
        declared_names = [
            field.name for field, key in keys.items() if key != field.name
        ]
        types = dict.fromkeys(declared_names, "string")
        types |= {key: get_raw_type(field.rule) for field, key in keys.items()}
        fields_ddl = ", ".join(
            f"`{key}`: {type_name}" for key, type_name in types.items()
        )
        schema = f"items array<struct<{fields_ddl}>>, _refused string"
        page = f"from_json({padded_json}, '{schema}', map('columnNameOfCorruptRecord', '_refused'))"
        declared_values = ", ".join(
            ["NULL", *(f"item.`{name}`" for name in declared_names)]
        )
        only_wire_names = (
            f"forall(page.items, item -> coalesce({declared_values}) IS NULL)"
        )
        eligible = f"filter(array({page}), page -> page._refused IS NULL AND {only_wire_names})"
        struct_sql = _struct_by_rule_sql(
            resource, resources, lambda field: f"item.`{keys[field]}`", get_raw_type
        )
        return f"transform(get({eligible}, 0).items, item -> {struct_sql})"

    def get_raw_type(rule: str) -> str:
        return PLAIN_TYPES.get(rule, "variant")

    padded_json = pad_json_strings(json_col)
    return case_by_resource(resources, build_items_sql)


def pack(raw_records: Column, resources: Resources, parser: ValueParser) -> Column:
    """Parse an array of raw records, e.g. from `extract_variant_items`, into packed records."""
    rules = _typing_rules(resources)

    def parse_values(raw: Column, rule: str) -> Column:
        return F.transform(
            raw[rule], lambda value: parser.value(value, rules[rule])
        ).alias(rule)

    def parse_record(raw: Column) -> Column:
        return F.struct(raw.alias("raw"), *(parse_values(raw, rule) for rule in rules))

    def find_invalid_fields(record: Column, rule: str) -> Column:
        def is_invalid(_: Column, index: Column) -> Column:
            is_present = parser.is_given(record["raw"][rule][index], rules[rule])
            return record[rule][index].isNull() & is_present

        return F.filter(field_names(resources, rule), is_invalid)

    def pack_record(record: Column) -> Column:
        names = F.flatten(
            F.array(*(find_invalid_fields(record, rule) for rule in rules))
        )
        return F.struct(
            *(record[rule].alias(rule) for rule in rules), names.alias("bad_fields")
        )

    return F.transform(F.transform(raw_records, parse_record), pack_record)


def pack_csv_record(cells_col: str, resources: Resources) -> Column:
    """Parse and pack a CSV record from `cells_col`, an array of its cells in declared order."""

    def build_record_sql(resource: Resource) -> str:
        def build_cell_sql(field: Field) -> str:
            return f"get({cells_col}, {resource.fields.index(field)})"

        return _struct_by_rule_sql(
            resource, resources, build_cell_sql, lambda _: "string"
        )

    return pack(
        F.array(case_by_resource(resources, build_record_sql)), resources, CSV_PARSER
    )[0]


def packed_field(record: Column, resource: Resource, name: str) -> Column:
    """Return the named field of a packed record."""
    rule, index = _field_positions(resource)[name]
    return record[rule][index]


def unpack_exprs(record: str, resource: Resource) -> list[str]:
    """Return `selectExpr` arguments that expand the packed `record` into the declared columns."""
    positions = _field_positions(resource).items()
    return [f"{record}.{rule}[{index}] AS {name}" for name, (rule, index) in positions]


def _typing_rules(resources: Resources) -> dict[str, Field]:
    """Map each typing rule in use to a representative field."""
    return {field.rule: field for resource in resources for field in resource.fields}


def _struct_by_rule_sql(
    resource: Resource,
    resources: Resources,
    build_value_sql: Callable[[Field], str],
    get_type: Callable[[str], str],
) -> str:
    arrays = (
        f"{_array_sql(map(build_value_sql, resource.fields_with(rule)), get_type(rule))} AS {rule}"
        for rule in _typing_rules(resources)
    )
    return f"struct({', '.join(arrays)})"


def _array_sql(elements: Iterable[str], element_type: str) -> str:
    elements_sql = ", ".join(elements)
    return (
        f"array({elements_sql})"
        if elements_sql
        else f"CAST(array() AS array<{element_type}>)"
    )


def _field_positions(resource: Resource) -> dict[str, tuple[str, int]]:
    return {
        field.name: (field.rule, resource.fields_with(field.rule).index(field))
        for field in resource.fields
    }
