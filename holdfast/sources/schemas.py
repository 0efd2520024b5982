"""Schema definitions and validation for the bank's tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(18, 2)

CUSTOMER_VALUE_TYPES = {
    "surname": StringType(),
    "age": IntegerType(),
    "gender_id": LongType(),
    "estimated_salary": MONEY,
    "geography_id": LongType(),
    "bank_doj": StringType(),
}

ACCOUNT_VALUE_TYPES = {
    "credit_score": IntegerType(),
    "tenure": IntegerType(),
    "balance": MONEY,
    "num_of_products": IntegerType(),
    "has_cr_card": IntegerType(),
    "is_active_member": IntegerType(),
    "exited": IntegerType(),
}

_UPDATE_METADATA_TYPES = {
    "update_id": LongType(),
    "customer_id": LongType(),
    "changed_at": TimestampType(),
    "sent_at": TimestampType(),
    "is_delete": BooleanType(),
}


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "customerinfo": _build_schema(customer_id=LongType(), **CUSTOMER_VALUE_TYPES),
    "churn": _build_schema(customer_id=LongType(), **ACCOUNT_VALUE_TYPES),
    "geographies": _build_schema(
        geography_id=LongType(), geography_location=StringType()
    ),
    "gender": _build_schema(gender_id=LongType(), gender_category=StringType()),
    "exitcustomer": _build_schema(exit_id=LongType(), exit_category=StringType()),
    "creditcard": _build_schema(credit_id=LongType(), category=StringType()),
    "activecustomer": _build_schema(
        active_id=StringType(), active_category=StringType()
    ),
    "churn_updates": _build_schema(**_UPDATE_METADATA_TYPES, **ACCOUNT_VALUE_TYPES),
    "customerinfo_updates": _build_schema(
        **_UPDATE_METADATA_TYPES, **CUSTOMER_VALUE_TYPES
    ),
    "customer_extracts": _build_schema(
        file_name=StringType(), line_no=LongType(), line_text=StringType()
    ),
}

# Cleaning casts these columns. Validation accepts either the raw or the cleaned type.
_CLEANED_TYPES = {"bank_doj": DateType(), "active_id": IntegerType()}


class SchemaMismatchError(ValueError):
    """Raised when a table's schema differs from its declared schema."""


def validate_schema(table_name: str, actual_schema: StructType) -> None:
    """Raise ``SchemaMismatchError`` on any missing column, unexpected column or type mismatch."""
    expected_schema = SCHEMAS[table_name]
    errors = [
        f"{name} is missing"
        for name in expected_schema.names
        if name not in actual_schema.names
    ]
    for field in actual_schema:
        if field.name not in expected_schema.names:
            errors.append(f"{field.name} is not declared")
            continue
        expected_type = expected_schema[field.name].dataType
        if field.dataType not in (expected_type, _CLEANED_TYPES.get(field.name)):
            errors.append(
                f"{field.name} is {field.dataType.simpleString()}, not {expected_type.simpleString()}"
            )
    if errors:
        raise SchemaMismatchError(f"{table_name}: {'; '.join(errors)}")
