"""Data catalogue listing the type, profile and data classification of every column in the stored marts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructField

from storemart.functions.columns import quoted
from storemart.models.catalog import MARTS
from storemart.operators.combine import Record, union_with_label, aggregate_to_rows
from storemart.sources.warehouse import Warehouse

DATA_CATALOGUE = "data_catalogue"

# Usage classifications for columns that contain personal data. Unlisted columns are unrestricted.
COLUMN_CLASSIFICATIONS = {
    "dim_customers": {
        **dict.fromkeys(("first_name", "last_name", "email", "phone"), "personal"),
        "city": "aggregate_only",
    },
    "dim_drivers": dict.fromkeys(("driver_name", "phone_e164"), "internal"),
}

# A HyperLogLog sketch with 2^15 registers has a standard error of 0.6%.
_HLL_LG_CONFIG_K = 15


def _profile_column(mart: str, field: StructField) -> Record:
    column = quoted(field.name)
    sketch = F.hll_sketch_agg(
        F.when(column.isNotNull(), F.xxhash64(column)), _HLL_LG_CONFIG_K
    )
    supports_distinct_count = not isinstance(field.dataType, DoubleType | FloatType)
    return {
        "column_name": field.name,
        "data_type": field.dataType.simpleString(),
        "row_count": F.count("*"),
        "null_count": F.count_if(column.isNull()),
        "distinct_count": (
            F.hll_sketch_estimate(sketch)
            if supports_distinct_count
            else F.lit(None).cast("long")
        ),
        "handling": F.lit(COLUMN_CLASSIFICATIONS.get(mart, {}).get(field.name)).cast(
            "string"
        ),
    }


def publish_catalogue(warehouse: Warehouse) -> DataFrame:
    """Profile each stored mart in a single scan, overwrite the catalogue and register it as a temp view.

    Distinct counts are approximate and are skipped for floating-point columns. No column values are recorded.
    """
    marts = {mart: warehouse.read(mart) for mart in MARTS}
    profiles = {
        mart: aggregate_to_rows(
            df, [_profile_column(mart, field) for field in df.schema]
        )
        for mart, df in marts.items()
    }
    catalogue_df = warehouse.replace(DATA_CATALOGUE, union_with_label("mart", profiles))
    catalogue_df.createOrReplaceTempView(DATA_CATALOGUE)
    return catalogue_df
