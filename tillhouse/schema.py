"""Sales record schemas, table names and catalog comments."""

from pyspark.sql.types import (
    DecimalType,
    IntegerType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

MONEY = DecimalType(18, 2)

SALES_SCHEMA = StructType(
    [
        StructField("transaction_id", StringType()),
        StructField("transaction_date", TimestampNTZType()),
        StructField("customer_name", StringType()),
        StructField("email", StringType()),
        StructField("delivery_address", StringType()),
        StructField("city", StringType()),
        StructField("state", StringType()),
        StructField("zip_code", StringType()),
        StructField("product_id", StringType()),
        StructField("product_name", StringType()),
        StructField("category", StringType()),
        StructField("price", MONEY),
        StructField("quantity", IntegerType()),
        StructField("discount", MONEY),
        StructField("total_amount", MONEY),
        StructField("payment_method", StringType()),
    ]
)
SALES_COLUMNS = tuple(SALES_SCHEMA.names)

# Ingestion metadata: the source file and processing time and, optionally, the ingest run number
# and file arrival time.
LINEAGE_SCHEMA = StructType(
    [
        StructField("filesource", StringType()),
        StructField("inserted_timestamp", TimestampType()),
    ]
)
RUN_SCHEMA = StructType(
    [
        StructField("ingest_run", IntegerType()),
        StructField("landed_timestamp", TimestampType()),
    ]
)
# Rescued data: values that do not fit the schema, stored as strings keyed by field name.
RESCUED = StructField("rescued_values", MapType(StringType(), StringType()))
INGEST_METADATA_COLUMNS = (*LINEAGE_SCHEMA.names, *RUN_SCHEMA.names, RESCUED.name)

# Partition column for the large tables: the first day of the month of sale.
SALE_MONTH = "sale_month"

# Natural keys that identify an address, a buyer and a product version.
ADDRESS = ("delivery_address", "city", "state", "zip_code")
BUYER = ("customer_name", "email")
PRODUCT = ("product_id", "product_name", "category", "price")

BRONZE = "sales_bronze"
SILVER = "sales_silver"
QUARANTINE = "sales_quarantine"
QUALITY_METRICS = "quality_metrics"
QUALITY_HISTORY = "quality_history"
WITHDRAWN = "sales_withdrawn"
DAILY_GOLD = "daily_sales_gold"
CUSTOMER_GOLD = "customer_metrics_gold"
DIM_LOCATION = "dim_location"
DIM_CUSTOMER = "dim_customer"
DIM_PRODUCT = "dim_product"
DIM_DATE = "dim_date"
FACT = "fact_sales"

TABLE_COMMENTS = {
    BRONZE: "Every record of the landed sales files, typed but not validated.",
    SILVER: "Sales records that name both a transaction and a product.",
    QUARANTINE: "Records kept out of silver, with the checks they failed.",
    QUALITY_METRICS: "How many bronze records pass and fail each mandatory check.",
    QUALITY_HISTORY: "The pass and fail figures of every refresh of silver.",
    WITHDRAWN: "The bronze records of files that were taken out of all tables.",
    DAILY_GOLD: "Volume, revenue and discounts per day and product category.",
    CUSTOMER_GOLD: "Lifetime purchases, spend and savings per customer name.",
    DIM_LOCATION: "One row per delivery address.",
    DIM_CUSTOMER: "One row per name and email at a delivery address.",
    DIM_PRODUCT: "One row per version of a product: its name, category and price.",
    DIM_DATE: "One row per day with a sale.",
    FACT: "One row per line sold, keyed to the four dimensions.",
}
