"""Property sale columns and their roles in the models."""

# Mapping from sale column to CSV header, in file order.
CSV_HEADERS = {
    "suburb": "Suburb",
    "address": "Address",
    "rooms": "Rooms",
    "property_type": "Type",
    "price": "Price",
    "sale_method": "Method",
    "seller": "SellerG",
    "sale_date": "Date",
    "distance": "Distance",
    "postcode": "Postcode",
    "bedroom2": "Bedroom2",
    "bathroom": "Bathroom",
    "car": "Car",
    "landsize": "Landsize",
    "building_area": "BuildingArea",
    "year_built": "YearBuilt",
    "council_area": "CouncilArea",
    "region_name": "Regionname",
    "property_count": "Propertycount",
}
SALE_COLUMNS = tuple(CSV_HEADERS)

# Columns that are median-imputed, capped and one-hot encoded for the tier models.
MEDIAN_IMPUTED_COLUMNS = (
    "rooms",
    "price",
    "bedroom2",
    "bathroom",
    "car",
    "distance",
    "property_count",
    "landsize",
    "building_area",
)
CAPPED_COLUMNS = ("price", "landsize", "building_area")
ONE_HOT_COLUMNS = (
    "sale_method",
    "property_type",
    "seller",
    "region_name",
    "council_area",
)
TIER_NAMES = ("Low", "Medium", "High")

# Feature columns for the price model.
PRICE_FEATURES = (
    "suburb",
    "property_type",
    "seller",
    "postcode",
    "year_built",
    "distance",
    "sale_method",
    "rooms",
    "bathroom",
    "car",
    "landsize",
    "building_area",
    "council_area",
    "region_name",
    "property_count",
)

CATEGORICAL_COLUMNS = ("suburb", *ONE_HOT_COLUMNS)
TEXT_COLUMNS = (*CATEGORICAL_COLUMNS, "address", "sale_date")
NUMERIC_COLUMNS = tuple(name for name in SALE_COLUMNS if name not in TEXT_COLUMNS)
NUMERIC_PRICE_FEATURES = tuple(
    name for name in PRICE_FEATURES if name in NUMERIC_COLUMNS
)
MEASURE_COLUMNS = tuple(name for name in MEDIAN_IMPUTED_COLUMNS if name != "price")
TIERS = tuple(range(len(TIER_NAMES)))
