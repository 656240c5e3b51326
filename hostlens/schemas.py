"""Column lists and declared schemas shared by the jobs."""

from pyspark.sql import types as T

# Raw listing export columns, in export order. Every column but the two keys is text.
RAW_LISTING_COLUMNS = [
    "id", "listing_url", "scrape_id", "last_scraped", "name", "summary", "description",
    "host_id", "host_name", "host_since", "host_about", "host_response_rate",
    "host_is_superhost", "host_listings_count", "host_verifications", "host_has_profile_pic",
    "host_identity_verified", "neighbourhood_cleansed", "city", "zipcode", "latitude",
    "longitude", "is_location_exact", "property_type", "room_type", "accommodates",
    "bathrooms", "bedrooms", "beds", "bed_type", "amenities", "square_feet", "price",
    "weekly_price", "monthly_price", "security_deposit", "cleaning_fee", "guests_included",
    "extra_people", "minimum_nights", "maximum_nights", "availability_365",
    "number_of_reviews", "first_review", "last_review", "review_scores_rating",
    "review_scores_accuracy", "review_scores_cleanliness", "review_scores_checkin",
    "review_scores_communication", "review_scores_location", "review_scores_value",
    "requires_license", "license", "instant_bookable", "cancellation_policy",
    "require_guest_profile_picture", "require_guest_phone_verification",
    "reviews_per_month", "source_file",
]

RAW_LISTINGS_SCHEMA = T.StructType(
    [
        T.StructField(c, T.LongType() if c in ("id", "host_id") else T.StringType())
        for c in RAW_LISTING_COLUMNS
    ]
)

# Raw listing text read as every column string (the schema of a CSV export).
RAW_LISTINGS_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in RAW_LISTING_COLUMNS])

RAW_REVIEWS_SCHEMA = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("date", T.StringType()),
        T.StructField("reviewer_id", T.LongType()),
        T.StructField("reviewer_name", T.StringType()),
        T.StructField("comments", T.StringType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("scraped_at", T.TimestampType()),
    ]
)

# The declared schema of a review CSV file as the scoring step reads it.
TYPED_REVIEWS_SCHEMA = T.StructType(
    [
        T.StructField("listing_id", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("reviewer_id", T.LongType()),
        T.StructField("reviewer_name", T.StringType()),
        T.StructField("comments", T.StringType()),
    ]
)

# Whole-number listing fields, truncated toward zero when written with a fraction.
INT_COLUMNS = [
    "accommodates", "bathrooms", "bedrooms", "beds", "guests_included", "minimum_nights",
    "maximum_nights", "availability_365", "number_of_reviews", "review_scores_accuracy",
    "review_scores_cleanliness", "review_scores_checkin", "review_scores_communication",
    "review_scores_location", "review_scores_value",
]
DOUBLE_COLUMNS = ["latitude", "longitude"]
# Money columns and the value each takes when its text cannot be read.
MONEY_FALLBACKS = {"price": 0, "security_deposit": -1, "cleaning_fee": -1, "extra_people": -1}
# The t/f columns encoded as 1/0.
FLAG_COLUMNS = [
    "host_is_superhost", "host_has_profile_pic", "host_identity_verified", "is_location_exact",
    "requires_license", "instant_bookable", "require_guest_profile_picture",
    "require_guest_phone_verification",
]

CLEAN_LISTINGS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("host_id", T.LongType()),
        T.StructField("host_response_rate", T.DoubleType()),
        T.StructField("host_is_superhost", T.IntegerType()),
        T.StructField("host_verifications", T.IntegerType()),
        T.StructField("host_has_profile_pic", T.IntegerType()),
        T.StructField("host_identity_verified", T.IntegerType()),
        T.StructField("city", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("is_location_exact", T.IntegerType()),
        T.StructField("room_type", T.StringType()),
        T.StructField("accommodates", T.IntegerType()),
        T.StructField("bathrooms", T.IntegerType()),
        T.StructField("bedrooms", T.IntegerType()),
        T.StructField("beds", T.IntegerType()),
        T.StructField("amenities", T.IntegerType()),
        T.StructField("price", T.DecimalType(12, 2)),
        T.StructField("security_deposit", T.DecimalType(12, 2)),
        T.StructField("cleaning_fee", T.DecimalType(12, 2)),
        T.StructField("guests_included", T.IntegerType()),
        T.StructField("extra_people", T.DecimalType(12, 2)),
        T.StructField("minimum_nights", T.IntegerType()),
        T.StructField("maximum_nights", T.IntegerType()),
        T.StructField("availability_365", T.IntegerType()),
        T.StructField("number_of_reviews", T.IntegerType()),
        T.StructField("review_scores_rating", T.DoubleType()),
        T.StructField("review_scores_accuracy", T.IntegerType()),
        T.StructField("review_scores_cleanliness", T.IntegerType()),
        T.StructField("review_scores_checkin", T.IntegerType()),
        T.StructField("review_scores_communication", T.IntegerType()),
        T.StructField("review_scores_location", T.IntegerType()),
        T.StructField("review_scores_value", T.IntegerType()),
        T.StructField("requires_license", T.IntegerType()),
        T.StructField("instant_bookable", T.IntegerType()),
        T.StructField("cancellation_policy", T.IntegerType()),
        T.StructField("require_guest_profile_picture", T.IntegerType()),
        T.StructField("require_guest_phone_verification", T.IntegerType()),
    ]
)
CLEAN_LISTING_COLUMNS = [f.name for f in CLEAN_LISTINGS_SCHEMA.fields]

CLEAN_REVIEWS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("listing_id", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("reviewer_id", T.LongType()),
        T.StructField("reviewer_name", T.StringType()),
        T.StructField("comments", T.StringType()),
        T.StructField("city", T.StringType()),
    ]
)
CLEAN_REVIEW_COLUMNS = [f.name for f in CLEAN_REVIEWS_SCHEMA.fields]

# Listing columns that never serve as classifier features: keys, free text and the label.
NON_FEATURE_COLUMNS = ["id", "host_id", "name", "room_type", "city", "host_is_superhost"]
FEATURE_COLUMNS = [c for c in CLEAN_LISTING_COLUMNS if c not in NON_FEATURE_COLUMNS] + ["sentiment_score"]
