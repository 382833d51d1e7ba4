"""The listings example collection: flattened root, child tables and an append load.

Listings are the most nested collection: an address sub-document with a
location sub-document, review scores, and three arrays (amenities, reviews,
coordinates). Sub-document fields become ``a__b`` columns of the root table;
each array becomes a child table keyed by the listing and the position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.documents import distinct_documents, unnest
from ledgerloom.operators.normalize import flatten, normalize
from ledgerloom.operators.incremental import CursorState
from ledgerloom.operators.store import TableStore, new_load_id
from ledgerloom.plans.loads import append_load
from ledgerloom.session import run_dir
from ledgerloom.sources import read_table
from ledgerloom.sources.projection import projected_schema

LISTING_CARD = [
    "name", "address.country", "address.location.coordinates", "reviews.date", "reviews.reviewer_name"
]
REVIEW_FIELDS = ["date", "listing_id", "reviewer_id", "reviewer_name", "comments"]


def nested_projection_scan(
    spark: SparkSession, data_dir: str, include: list[str] | None = None, exclude: list[str] | None = None
) -> DataFrame:
    """Distinct listings with only (or without) the named field paths, read no further than needed."""
    if not include and not exclude:
        include = LISTING_CARD
    listings = read_table(spark, data_dir, "listing_docs")
    wanted = projected_schema(listings.schema, include, exclude)
    return distinct_documents(read_table(spark, data_dir, "listing_docs", wanted))


NESTED_PROJECTION_SCAN_SQL = """
SELECT DISTINCT ON (_id) _id, name,
       CASE WHEN address IS NOT NULL THEN {'country': address.country, 'location':
         CASE WHEN address.location IS NOT NULL THEN {'coordinates': address.location.coordinates} END} END AS address,
       list_transform(reviews, lambda r: CASE WHEN r IS NOT NULL
         THEN {'date': r.date, 'reviewer_name': r.reviewer_name} END) AS reviews
FROM listing_docs
"""


def flatten_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten(distinct_documents(read_table(spark, data_dir, "listing_docs")))


def listing_reviews_child(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = distinct_documents(read_table(spark, data_dir, "listing_docs").select("_id", "reviews"))
    rows = unnest(docs, "reviews", [F.col("_id").alias("root_id")])
    return rows.select(
        "root_id", "_list_idx", F.col("_element._id").alias("review_id"),
        *[F.col(f"_element.{f}").alias(f) for f in REVIEW_FIELDS],
    )


LISTING_REVIEWS_CHILD_SQL = """
WITH d AS (SELECT _id, any_value(reviews) AS reviews FROM listing_docs GROUP BY _id)
SELECT _id AS root_id, _list_idx, r._id AS review_id, r.date AS date, r.listing_id AS listing_id,
       r.reviewer_id AS reviewer_id, r.reviewer_name AS reviewer_name, r.comments AS comments
FROM (SELECT _id, UNNEST(reviews) AS r, CAST(generate_subscripts(reviews, 1) - 1 AS BIGINT) AS _list_idx FROM d)
"""


def listing_amenities_child(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = distinct_documents(read_table(spark, data_dir, "listing_docs").select("_id", "amenities", "address"))
    keep = [F.col("_id").alias("root_id")]
    amenities = unnest(docs, "amenities", keep).select(
        "root_id", F.lit("amenities").alias("path"), "_list_idx",
        F.col("_element").cast("string").alias("value"), F.lit(None).cast("double").alias("value_double"),
    )
    coordinates = unnest(docs, "address.location.coordinates", keep).select(
        "root_id", F.lit("address__location__coordinates").alias("path"), "_list_idx",
        F.lit(None).cast("string").alias("value"), F.col("_element").cast("double").alias("value_double"),
    )
    return amenities.unionByName(coordinates)


LISTING_AMENITIES_CHILD_SQL = """
WITH d AS (SELECT _id, any_value(amenities) AS amenities, any_value(address) AS address FROM listing_docs GROUP BY _id)
SELECT _id AS root_id, 'amenities' AS path, CAST(generate_subscripts(amenities, 1) - 1 AS BIGINT) AS _list_idx,
       UNNEST(amenities) AS value, CAST(NULL AS DOUBLE) AS value_double FROM d
UNION ALL
SELECT _id, 'address__location__coordinates', CAST(generate_subscripts(address.location.coordinates, 1) - 1 AS BIGINT),
       NULL, UNNEST(address.location.coordinates) FROM d
"""


FLATTEN_LISTINGS_SQL = """
SELECT DISTINCT ON (_id) _id, listing_url, name, property_type, accommodates, price, cleaning_fee, last_scraped,
       address.street AS address__street, address.suburb AS address__suburb, address.country AS address__country,
       address.country_code AS address__country_code, address.location.type AS address__location__type,
       address.location.is_location_exact AS address__location__is_location_exact,
       review_scores.review_scores_rating AS review_scores__review_scores_rating,
       review_scores.review_scores_accuracy AS review_scores__review_scores_accuracy,
       review_scores.review_scores_value AS review_scores__review_scores_value
FROM listing_docs
"""

APPEND_REPORTED = ["listings", "listings__reviews", "listings__amenities"]


def append_listings(spark: SparkSession, listings: DataFrame, store: TableStore, state: CursorState) -> None:
    """Append every listing at or past the saved cursor, then save the new cursor.

    Append mode does no key check: re-sent documents and exact repeats are added again.
    """
    batch = state.select_new(listings, dedupe=False)
    load_id = new_load_id()
    append_load(store, normalize(batch, "listings", load_id=load_id), load_id)
    state.advance(store.loaded("listings", load_id))


def append_load_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    root = run_dir(spark, "append_load_listings")
    store = TableStore(spark, root + "/tables")
    state = CursorState(spark, root + "/state", "listings", "last_scraped", boundary=False)
    append_listings(spark, read_table(spark, data_dir, "listing_docs"), store, state)
    return store.row_counts(APPEND_REPORTED)


APPEND_LOAD_LISTINGS_SQL = """
WITH l AS (SELECT * FROM listing_docs WHERE last_scraped IS NOT NULL)
SELECT 'listings' AS table_name, count(*) AS row_count FROM l
UNION ALL SELECT 'listings__reviews', coalesce(sum(len(reviews)), 0) FROM l
UNION ALL SELECT 'listings__amenities', coalesce(sum(len(amenities)), 0) FROM l
"""
