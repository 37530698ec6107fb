"""Explicit schemas for the raw inputs and published tables. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
BYTES = BinaryType()
FLAG = BooleanType()
INSTANT = TimestampType()


def record(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RAW_SCHEMAS = {
    "ratings": record(
        user_id=LONG, movie_id=LONG, rating=DOUBLE, rating_timestamp=LONG
    ),
    "movies": record(movie_id=LONG, title=TEXT, genres=TEXT),
    "links": record(movie_id=LONG, imdb_id=TEXT, tmdb_id=TEXT),
    "title_basics": record(
        tconst=TEXT,
        title_type=TEXT,
        primary_title=TEXT,
        original_title=TEXT,
        is_adult=TEXT,
        start_year=TEXT,
        end_year=TEXT,
        runtime_minutes=TEXT,
        genres=TEXT,
    ),
    "title_ratings": record(tconst=TEXT, average_rating=DOUBLE, num_votes=LONG),
    "title_rating_updates": record(
        tconst=TEXT, average_rating=DOUBLE, num_votes=LONG, snapshot_at=INSTANT
    ),
    "gross_pages": record(
        page_id=LONG, source_url=TEXT, snapshot_at=INSTANT, html=TEXT
    ),
    "entity_responses": record(
        file_name=TEXT,
        source_url=TEXT,
        snapshot_at=INSTANT,
        requested_ids=ArrayType(TEXT),
        body=TEXT,
    ),
    "award_files": record(
        file_id=LONG,
        source_url=TEXT,
        snapshot_at=INSTANT,
        pinned_sha256=TEXT,
        min_rows=LONG,
        content=BYTES,
    ),
    "deliveries": record(
        delivery_id=LONG,
        announced_at=INSTANT,
        declared_ratings=LONG,
        declared_movies=LONG,
    ),
    "landed_files": record(
        file_path=TEXT,
        delivery_id=LONG,
        file_name=TEXT,
        modified_at=INSTANT,
        content=BYTES,
    ),
}

_MOVIE_FIELDS = {
    "movie_id": LONG,
    "title": TEXT,
    "genres": TEXT,
    "imdb_id": TEXT,
    "tmdb_id": TEXT,
    "tconst": TEXT,
    "release_year": INT,
    "runtime_minutes": INT,
    "imdb_average_rating": DOUBLE,
    "imdb_vote_count": LONG,
}
_PROVENANCE_FIELDS = {"source_url": TEXT, "snapshot_at_utc": INSTANT}

CORE_SCHEMAS = {
    "fact_ratings": record(
        user_id=LONG,
        movie_id=LONG,
        rating=DOUBLE,
        rating_timestamp=LONG,
        rated_at=INSTANT,
        rating_year=INT,
    ),
    "dim_movies": record(**_MOVIE_FIELDS),
    "movie_metrics": record(
        **_MOVIE_FIELDS,
        movielens_rating_count=LONG,
        movielens_average_rating=DOUBLE,
        movielens_rating_stddev=DOUBLE,
    ),
    "genre_metrics": record(
        genre=TEXT, release_year=INT, rating_count=LONG, average_rating=DOUBLE
    ),
}

ENRICHMENT_SCHEMAS = {
    "gross_films": record(
        page_id=LONG,
        rank=INT,
        title=TEXT,
        worldwide_gross_usd=LONG,
        release_year=INT,
        **_PROVENANCE_FIELDS,
    ),
    "entity_films": record(
        imdb_id=TEXT, wikidata_id=TEXT, country_of_origin=TEXT, **_PROVENANCE_FIELDS
    ),
    "award_records": record(
        file_id=LONG,
        award_id=LONG,
        ceremony_year=INT,
        category=TEXT,
        film_title=TEXT,
        nominee=TEXT,
        won=FLAG,
        **_PROVENANCE_FIELDS,
    ),
}

PUBLISHED_SCHEMAS = CORE_SCHEMAS | ENRICHMENT_SCHEMAS

# Partition columns for the tables that are partitioned on disk.
PARTITION_COLUMNS = {"fact_ratings": ("rating_year",)}

# Rating count and mean for each source. MovieLens ranges from 0.5 to 5 and IMDb from 1 to 10;
# the two scales are reported separately and never averaged together.
SCORE_COLUMNS = (
    "movielens_rating_count",
    "movielens_average_rating",
    "imdb_vote_count",
    "imdb_average_rating",
)
