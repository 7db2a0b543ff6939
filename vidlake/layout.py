"""Column sets and the landing-zone layout shared by every job."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The sixteen columns of a statistics CSV file, in the standard header order.
STAT_COLUMNS = [
    "video_id", "trending_date", "title", "channel_title", "category_id",
    "publish_time", "tags", "views", "likes", "dislikes", "comment_count",
    "thumbnail_link", "comments_disabled", "ratings_disabled",
    "video_error_or_removed", "description",
]

# Cleaned statistics: the CSV columns plus the region taken from the path.
CLEAN_COLUMNS = STAT_COLUMNS + ["region"]

# The six-column category table written by the category conversion.
CATEGORY_COLUMNS = ["etag", "id", "kind", "assignable", "channelid", "title"]

# Region codes of the per-country exports.
REGION_CODES = ["ca", "de", "fr", "gb", "in", "jp", "kr", "mx", "ru", "us"]

SNIPPET_SCHEMA = T.StructType([
    T.StructField("channelId", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("assignable", T.BooleanType()),
])

ITEM_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("etag", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("snippet", SNIPPET_SCHEMA),
])

# A category document: an envelope holding an array of category items.
DOCUMENT_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("etag", T.StringType()),
    T.StructField("items", T.ArrayType(ITEM_SCHEMA)),
])

# An object-created notification payload.
EVENT_RECORD_SCHEMA = T.StructType([
    T.StructField("eventTime", T.StringType()),
    T.StructField("eventName", T.StringType()),
    T.StructField("s3", T.StructType([
        T.StructField("bucket", T.StructType([T.StructField("name", T.StringType())])),
        T.StructField("object", T.StructType([
            T.StructField("key", T.StringType()),
            T.StructField("size", T.LongType()),
            T.StructField("sequencer", T.StringType()),
        ])),
    ])),
])
EVENT_PAYLOAD_SCHEMA = T.StructType([
    T.StructField("Records", T.ArrayType(EVENT_RECORD_SCHEMA)),
])


@dataclass(frozen=True)
class Landing:
    """Object-key layout of the landing zone: ``<env>/<project>/<dataset>/``."""

    env: str = "dev"
    project: str = "trending"
    statistics: str = "raw_statistics"
    reference_data: str = "raw_statistics_reference_data"

    @property
    def base(self) -> str:
        return f"{self.env}/{self.project}/"

    @property
    def statistics_prefix(self) -> str:
        return f"{self.base}{self.statistics}/"

    @property
    def reference_prefix(self) -> str:
        return f"{self.base}{self.reference_data}/"


LANDING = Landing()
